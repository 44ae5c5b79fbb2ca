"""Encode and decode OGC well-known binary (WKB). Spark has no built-in function for this that handles doubles."""

import math
import struct

import numpy as np
import pyarrow as pa

from featurequery.functions.geometry import COLLECTION, DIMENSIONS
from featurequery.kernels.segments import read_paths

# Geometry types ordered by WKB type code, starting at 1.
_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    COLLECTION,
)
_HEADERS = {name: struct.pack("<BI", 1, code) for code, name in enumerate(_TYPES, 1)}
_EMPTY_POINT = struct.pack("<dd", math.nan, math.nan)
_POSITION_BYTES = 16

_PARTS_TYPE = pa.list_(pa.list_(pa.list_(pa.float64())))
_MEMBERS_TYPE = pa.list_(
    pa.struct(
        {
            "type": pa.string(),
            "depth": pa.int32(),
            "dim": pa.int32(),
            "parts": _PARTS_TYPE,
        }
    )
)


def write(geometries: pa.StructArray) -> pa.Array:
    """Encode geometries as little-endian 2D WKB. Path coordinates are copied in their in-memory layout."""
    parsed = read_paths(geometries)
    data = parsed.positions.astype("<c16").tobytes()
    ends = (np.cumsum(parsed.size) * _POSITION_BYTES).tolist()
    paths = (data[start:end] for start, end in zip([0, *ends], ends))
    parts = (
        [next(paths) for _ in range(count)] for count in parsed.nesting[2].tolist()
    )
    entries = geometries.field("members").flatten()
    members = zip(
        entries.field("type").to_pylist(),
        entries.field("depth").to_pylist(),
        parsed.nesting[1].tolist(),
    )
    encoded = []
    for count in parsed.nesting[0].tolist():
        chunks, sizes, open_collections = [], {}, []
        for name, depth, num_parts in (next(members) for _ in range(count)):
            del open_collections[depth:]
            if depth:
                sizes[open_collections[-1]] += 1
            if name == COLLECTION:
                sizes[len(chunks)] = 0
                open_collections.append(len(chunks))
            chunks.append(
                _encode_non_collection(name, [next(parts) for _ in range(num_parts)])
            )
        for chunk_idx, size in sizes.items():
            chunks[chunk_idx] = _HEADERS[COLLECTION] + _count(size)
        encoded.append(b"".join(chunks))
    return pa.array(encoded, pa.binary())


def read(values: pa.Array) -> pa.Array:
    """Decode 2D WKB in either byte order into geometry members. Return null for invalid or unsupported input."""
    return pa.array(
        [_decode_members(value) for value in values.to_pylist()], _MEMBERS_TYPE
    )


def _encode_non_collection(name: str, parts: list[list[bytes]]) -> bytes:
    if not parts:
        return _HEADERS[name] + (_EMPTY_POINT if name == "Point" else _count(0))
    if DIMENSIONS[name] == 0:
        bodies = [
            parts[0][0][offset : offset + _POSITION_BYTES]
            for offset in range(0, len(parts[0][0]), _POSITION_BYTES)
        ]
    else:
        length_prefixed = [
            [_count(len(path) // _POSITION_BYTES) + path for path in part]
            for part in parts
        ]
        bodies = (
            length_prefixed[0]
            if DIMENSIONS[name] == 1
            else [_count(len(rings)) + b"".join(rings) for rings in length_prefixed]
        )
    components = b"".join(
        _HEADERS[name.removeprefix("Multi")] + body for body in bodies
    )
    return (
        _HEADERS[name] + _count(len(bodies)) + components
        if name.startswith("Multi")
        else components
    )


def _count(number: int) -> bytes:
    return number.to_bytes(4, "little")


class _WkbReader:
    def __init__(self, data: bytes):
        self._data, self._order, self.at = data, "<", 0

    def take(self, fmt: str) -> tuple:
        values = struct.unpack_from(self._order + fmt, self._data, self.at)
        self.at += struct.calcsize(self._order + fmt)
        return values

    def type_name(self) -> str:
        self._order = "><"[self.take("B")[0]]
        return dict(enumerate(_TYPES, 1))[self.take("I")[0]]

    def paths(self, name: str) -> list[tuple]:
        """Read the paths of a single point, line or polygon. Return an empty list for an empty geometry."""
        if name == "Point":
            return [
                position
                for position in [self.take("2d")]
                if not all(map(math.isnan, position))
            ]
        paths = [
            self.take(f"{2 * self.take('I')[0]}d")
            for _ in range(self.take("I")[0] if name == "Polygon" else 1)
        ]
        return paths if any(paths) else []


def _decode_members(data: bytes) -> list[tuple] | None:
    reader = _WkbReader(data)
    members = []
    pending_counts = [1]
    try:
        while pending_counts:
            name, depth, components = reader.type_name(), len(pending_counts) - 1, []
            pending_counts[-1] -= 1
            if name == COLLECTION:
                pending_counts += reader.take("I")
            elif name.startswith("Multi"):
                for _ in range(reader.take("I")[0]):
                    if f"Multi{reader.type_name()}" != name:
                        return None
                    components.append(reader.paths(name.removeprefix("Multi")))
            else:
                components.append(reader.paths(name))
            members.append(
                (
                    name,
                    depth,
                    DIMENSIONS[name],
                    _to_parts(DIMENSIONS[name], list(filter(None, components))),
                )
            )
            while pending_counts and not pending_counts[-1]:
                pending_counts.pop()
    except (struct.error, LookupError):
        return None
    return members if reader.at == len(data) else None


def _to_parts(dim: int, components: list[list[tuple]]) -> list:
    if dim == 2 or not components:
        return components
    paths = [path for [path] in components]
    return [paths] if dim == 1 else [[[coord for path in paths for coord in path]]]
