"""Standard-library parsers for JSON, GeoJSON, WKT and timestamps. A geometry is a ``(type, content)`` tuple."""

import json
import math
import re
import struct
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

NESTING_DEPTHS = {
    "Point": 0,
    "MultiPoint": 1,
    "LineString": 1,
    "MultiLineString": 2,
    "Polygon": 2,
    "MultiPolygon": 3,
}
TYPES = [*NESTING_DEPTHS, "GeometryCollection"]


class JsonNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text, self.value = text, float(text)

    def __eq__(self, other):
        return isinstance(other, JsonNumber) and Decimal(self.text) == Decimal(
            other.text
        )

    def __repr__(self):
        return self.text


def require(condition):
    if not condition:
        raise ValueError


def read_json(text):
    """Parse JSON text, returning None if it is invalid."""
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=lambda _: require(False),
        )
    except (TypeError, ValueError):
        return None


def read_object(text):
    value = read_json(text)
    return value if isinstance(value, dict) else None


def validate_geometry(geom_type, content):
    lines = {"LineString": [content], "MultiLineString": content}.get(geom_type, [])
    polygons = {"Polygon": [content], "MultiPolygon": content}.get(geom_type, [])
    require(all(len(line) >= 2 for line in lines))
    require(
        all(
            rings and all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings)
            for rings in polygons
        )
    )
    return geom_type, content


def coordinates(value, depth):
    require(isinstance(value, list))
    if depth:
        return [coordinates(item, depth - 1) for item in value]
    require(len(value) >= 2 and all(isinstance(number, JsonNumber) for number in value))
    require(math.isfinite(value[0].value) and math.isfinite(value[1].value))
    return value[0].value, value[1].value


def parse_geometry(value):
    """Convert a parsed GeoJSON object to a geometry. Raise ValueError if it is malformed."""
    require(isinstance(value, dict) and value.get("type") in TYPES)
    geom_type = value["type"]
    if geom_type == "GeometryCollection":
        require(isinstance(value.get("geometries"), list))
        return geom_type, [parse_geometry(member) for member in value["geometries"]]
    if value.get("coordinates") == []:
        return geom_type, []
    return validate_geometry(
        geom_type, coordinates(value.get("coordinates"), NESTING_DEPTHS[geom_type])
    )


def read_geojson(text, types=TYPES):
    try:
        geometry = parse_geometry(read_json(text))
    except ValueError:
        return None
    return geometry if geometry[0] in types else None


def read_wkt(text, types=TYPES):
    tokens = re.findall(r"[(),]|[^\s(),]+", (text or "").upper())[::-1]

    def parse_list(parse_item):
        require(tokens.pop() == "(")
        items = [parse_item()]
        while (token := tokens.pop()) == ",":
            items.append(parse_item())
        require(token == ")")
        return items

    def parse_number():
        require(
            re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?", tokens[-1])
            and math.isfinite(float(tokens[-1]))
        )
        return float(tokens.pop())

    def parse_coords(depth):
        return (
            parse_list(lambda: parse_coords(depth - 1))
            if depth
            else (parse_number(), parse_number())
        )

    def parse_point():
        [position] = parse_coords(1)
        return position

    def parse_tagged_geometry():
        geom_type = {name.upper(): name for name in TYPES}[tokens.pop()]
        if tokens[-1] == "EMPTY":
            tokens.pop()
            return geom_type, []
        if geom_type == "GeometryCollection":
            return geom_type, parse_list(parse_tagged_geometry)
        if geom_type == "MultiPoint":
            return geom_type, parse_list(
                lambda: parse_point() if tokens[-1] == "(" else parse_coords(0)
            )
        return validate_geometry(
            geom_type,
            (
                parse_point()
                if geom_type == "Point"
                else parse_coords(NESTING_DEPTHS[geom_type])
            ),
        )

    try:
        geometry = parse_tagged_geometry()
    except (ValueError, LookupError):
        return None
    return geometry if not tokens and geometry[0] in types else None


def write_wkt(geometry):
    geom_type, content = geometry

    def format_coords(value):
        if isinstance(value, tuple):
            return " ".join(
                format(Decimal(repr(float(number))).normalize(), "f")
                for number in value
            )
        return "(" + ", ".join(map(format_coords, value)) + ")"

    if not content:
        return f"{geom_type.upper()} EMPTY"
    if geom_type == "GeometryCollection":
        return f"GEOMETRYCOLLECTION ({', '.join(map(write_wkt, content))})"
    coords = (
        [content]
        if geom_type == "Point"
        else [[p] for p in content] if geom_type == "MultiPoint" else content
    )
    return f"{geom_type.upper()} {format_coords(coords)}"


def read_instant(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?"
        r"(?:(Z|[-+]\d\d(?::\d\d){0,2})(?:\[[^\[\]\s]+\])?)?",
        text,
        re.ASCII | re.IGNORECASE,
    )
    if not match:
        return None
    year, month, day, hour, minute, second = (
        int(part or 0) for part in match.groups()[:6]
    )
    fraction = match[7] or ""
    zone = (match[8] or "Z").upper()
    shift = timedelta()
    if text[10:20].upper() == "T24:00:00Z":
        hour, shift = 0, timedelta(days=1)
    if (hour, minute, second) == (23, 59, 60) and match[8] in ("Z", "z"):
        second = 59
    if zone != "Z":
        hours, minutes, seconds = [*map(int, zone[1:].split(":")), 0, 0][:3]
        shift = timedelta(hours=hours, minutes=minutes, seconds=seconds) * (
            1 if zone[0] == "-" else -1
        )
        if minutes > 59 or seconds > 59 or abs(shift) > timedelta(hours=18):
            return None
    try:
        return (
            datetime(
                year,
                month,
                day,
                hour,
                minute,
                second,
                int(fraction.ljust(6, "0")[:6]),
                UTC,
            )
            + shift
        )
    except ValueError:
        return None


ACCEPTED_JSON_TYPES = {
    "string": (str, JsonNumber),
    "int": JsonNumber,
    "double": JsonNumber,
    "boolean": bool,
    "timestamp": str,
}


def cast_value(value, spark_type):
    """Cast a parsed JSON value to the declared Spark type, returning None if the cast fails."""
    if not isinstance(value, ACCEPTED_JSON_TYPES[spark_type]):
        return None
    if spark_type == "int":
        rounded = (
            math.floor(Fraction(value.value) + Fraction(1, 2))
            if math.isfinite(value.value)
            else math.inf
        )
        return rounded if -(2**31) <= rounded < 2**31 else None
    if isinstance(value, JsonNumber):
        return value.value if spark_type == "double" else value.text
    if spark_type == "string":
        # Replace unpaired surrogates, which UTF-8 cannot encode.
        return value.encode(errors="replace").decode()
    return read_instant(value) if spark_type == "timestamp" else value


def write_wkb(geometry):
    geom_type, content = geometry

    def pack_with_count(items):
        return struct.pack("<I", len(items)) + b"".join(items)

    def pack_coords(value):
        return (
            struct.pack("<2d", *value)
            if isinstance(value, tuple)
            else pack_with_count([*map(pack_coords, value)])
        )

    if geom_type == "GeometryCollection":
        body = pack_with_count([*map(write_wkb, content)])
    elif geom_type.startswith("Multi"):
        body = pack_with_count(
            [write_wkb((geom_type.removeprefix("Multi"), item)) for item in content]
        )
    else:
        body = pack_coords(
            content or ((math.nan, math.nan) if geom_type == "Point" else [])
        )
    wkb_types = [
        "Point",
        "LineString",
        "Polygon",
        "MultiPoint",
        "MultiLineString",
        "MultiPolygon",
        "GeometryCollection",
    ]
    return struct.pack("<BI", 1, wkb_types.index(geom_type) + 1) + body
