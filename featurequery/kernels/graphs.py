"""Graph algorithms that run locally on a single bounded block of edges."""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from featurequery.kernels.arrays import lists


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the connected components of ``(source, target, place)`` edges.

    Yields each ``node``, the lowest node in its component as ``root``, and a ``place`` of that root.
    """
    edges = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    *endpoints, edge_place = np.concatenate(edges, axis=1)
    nodes, (a, b) = np.unique(np.array(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    place = np.zeros(len(nodes), np.int64)
    place[a], place[b] = edge_place, edge_place
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    yield pa.record_batch({"node": nodes, "root": nodes[root], "place": place[root]})


def pack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a block of undirected edges into a single row in compressed sparse row (CSR) format.

    Node ``n`` is located at ``x[n], y[n]``, and its edges start at offset ``first[n]``.
    """
    if not (batches := list(batches)):
        return
    block, x1, y1, x2, y2, length = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    # Adding zero normalizes -0.0 to 0.0, so both map to the same position.
    nodes, sources = np.unique(
        np.append(x1 + 1j * y1, x2 + 1j * y2) + 0j, return_inverse=True
    )
    order = np.argsort(sources)
    packed = {
        "x": nodes.real,
        "y": nodes.imag,
        "first": np.searchsorted(sources[order], np.arange(len(nodes) + 1)).astype(
            np.int32
        ),
        "neighbour": np.roll(sources, len(length))[order].astype(np.int32),
        "length": np.tile(length, 2)[order],
    }
    arrays = {name: lists(values, [len(values)]) for name, values in packed.items()}
    yield pa.record_batch({"block": block[:1], **arrays})


def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate the candidate distances in ``offers`` through each block.

    Yields the boundary nodes (``doors``), their updated distances (``reached``) and the indices that ``improved``.
    """
    for block in _iter_rows(batches):
        boundary = _values(block, "doors")
        known = _values(block, "reached")
        indices, candidates = (
            column.to_numpy() for column in block["offers"].flatten().flatten()
        )
        distances = _run_dijkstra(
            block,
            boundary[indices],
            candidates,
            dict(zip(boundary.tolist(), known.tolist())),
        )[boundary]
        improved = np.flatnonzero(distances < known).astype(np.int32)
        columns = {
            "reached": lists(distances, [len(boundary)]),
            "improved": lists(improved, [len(improved)]),
        }
        yield pa.record_batch(
            {"block": block["block"], "doors": block["doors"], **columns}
        )


def settle_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield all nodes of each block with their shortest-path distances."""
    for block in _iter_rows(batches):
        distances = _run_dijkstra(
            block, _values(block, "doors"), _values(block, "reached"), {}
        )
        yield pa.record_batch(
            {"x": _values(block, "x"), "y": _values(block, "y"), "distance": distances}
        )


def _run_dijkstra(
    block: pa.RecordBatch,
    sources: np.ndarray,
    source_distances: np.ndarray,
    known: dict[int, float],
) -> np.ndarray:
    """Run multi-source Dijkstra, expanding a node with a ``known`` distance only if a shorter path to it is found."""
    offsets, neighbours, lengths = (
        _values(block, name).tolist() for name in ("first", "neighbour", "length")
    )
    distances = [known.get(node, math.inf) for node in range(len(offsets) - 1)]
    queue = sorted(zip(source_distances.tolist(), sources.tolist()))
    while queue:
        distance, node = heapq.heappop(queue)
        if distance < distances[node]:
            distances[node] = distance
            for edge in range(offsets[node], offsets[node + 1]):
                if distance + lengths[edge] < distances[neighbours[edge]]:
                    heapq.heappush(queue, (distance + lengths[edge], neighbours[edge]))
    return np.array(distances)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _values(row: pa.RecordBatch, name: str) -> np.ndarray:
    return row[name].flatten().to_numpy()
