"""Nearest-neighbour search within one bounded block, vectorized over batches of points."""

import numpy as np
import pyarrow as pa

from featurequery.kernels.arrays import run_start_mask, expand_counts

_POINT_BATCH_SIZE = 2048


class BoxTree:
    """A balanced k-d tree over boxes. ``low`` and ``high`` have a row per axis; they are equal for points."""

    def __init__(
        self, ids: np.ndarray, low: np.ndarray, high: np.ndarray, smallest_leaf: int
    ):
        count, order = len(ids), np.arange(len(ids))
        self.levels = []
        for depth in range(max(count // smallest_leaf, 1).bit_length()):
            self.first = np.arange(2**depth) * count // 2**depth
            self.sizes = np.diff(self.first, append=count)
            lows = np.minimum.reduceat(low[:, order], self.first, axis=1)
            highs = np.maximum.reduceat(high[:, order], self.first, axis=1)
            self.levels.append((lows, highs))
            node, _ = expand_counts(self.sizes)
            order = order[
                np.lexsort((low[np.argmax(highs - lows, axis=0)[node], order], node))
            ]
        self.ids = ids[order]
        self.items = (low[:, order], high[:, order])

    @classmethod
    def of_points(cls, points: pa.Table, k: int) -> "BoxTree":
        return cls(
            points["target"].to_numpy(), positions(points), positions(points), max(k, 6)
        )

    def bound(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each point's squared distance to its ``k`` nearest items, using a nearby leaf."""
        node = np.zeros(points.shape[1], np.int64)
        for boxes in self.levels[1:]:
            node = 2 * node + (
                _squared_distance_to_box(points, boxes, 2 * node + 1)
                < _squared_distance_to_box(points, boxes, 2 * node)
            )
        sq_dists = np.array(
            [
                _squared_distance_to_box(points, self.items, self.first[node] + offset)
                for offset in range(self.sizes.min())
            ]
        )
        return np.sort(sq_dists, axis=0)[min(k, len(sq_dists)) - 1]

    def within(
        self, points: np.ndarray, max_sq_dist: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, item id and squared distance of all pairs within ``max_sq_dist``, in point order."""
        point = np.arange(len(max_sq_dist))
        node = np.zeros(len(max_sq_dist), np.int64)
        for boxes in self.levels[1:]:
            point = np.repeat(point, 2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            in_range = (
                _squared_distance_to_box(points.take(point, 1), boxes, node)
                <= max_sq_dist[point]
            )
            point, node = point[in_range], node[in_range]
        pair, offset = expand_counts(self.sizes[node])
        point = point[pair]
        item = self.first[node[pair]] + offset
        sq_dist = _squared_distance_to_box(points.take(point, 1), self.items, item)
        in_range = sq_dist <= max_sq_dist[point]
        return point[in_range], self.ids[item[in_range]], sq_dist[in_range]


def find_k_nearest(points: pa.Table, tree: BoxTree, k: int) -> pa.Table:
    """Return the ``k`` nearest targets of each ``point``, ranked by squared distance and then by id."""
    results = []
    for start in range(0, max(len(points), 1), _POINT_BATCH_SIZE):
        batch = points.slice(start, _POINT_BATCH_SIZE)
        point, target, sq_dist = tree.within(
            positions(batch), tree.bound(positions(batch), k)
        )
        order = np.lexsort((target, sq_dist, point))
        _, offset = expand_counts(
            np.diff(np.flatnonzero(run_start_mask(point)), append=len(point))
        )
        top_k = order[offset < k]
        rank = offset[offset < k].astype(np.int32) + 1
        ids = batch["point"].take(point[top_k])
        results.append(
            pa.table(
                {
                    "point": ids,
                    "rank": rank,
                    "target": target[top_k],
                    "gap": sq_dist[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def find_candidate_blocks(
    points: pa.Table, sample_tree: BoxTree, block_tree: BoxTree, k: int
) -> pa.Table:
    """Pair each point with every ``block`` that is no farther away than its ``k``-th nearest sampled target."""
    ranked = find_k_nearest(points, sample_tree, k)
    max_sq_dist = ranked["gap"].to_numpy()[np.roll(ranked["rank"].to_numpy() == 1, -1)]
    point, block, _ = block_tree.within(positions(points), max_sq_dist)
    return points.take(point).append_column("block", pa.array(block))


def positions(points: pa.Table, x_col: str = "x", y_col: str = "y") -> np.ndarray:
    return np.array([points[x_col].to_numpy(), points[y_col].to_numpy()])


def _squared_distance_to_box(
    points: np.ndarray, boxes: tuple[np.ndarray, np.ndarray], index: np.ndarray
) -> np.ndarray:
    dx, dy = points - np.minimum(
        np.maximum(points, boxes[0].take(index, 1)), boxes[1].take(index, 1)
    )
    return dx * dx + dy * dy
