"""Spatial partitions with roughly equal geometry counts, so that one task can hold everything in a region.

The plane is split into strips from west to east, and each strip into partitions from south to north (Leutenegger,
Lopez and Edgington, "STR: a simple and efficient algorithm for R-tree packing", 1997). The boundaries are approximate
quantiles. They affect only load balancing: every point always belongs to exactly one partition.
"""

import math
from collections.abc import Collection, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurequery.functions.sqltext import doubles

PARTITION_COLUMN = "_sheet"
SHEET_BYTES = 8 << 20
_MIN_BYTES_PER_TASK = 256 << 10


class SpatialPartitioner:
    """Spatial partitioner for rows that have an ``extent`` and represent ``n_bytes`` of geometry data.

    Partition ids start at 0. Each partition includes its west and south boundaries.
    """

    def __init__(self, rows: DataFrame, extent: str, n_bytes: int):
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            1,
            math.ceil(n_bytes / SHEET_BYTES),
            min(parallelism, n_bytes // _MIN_BYTES_PER_TASK),
        )
        n_strips = math.isqrt(n_partitions)
        self._wests = _build_boundaries(
            rows.agg(_quantile_splits(f"{extent}.xmin", n_strips)).first()[0]
            if n_strips > 1
            else []
        )
        strips = rows.groupBy(F.expr(self._strip(f"{extent}.xmin")).alias("_strip"))
        y_splits = (
            dict(
                strips.agg(
                    _quantile_splits(
                        f"{extent}.ymin", math.ceil(n_partitions / n_strips)
                    )
                ).collect()
            )
            if n_partitions > 1
            else {}
        )
        self._souths = [
            _build_boundaries(y_splits.get(strip, []))
            for strip in range(len(self._wests))
        ]
        *self._firsts, self.count = accumulate(map(len, self._souths), initial=0)

    def deal(
        self, rows: DataFrame, extent: str, excluded_ids: Collection[int] = ()
    ) -> DataFrame:
        """Replicate each row to every non-excluded partition its extent intersects, storing the id in ``_sheet``."""
        exploded = rows.withColumn(
            PARTITION_COLUMN, F.explode_outer(F.expr(self.reached(extent)))
        )
        return exploded.filter(
            ~F.col(PARTITION_COLUMN).isin(*excluded_ids)
        ).repartitionById(self.count, PARTITION_COLUMN)

    def reached(self, extent: str) -> str:
        """Return SQL for the array of ids of the partitions that an extent intersects."""
        south, north = (
            self._in_strip("strip", f"{extent}.{bound}") for bound in ("ymin", "ymax")
        )
        west, east = (self._strip(f"{extent}.{bound}") for bound in ("xmin", "xmax"))
        return f"flatten(transform(sequence({west}, {east}), strip -> sequence({south}, {north})))"

    def at(self, x: str, y: str) -> str:
        """Return SQL for the id of the partition that contains a point."""
        return self._in_strip(self._strip(x), y)

    def begins_before(self, x: str, y: str) -> str:
        """Return SQL that checks that a point is neither west nor south of the row's partition (``_sheet``)."""
        min_xs, min_ys = zip(
            *(
                (west, south)
                for west, strip in zip(self._wests, self._souths)
                for south in strip
            )
        )
        return f"{doubles(min_xs)}[{PARTITION_COLUMN}] <= {x} AND {doubles(min_ys)}[{PARTITION_COLUMN}] <= {y}"

    def _strip(self, x: str) -> str:
        return _boundary_index_sql(doubles(self._wests), x)

    def _in_strip(self, strip: str, y: str) -> str:
        y_boundaries = f"array({', '.join(map(doubles, self._souths))})[{strip}]"
        return f"(array({', '.join(map(str, self._firsts))})[{strip}] + {_boundary_index_sql(y_boundaries, y)})"


def _quantile_splits(coordinate: str, parts: int) -> Column:
    return F.percentile_approx(
        coordinate, [part / parts for part in range(1, parts)], 100 * parts
    )


def _build_boundaries(splits: Iterable[float]) -> list[float]:
    return sorted({-math.inf, *splits})


def _boundary_index_sql(boundaries: str, coordinate: str) -> str:
    return f"(size(filter({boundaries}, _border -> _border <= {coordinate})) - 1)"
