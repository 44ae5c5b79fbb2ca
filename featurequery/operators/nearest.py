"""Exact k-nearest-neighbour join with no distance limit."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.functions import geometry
from featurequery.kernels.neighbours import (
    BoxTree,
    find_candidate_blocks,
    find_k_nearest,
    positions,
)
from featurequery.plans.columns import extent_of_points
from featurequery.plans.joins import salt_hot_keys
from featurequery.plans.ordering import range_partition
from featurequery.plans.staging import Staged, checkpoint, stage

_RANKED_DDL = "point BIGINT, rank INT, target BIGINT, gap DOUBLE"


def nearest_join(
    points: DataFrame, point_id: str, targets: DataFrame, target_id: str, k: int
) -> DataFrame:
    """Return ``(point_id, rank, target_id, distance)`` for the ``k`` nearest targets of each point.

    Both ids must be unique integers, and ties are broken by the lower target id. If the targets' measured
    size is small enough, they are broadcast and the points are not shuffled. Otherwise the targets are
    partitioned into blocks, and each point is routed to the few blocks that could contain its neighbours.
    """
    points = points.dropna(subset=["x", "y"]).selectExpr(
        f"bigint({point_id}) AS point", "x", "y"
    )
    targets = targets.dropna(subset=["x", "y"]).selectExpr(
        f"bigint({target_id}) AS target", "x", "y"
    )
    # Among targets with identical coordinates, only the k lowest ids can appear in the result.
    candidates = stage(
        _first(targets, Window.partitionBy("x", "y").orderBy("target"), k).drop("rank")
    )
    if not candidates.count:
        ranked = points.sparkSession.createDataFrame([], _RANKED_DDL)
    elif candidates.fits_broadcast and candidates.count <= settings.get_rows_per_task(
        points.sparkSession
    ):
        ranked = _search_broadcast(points, candidates, k)
    else:
        ranked = _search_blocks(points, candidates, k)
    return ranked.selectExpr(
        f"point AS {point_id}",
        "rank",
        f"target AS {target_id}",
        "sqrt(gap) AS distance",
    )


def _search_broadcast(points: DataFrame, targets: Staged, k: int) -> DataFrame:
    tree = BoxTree.of_points(targets.rows.toArrow(), k)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_k_nearest(pa.table(batch), tree, k).to_batches()

    return points.mapInArrow(search_batches, _RANKED_DDL)


def _search_blocks(points: DataFrame, targets: Staged, k: int) -> DataFrame:
    """Run a partitioned search over all targets, using a fixed-size sample to bound each point's search radius."""
    keyed_targets = targets.rows.withColumn(
        "_place", F.expr(geometry.z_order("x", "y"))
    )
    partitioned = checkpoint(
        range_partition(keyed_targets, targets.count, ["_place", "target"]).withColumn(
            "block", F.spark_partition_id()
        )
    )
    sample = _sample_targets(targets, k).toArrow()
    extents = partitioned.groupBy("block").agg(*extent_of_points()).toArrow()
    corners = positions(extents, "xmin", "ymin"), positions(extents, "xmax", "ymax")
    routing_trees = BoxTree.of_points(sample, k), BoxTree(
        extents["block"].to_numpy(), *corners, smallest_leaf=4
    )

    def route_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_candidate_blocks(
                pa.table(batch), *routing_trees, k
            ).to_batches()

    def search_block(query_points: pa.Table, block_targets: pa.Table) -> pa.Table:
        return find_k_nearest(query_points, BoxTree.of_points(block_targets, k), k)

    routed = checkpoint(
        points.mapInArrow(route_points, "point BIGINT, x DOUBLE, y DOUBLE, block INT")
    )
    queries, blocks = (
        side.groupBy("block", "_salt")
        for side in salt_hot_keys(routed, partitioned, ["block"])
    )
    block_neighbours = queries.cogroup(blocks).applyInArrow(search_block, _RANKED_DDL)
    return _first(
        block_neighbours, Window.partitionBy("point").orderBy("gap", "target"), k
    )


def _sample_targets(targets: Staged, k: int) -> DataFrame:
    """Hash-sample about one task's worth of targets without a shuffle, plus ``k`` more to guarantee enough rows."""
    n_buckets = math.ceil(
        targets.count / settings.get_rows_per_task(targets.rows.sparkSession)
    )
    is_sampled = F.pmod(F.xxhash64("target"), F.lit(n_buckets)) == 0
    return targets.rows.filter(is_sampled).union(
        targets.rows.filter(~is_sampled).limit(k)
    )


def _first(df: DataFrame, window: WindowSpec, k: int) -> DataFrame:
    """Return the top ``k`` rows of each window partition. Spark also applies the limit before the shuffle."""
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
