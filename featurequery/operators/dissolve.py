"""Dissolve adjacent polygons that share an attribute value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.functions import geometry, topology
from featurequery.operators.copies import DuplicateGroups
from featurequery.operators.graph import connected_components
from featurequery.operators.spatial_join import find_intersecting_pairs
from featurequery.plans.columns import union_all, with_columns_once
from featurequery.plans.joins import lookup_join
from featurequery.plans.ordering import number_rows
from featurequery.plans.staging import checkpoint, stage


def dissolve(
    polygons: DataFrame, id_column: str, by: str, fan_in: int = 512
) -> DataFrame:
    """Union each connected component of intersecting polygons that have the same ``by`` value.

    Returns ``(group_id, by, n_members, geometry)``, where ``group_id`` is the group's lowest id. No task merges
    more than ``fan_in`` shapes at once: larger groups are first merged in batches of nearby shapes, which removes
    their internal boundaries.
    """
    valid = polygons.filter(f"{geometry.is_non_empty('geometry')} AND {by} IS NOT NULL")
    duplicates = DuplicateGroups(
        valid.selectExpr(f"{id_column} AS node", by, "geometry"), "node", [by]
    )
    shapes = duplicates.originals(by, "n_copies").withColumnRenamed(
        "n_copies", "n_members"
    )
    pairs = find_intersecting_pairs(shapes, where=f"a.{by} = b.{by}")
    edges = pairs.selectExpr(
        "a.node AS source",
        "b.node AS target",
        "a.geometry.xmin AS x",
        "a.geometry.ymin AS y",
    )
    labelled = shapes.join(connected_components(edges), "node", "left")
    parts = checkpoint(
        labelled.selectExpr(
            "coalesce(component, node) AS group_id", by, "n_members", "geometry"
        )
    )

    small_groups = []
    while (
        large_groups := stage(
            parts.groupBy("group_id").count().filter(F.col("count") > fan_in)
        )
    ).count:
        small_groups.append(lookup_join(parts, large_groups, ["group_id"], "left_anti"))
        with_sort_keys = lookup_join(
            parts, large_groups, ["group_id"], "left_semi"
        ).selectExpr(
            "*",
            f"{geometry.z_order('geometry.xmin', 'geometry.ymin')} AS _place",
            "xxhash64(geometry) AS _tie",
        )
        batches = number_rows(
            stage(with_sort_keys), ["group_id", "_place", "_tie"], "_run"
        ).withColumn("_run", F.expr(f"_run DIV {fan_in}"))
        parts = checkpoint(
            _union_geometries(batches, "group_id", by, "_run").drop("_run")
        )
    return _union_geometries(union_all([*small_groups, parts]), "group_id", by)


def _union_geometries(parts: DataFrame, *keys: str) -> DataFrame:
    aggregated = parts.groupBy(*keys).agg(
        F.sum("n_members").alias("n_members"),
        F.collect_list("geometry").alias("geometry"),
    )
    return with_columns_once(aggregated, geometry=topology.union("geometry"))
