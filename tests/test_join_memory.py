"""Tests for the per-task memory footprint of spatial joins on synthetic geometries."""

import math
import re
from dataclasses import replace

import pytest

from featurequery import settings
from featurequery.operators.spatial_join import spatial_join
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage
from tests.helpers import assert_same_rows, physical_plan, create_shapes_df

RING = [
    (10 * math.cos(math.tau * n / 400), 10 * math.sin(math.tau * n / 400))
    for n in range(400)
]
DISC = ("Polygon", [[*RING, RING[0]]])
INSIDE, ACROSS, BESIDE = (
    ("Polygon", [[(x, y), (x + 1, y), (x, y + 1), (x, y)]])
    for x, y in ((0, 0), (9.5, 0), (8.9, 8.9))
)


def iter_plan_nodes(plan):
    yield plan
    for n in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(n))


@pytest.fixture(scope="module")
def shuffled_join(spark):
    """Return the physical plan nodes of a spatial join that broadcasts neither side and selects only the IDs."""
    areas_df = create_shapes_df(spark, [DISC])
    lots_df = create_shapes_df(spark, [INSIDE, ACROSS]).selectExpr("*", "'x' AS remark")
    with settings.configured(
        spark, {settings.BROADCAST_BYTES: 0, "spark.sql.adaptive.enabled": False}
    ):
        pairs_df = spatial_join(areas_df.coalesce(1), lots_df.coalesce(1)).select(
            "a.id", "b.id"
        )
        return list(iter_plan_nodes(pairs_df._jdf.queryExecution().executedPlan()))


def test_exact_predicate_input_has_only_required_array_columns(shuffled_join):
    udf_nodes = [node for node in shuffled_join if node.nodeName() == "ArrowEvalPython"]
    input_fields = [
        field for node in udf_nodes for field in node.child().schema().fields()
    ]
    assert {
        field.name()
        for field in input_fields
        if "array" in field.dataType().catalogString()
    } == {"_a", "_b"}


def test_geometries_are_joined_to_pairs_without_sorting(shuffled_join):
    assert "Sort" not in [node.nodeName() for node in shuffled_join]


def test_unused_columns_are_pruned_before_shuffling_pairs(shuffled_join):
    shuffle_schemas = [
        node.schema().catalogString()
        for node in shuffled_join
        if node.nodeName() == "Exchange"
    ]
    assert {"remark" in schema for schema in shuffle_schemas if "_a_id" in schema} == {
        False
    }


def test_hash_join_partition_count_scales_with_table_size(spark):
    keys_df = spark.range(10)
    joined_df = lookup_join(
        keys_df, replace(stage(keys_df), n_bytes=16 << 30, unique_by="id"), ["id"]
    )
    assert re.findall(
        r"_salt#\d+L, (\d+)\), REPARTITION", physical_plan(joined_df)
    ) == ["1024", "1024"]


def test_join_keeps_duplicates_and_null_ids_but_skips_unusable_geometries(
    spark, either_plan
):
    areas_df = create_shapes_df(spark, [DISC, DISC, None]).selectExpr(
        "7L AS id", "geometry"
    )
    lots_df = create_shapes_df(
        spark, [INSIDE, ACROSS, BESIDE, None, "POLYGON EMPTY", "POLYGON (("]
    )
    pairs_df = spatial_join(
        areas_df.coalesce(1),
        lots_df.selectExpr("nullif(id, 0) AS id", "geometry").coalesce(1),
    )
    assert_same_rows(pairs_df.select("a.id", "b.id").collect(), [(7, None), (7, 1)] * 2)
