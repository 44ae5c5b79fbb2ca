"""Tests for staging, size-aware joins and row numbering."""

import math
import re

import pytest
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.plans.columns import with_columns_once
from featurequery.plans.joins import lookup_join, salt_hot_keys
from featurequery.plans.ordering import number_rows
from featurequery.plans.staging import new_staging_path, get_shared_folder, stage
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_staging_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir and new_staging_path(
        spark, "x"
    ).startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_staging_size_estimate_includes_nested_values(spark):
    staged = stage(
        spark.range(10).selectExpr(
            "array_repeat(struct(repeat('x', 1000), map('k', sequence(1L, 500))), 20) AS wide"
        )
    )
    assert staged.count == 10 and 1_000_000 < staged.n_bytes < 1_200_000
    assert stage(spark.range(10).filter("id < 0"), highest="max(id)").metrics == {
        "highest": None
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, either_plan, skewed, how):
    lookup = stage(spark.range(200).selectExpr("id DIV 2 AS key", "id AS value"))
    joined_df = lookup_join(skewed, lookup, ["key"], how)
    assert_same_rows(
        joined_df.collect(), skewed.join(lookup.rows, "key", how).collect()
    )
    assert ("SortMergeJoin" in physical_plan(joined_df)) != lookup.fits_broadcast


def test_salting_splits_hot_and_null_keys(spark, skewed):
    with settings.configured(spark, {settings.ROWS_PER_TASK: 100}):
        salted_df, replicated_df = salt_hot_keys(
            skewed, spark.range(10).toDF("key"), ["key"]
        )
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 150
    )
    assert dict(replicated_df.groupBy("key").count().collect()) == {
        **dict.fromkeys(range(10), 1),
        7: math.ceil(1001 / 100),
    }


def test_rows_are_numbered_across_blocks(spark, either_plan, skewed):
    numbered_rows = number_rows(stage(skewed.fillna(-1)), ["key", "id"], "n").collect()
    assert [
        row.n for row in sorted(numbered_rows, key=lambda row: (row.key, row.id))
    ] == list(range(3000))


def test_numbering_plan_size_does_not_grow_with_block_count(spark, skewed):
    with settings.configured(spark, {settings.ROWS_PER_TASK: 30}):
        assert not re.search(
            r"(-?\d+,){20}", physical_plan(number_rows(stage(skewed), ["id"], "n"))
        )


def test_numbering_does_not_rescan_sorted_blocks_for_counts(spark, skewed):
    staged, sc = stage(skewed), spark.sparkContext
    sc.addJobTag("numbering")
    try:
        number_rows(staged, ["id"], "n")
    finally:
        sc.removeJobTag("numbering")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    # One job computes the block boundaries, one shuffles the rows, and one sorts and stages them.
    assert len(sc._jsc.sc().statusTracker().getJobIdsForTag("numbering")) == 3


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_null_and_duplicate_keys_are_numbered_without_gaps(
    spark, either_plan, skewed, count
):
    numbered_rows = number_rows(
        stage(skewed.filter(F.col("id") < count).select("key")), ["key"], "n"
    ).collect()
    sorted_rows = sorted(
        numbered_rows, key=lambda row: (-1 if row.key is None else row.key, row.n)
    )
    assert [row.n for row in sorted_rows] == list(range(count))


def test_expensive_expression_is_not_inlined_into_filters(spark):
    filtered_df = with_columns_once(spark.range(5), digest="md5(string(id))").filter(
        "digest > '1' AND digest < 'f'"
    )
    assert physical_plan(filtered_df).count("md5(") == 1
