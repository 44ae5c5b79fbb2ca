"""Tests for self-joins on a layer of synthetic squares split into many spatial partitions (sheets)."""

import random
from itertools import combinations, product

import pytest

from featurequery import settings
from featurequery.operators import candidates, sheets
from featurequery.operators.spatial_join import self_join
from tests.helpers import assert_same_rows, create_shapes_df


def create_squares_df(spark, squares):
    rings = (
        [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
        for x, y, side in squares
    )
    return create_shapes_df(
        spark, [*(("Polygon", [ring]) for ring in rings), None, "POLYGON EMPTY"]
    )


@pytest.mark.parametrize("overload", [None, "pairs", "bytes"])
def test_each_pair_is_found_once_regardless_of_partition_boundaries(
    spark, monkeypatch, overload
):
    rng = random.Random(3)
    squares = [(x, y, 1) for x, y in product(range(-10, 10), repeat=2)] + [
        (-1e6, -1e6, 2e6)
    ]
    squares += [
        (rng.randint(-12, 8), rng.randint(-12, 8), rng.choice([0.25, 3, 9]))
        for _ in range(20)
    ]
    squares += [(5.25, 5.25, 0.5 + n / 64) for n in range(120 if overload else 0)]
    monkeypatch.setattr(sheets, "SHEET_BYTES", 12_000)
    if overload == "bytes":
        monkeypatch.setattr(candidates, "_MOST_SHEET_BYTES", 48_000)
    partition_counts = []
    original_overloaded = candidates._overloaded

    def spy_overloaded(partitioning, *args):
        skewed_partitions = original_overloaded(partitioning, *args)
        partition_counts.append((len(skewed_partitions), partitioning.count))
        return skewed_partitions

    monkeypatch.setattr(candidates, "_overloaded", spy_overloaded)
    with settings.configured(
        spark, {settings.ROWS_PER_TASK: 2500} if overload == "pairs" else {}
    ):
        pairs_df = candidates.find_within_layer(
            create_squares_df(spark, squares)
        ).selectExpr("least(a.id, b.id)", "greatest(a.id, b.id)")
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(squares), 2)
        if all(
            a[axis] <= b[axis] + b[2] and b[axis] <= a[axis] + a[2] for axis in (0, 1)
        )
    ]
    assert_same_rows(pairs_df.collect(), expected)
    ((skewed_count, total_count),) = partition_counts
    assert (
        total_count > 9
        and skewed_count < total_count
        and bool(skewed_count) == bool(overload)
    )


def test_layer_with_only_null_or_empty_geometries_has_no_pairs(spark):
    assert self_join(create_squares_df(spark, []), "id", "touches").collect() == []
