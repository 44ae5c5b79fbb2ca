"""Tests for connected components, shortest paths, density clustering, tiling, interpolation and k-means.

The synthetic inputs include long chains, high-degree nodes and dense clusters.
"""

import math
import random
from itertools import pairwise

import pytest

from featurequery.operators.centres import k_means
from featurequery.operators.clustering import find_density_clusters
from featurequery.operators.estimation import interpolate
from featurequery.operators.graph import connected_components, shortest_distances
from featurequery.operators.tiles import assign_balanced_tiles, count_points_per_tile
from tests.brute import graphs
from tests.brute.geometry import components
from tests.checks import check_centres, check_tiles
from tests.helpers import assert_same_rows, create_points_df


def generate_random_points(count, x=0.0, y=0.0, side=1.0):
    rng = random.Random(count)
    return [(x + side * rng.random(), y + side * rng.random()) for _ in range(count)]


LAYOUTS = {
    "one position": [(3.0, 4.0)] * 50,
    "five positions": generate_random_points(5) * 30,
    "a third at one position": generate_random_points(2000) + [(0.5, 0.5)] * 1000,
    "a cross": [(x, 0.5) for x, _ in generate_random_points(1500)]
    + [(0.5, y) for _, y in generate_random_points(1501)],
    "a town and outliers": generate_random_points(3000, 30, 50, 0.01)
    + [(0.0, 0.0), (-30.0, 50.0), (50.0, 30.0)],
}


def test_connected_components_of_chain_star_and_random_edges(spark, either_plan):
    rng = random.Random(13)
    chain = rng.sample(range(-300, 300), 600)
    edges = [(a, b, n / 100, 0.0) for n, (a, b) in enumerate(pairwise(chain))]
    edges += [(1000 + n, 1150, 5.0, 5.0) for n in range(300)]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2000, 2150), rng.random(), 9.0)
        for _ in range(80)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT, x DOUBLE, y DOUBLE")
    )
    assert_same_rows(
        result_df.collect(),
        [
            (node, min(members))
            for node, members in components(edge[:2] for edge in edges).items()
        ],
    )


def test_shortest_distances_across_blocks(spark, either_plan):
    rng = random.Random(14)
    nodes = [(float(i), float(j)) for i in range(10) for j in range(10)]
    edges = [
        ((x, y), (x + dx, y + 1 - dx), rng.uniform(1, 9))
        for x, y in nodes
        for dx in (0, 1)
        if rng.random() < 0.8
    ]
    edges += [
        edges[0],
        ((0.0, 0.0), (-0.0, 0.0), 2.0),
        ((-0.0, 0.0), (0.0, 1.0), 0.0),
        ((50.0, 50.0), (51.0, 50.0), 1.0),
    ]
    edges_df = spark.createDataFrame(
        [(*a, *b, length) for a, b, length in edges],
        "x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE, length DOUBLE",
    )
    sources = [(0.0, 0.0), edges[100][0]]
    assert_same_rows(
        shortest_distances(edges_df, create_points_df(spark, sources)).collect(),
        graphs.shortest_distances(edges, sources),
    )


def test_density_clusters_of_sparse_and_dense_points(spark, either_plan):
    # Two dense diagonal clusters whose bounding boxes are within the search radius but whose points are not,
    # and two dense arcs connected only at their midpoints.
    diagonals = [
        (20 + n / 400 + offset, 20.3 - n / 400 + offset)
        for n in range(100)
        for offset in (0, 0.708)
    ]
    arcs = [
        (30 + side + (2 * side - 1) * 0.1 * (n / 50 - 1) ** 2, 30 + n / 400)
        for n in range(100)
        for side in (0, 1)
    ]
    positions = (
        generate_random_points(250, side=15)
        + generate_random_points(300, 3, 3, 1.5)
        + [(40.0, 40.0)] * 5
        + [(45.0, 45.0)] * 4
        + diagonals
        + arcs
    )
    result_df = find_density_clusters(
        create_points_df(spark, [*positions, (None, None)]),
        "id",
        reach=1.0,
        min_points=5,
        crowd=8,
    )
    assert_same_rows(
        result_df.collect(), graphs.density_clusters(dict(enumerate(positions)), 1.0, 5)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_assigns_balanced_tiles_with_finite_bounds(spark, layout):
    tiled_df = assign_balanced_tiles(create_points_df(spark, LAYOUTS[layout]), 64)
    tiles = (
        tiled_df.groupBy("tile_id", "xmin", "ymin", "xmax", "ymax").count().collect()
    )
    check_tiles(tiles, LAYOUTS[layout])
    assert all(math.isfinite(bound) for tile in tiles for bound in tile)


def test_all_null_coordinates_produce_one_empty_tile(spark):
    assert count_points_per_tile(
        create_points_df(spark, [(None, None)]), 64
    ).collect() == [(0, 0, 0, 1, 1, 0)]


@pytest.mark.parametrize("unit", [1e13, 1e-8, 1e300])
def test_interpolation_preserves_precision_at_any_scale(spark, unit):
    readings_df = create_points_df(
        spark, generate_random_points(500, side=3)
    ).selectExpr("*", "timestamp_seconds(id * 900) AS at")
    baseline_df, scaled_df = (
        interpolate(
            readings_df.selectExpr("*", f"(x * y + hour(at)) * {factor}D AS value"),
            readings_df,
            "value",
            "at",
        )
        for factor in (1.0, unit)
    )
    rescaled_df = scaled_df.selectExpr("id", f"predicted / {unit}D")
    assert_same_rows(
        rescaled_df.collect(), baseline_df.select("id", "predicted").collect()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_k_means_returns_valid_centroids(spark, layout):
    check_centres(
        k_means(create_points_df(spark, LAYOUTS[layout]), per_side=4).collect(),
        dict(enumerate(LAYOUTS[layout])),
    )
