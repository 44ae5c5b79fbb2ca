"""Tests for join operators on synthetic layers with spatial skew, duplicates and widely varying geometry sizes."""

import math
import random
from collections import Counter
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.functions import measures, wkt
from featurequery.operators import candidates, nearest
from featurequery.operators.copies import DuplicateGroups
from featurequery.operators.dissolve import dissolve
from featurequery.operators.distance_join import join_nearby_lines, snap_to_lines
from featurequery.operators.nearest import nearest_join
from featurequery.operators.point_join import aggregate_per_point, join_points
from featurequery.operators.spatial_join import clip, overlay, self_join, spatial_join
from featurequery.operators.visits import find_zone_visits
from featurequery.plans.staging import stage
from tests.brute.formats import read_wkt
from tests.brute.geometry import ShapePair, Shape, holds, intersects, is_valid
from tests.helpers import (
    assert_same_rows,
    forbidden_kernels,
    physical_plan,
    create_points_df,
    create_shapes_df,
)
from tests.random_shapes import Lattice, make_disc


def make_square(x, y, side):
    return "Polygon", [
        [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    ]


def make_star(num_vertices):
    """Build a star polygon with a hole and vertices on a 1/16 grid. A high vertex count splits it into many chips."""
    rng = random.Random(num_vertices)
    polar_coords = [
        (n * math.tau / num_vertices, rng.uniform(24, 32)) for n in range(num_vertices)
    ]
    ring = [
        (round(r * math.cos(angle)) / 16, round(r * math.sin(angle)) / 16)
        for angle, r in polar_coords
    ]
    return "Polygon", [[*ring, ring[0]], make_square(-0.5, -0.5, 1.0)[1][0]]


def make_mixed_layer(seed, count):
    lattice = Lattice(seed, size=8)
    return [
        *(lattice.valid() for _ in range(count)),
        make_square(-1e6, -1e6, 2e6),
        make_square(1.0, 1.0, 2**-20),
        *[make_square(0.0, 0.0, 1.0)] * 4,
    ]


@pytest.mark.parametrize("decimal", [False, True])
def test_point_join_matches_brute_force(spark, either_plan, decimal):
    lattice = Lattice(seed=6, decimal=decimal)
    shapes = [
        *(lattice.valid() for _ in range(25)),
        make_star(40),
        make_square(-1e6, -1e6, 2e6),
    ]
    steps = range(-2, 19)
    positions = [
        (
            (round(30 + i / 40, 3), round(50 + j / 40, 3))
            if decimal
            else (i / 4 - 2, j / 4 - 2)
        )
        for i in steps
        for j in steps
    ]
    positions += [positions[200]] * 200
    points_df = create_points_df(spark, [*positions, (None, None)])
    layer_df = create_shapes_df(spark, [*shapes, "POINT EMPTY", None], "shape")
    locations = {
        (p, s): shape.locate(point)
        for s, shape in enumerate(map(Shape, shapes))
        for p, point in enumerate(positions)
    }

    intersecting_df = join_points(points_df, layer_df).select("id", "shape")
    assert_same_rows(
        intersecting_df.collect(),
        [pair for pair in locations if locations[pair] != "exterior"],
    )
    assert "Python" not in physical_plan(intersecting_df)
    interior_df = join_points(
        points_df, layer_df.filter("geometry.type LIKE '%Polygon'"), interior_only=True
    ).select("id", "shape")
    assert_same_rows(
        interior_df.collect(),
        [
            (p, s)
            for p, s in locations
            if locations[p, s] == "interior" and shapes[s][0].endswith("Polygon")
        ],
    )


def test_point_join_is_exact_near_edge(spark):
    rng = random.Random(7)
    triangle = "Polygon", [[(-12.3, -0.7), (45.6, 78.9), (-50.0, 60.0), (-12.3, -0.7)]]
    positions = [
        (-12.3 + 57.9 * fraction, -0.7 + 79.6 * fraction)
        for fraction in (rng.random() for _ in range(500))
    ]
    actual = (
        join_points(
            create_points_df(spark, positions),
            create_shapes_df(spark, [triangle], "shape"),
        )
        .select("id")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (n,)
            for n, point in enumerate(positions)
            if Shape(triangle).locate(point) != "exterior"
        ],
    )
    assert 0 < len(actual) < len(positions)


def test_aggregate_per_point_preserves_unmatched_points(spark, either_plan):
    points_df = create_points_df(
        spark,
        [(0.5, 0.5), (1.0, 1.0), (9.0, 9.0), (1e300, -1e300), *[(None, None)] * 50],
    )
    counts_df = aggregate_per_point(
        points_df,
        create_shapes_df(
            spark, [make_square(0.0, 0.0, 1.0), make_square(1.0, 1.0, 4.0)], "shape"
        ),
        n="count(*)",
    )
    assert [row.n for row in sorted(counts_df.collect())] == [1, 2] + [0] * 52


def test_spatial_join_and_overlay_match_brute_force(spark, either_plan):
    left_shapes = make_mixed_layer(8, 20)
    right_shapes = make_mixed_layer(9, 14)
    left_df = create_shapes_df(spark, [*left_shapes, None])
    right_df = create_shapes_df(spark, [*right_shapes, "POLYGON EMPTY"])
    pairs = product(
        enumerate(map(Shape, left_shapes)), enumerate(map(Shape, right_shapes))
    )
    intersecting = {
        (i, j): ShapePair(left, right)
        for (i, left), (j, right) in pairs
        if intersects(left, right)
    }
    assert_same_rows(
        spatial_join(left_df, right_df, "within").select("a.id", "b.id").collect(),
        [key for key in intersecting if intersecting[key].holds("within")],
    )
    overlay_df = overlay(left_df, right_df).filter(
        "'GeometryCollection' NOT IN (a.geometry.type, b.geometry.type)"
    )
    expected = [
        (*key, pair.length, float(pair.area))
        for key, pair in intersecting.items()
        if "GeometryCollection" not in (pair.a.geometry[0], pair.b.geometry[0])
    ]
    assert_same_rows(
        overlay_df.select("a.id", "b.id", "length", "area").collect(), expected
    )


@pytest.mark.parametrize("swapped", [False, True])
def test_rasterizing_complex_shapes_does_not_change_results(spark, swapped):
    _, (ring, _) = make_star(90)
    complex_shapes = [
        make_star(90),
        ("LineString", ring[:70]),
        ("GeometryCollection", [make_star(90), make_square(-1.0, -1.0, 1.0)]),
    ]
    small_shapes = [
        make_square(i / 2, j / 2, 1 / 8) for i in range(-5, 5) for j in range(-5, 5)
    ]
    small_shapes += [
        ("LineString", [(i / 4, 1.0), (i / 4, 1.125)]) for i in range(-9, 9)
    ] + [("Point", point) for point in ring[:9]]
    left_shapes, right_shapes = (
        (complex_shapes, small_shapes) if swapped else (small_shapes, complex_shapes)
    )
    pairs = product(
        enumerate(map(Shape, left_shapes)), enumerate(map(Shape, right_shapes))
    )
    intersecting = {
        (i, j): ShapePair(left, right)
        for (i, left), (j, right) in pairs
        if intersects(left, right)
    }
    left_df = create_shapes_df(spark, left_shapes)
    right_df = create_shapes_df(spark, right_shapes)
    predicate = "contains" if swapped else "within"
    expected = [key for key, pair in intersecting.items() if pair.holds(predicate)]
    assert_same_rows(
        spatial_join(left_df, right_df, predicate).select("a.id", "b.id").collect(),
        expected,
    )
    overlay_df = overlay(left_df, right_df).filter(
        "'GeometryCollection' NOT IN (a.geometry.type, b.geometry.type)"
    )
    expected = [
        (*key, pair.length, float(pair.area))
        for key, pair in intersecting.items()
        if key[not swapped] != 2
    ]
    assert_same_rows(
        overlay_df.select("a.id", "b.id", "length", "area").collect(), expected
    )


def test_shapes_away_from_polygon_boundary_skip_kernel(spark, either_plan):
    squares_df = create_shapes_df(
        spark,
        [make_square(i / 4, j / 4, 0.25) for i in range(-8, 8) for j in range(-8, 8)],
    )
    squares_df = squares_df.union(create_shapes_df(spark, [make_square(4.5, 4.5, 3.0)]))
    disc_df = create_shapes_df(spark, [make_disc(5, 10_000)])
    with forbidden_kernels(spark):
        assert spatial_join(squares_df, disc_df, "within").count() == 256
        assert overlay(disc_df, squares_df).groupBy().sum("area", "length").first() == (
            16,
            0,
        )


def test_outer_semi_and_anti_joins(spark):
    left_df = create_shapes_df(
        spark, ["POINT (1 1)", "POINT (9 9)", "POINT EMPTY", None]
    )
    left_df = left_df.union(left_df)
    right_df = create_shapes_df(
        spark, [make_square(0.0, 0.0, 1.0), make_square(1.0, 1.0, 1.0)]
    )
    outer_df = spatial_join(left_df, right_df, how="left").select("a.id", "b.id")
    assert_same_rows(
        outer_df.collect(), [(0, 0), (0, 1), (1, None), (2, None), (3, None)] * 2
    )
    for how, expected_ids in (("left_semi", [0, 0]), ("left_anti", [1, 1, 2, 2, 3, 3])):
        result_df = spatial_join(left_df, right_df, how=how)
        assert (
            result_df.columns == left_df.columns
            and sorted(row.id for row in result_df.collect()) == expected_ids
        )


@pytest.mark.parametrize("decimal", [False, True])
def test_clipped_geometries_are_valid_and_match_intersection_size(spark, decimal):
    lattice = Lattice(seed=15, size=7, decimal=decimal)
    features = [
        lattice.valid(geometry_type)
        for geometry_type in [
            "LineString",
            "MultiLineString",
            "Polygon",
            "MultiPolygon",
        ]
        * 5
    ]
    windows = [
        lattice.valid(geometry_type)
        for geometry_type in ["Polygon", "MultiPolygon"] * 3
    ]
    clipped_df = clip(
        create_shapes_df(spark, features), create_shapes_df(spark, windows)
    )
    wkt_rows = clipped_df.selectExpr("a.id", "b.id", wkt.write("piece")).collect()
    actual = {(i, j): Shape(read_wkt(text)) for i, j, text in wkt_rows}
    for (i, feature), (j, window) in product(
        enumerate(map(Shape, features)), enumerate(map(Shape, windows))
    ):
        assert ((i, j) in actual) == intersects(feature, window)
        if clipped := actual.get((i, j)):
            pair = ShapePair(feature, window)
            sizes = (
                (clipped.length, pair.length)
                if feature.dim == 1
                else (clipped.area, float(pair.area))
            )
            assert math.isclose(*sizes, abs_tol=1e-12) and is_valid(clipped.geometry)
            assert not pair.holds("within") or clipped.geometry == feature.geometry


def test_skewed_candidate_pairs_are_distributed_across_tasks(spark):
    lines_df = create_shapes_df(
        spark,
        [("LineString", [(0.5, 0.5), (0.7, 0.6 + n / 20_000)]) for n in range(2000)],
    )
    with settings.configured(spark, {settings.ROWS_PER_TASK: 20_000}):
        pairs_df = candidates.find_within_layer(lines_df).selectExpr(
            "spark_partition_id() AS task", "a.id + b.id AS both"
        )
        counts, sums = zip(
            *pairs_df.groupBy("task")
            .agg(F.count("*"), F.sum("both"))
            .drop("task")
            .collect()
        )
    assert (
        sum(counts) == math.comb(2000, 2)
        and sum(sums) == 1999 * sum(range(2000))
        and max(counts) <= 100_000
    )


def test_target_sample_size_is_independent_of_target_count(spark):
    with settings.configured(spark, {settings.ROWS_PER_TASK: 1000}):
        for count in (20_000, 400_000):
            sample_df = nearest._sample_targets(
                stage(spark.range(count).toDF("target")), 3
            )
            assert (
                800 < sample_df.count() < 1200
                and "TakeOrdered" not in physical_plan(sample_df)
            )


def test_large_layer_is_not_shuffled_when_joined_to_few_shapes_of_any_size(spark):
    large_layer = [
        make_square(float(i), float(j), 1.0) for i in range(30) for j in range(30)
    ]
    small_layer = [
        ("Point", (3.0, 4.5)),
        make_square(7.5, 7.5, 1.0),
        make_square(20.0, 20.0, 50.0),
    ]
    with settings.configured(spark, {settings.BROADCAST_BYTES: 20_000}):
        pairs_df = spatial_join(
            create_shapes_df(spark, large_layer), create_shapes_df(spark, small_layer)
        ).select("a.id", "b.id")
    assert "hashpartitioning" not in physical_plan(pairs_df)
    assert Counter(shape_id for _, shape_id in pairs_df.collect()) == {
        0: 2,
        1: 4,
        2: 121,
    }


@pytest.mark.parametrize("predicate", ["touches", "overlaps", "crosses"])
def test_self_join_matches_brute_force(spark, predicate):
    layer = make_mixed_layer(10, 16)
    result_df = self_join(create_shapes_df(spark, layer), "id", predicate).select(
        "a.id", "b.id"
    )
    pairs = combinations(enumerate(map(Shape, layer)), 2)
    assert_same_rows(
        result_df.collect(),
        [(i, j) for (i, left), (j, right) in pairs if holds(predicate, left, right)],
    )


def test_duplicate_geometries_are_not_paired_with_each_other(spark):
    layer_df = create_shapes_df(
        spark, [make_square(0.0, 0.0, 2.0), make_square(1.0, 1.0, 2.0)]
    )
    duplicates_df = layer_df.selectExpr(
        "explode(sequence(id, id * 50000)) AS id", "'farm' AS use", "geometry"
    )
    assert self_join(duplicates_df, "id", "overlaps").count() == 50_000
    assert [
        tuple(row)
        for row in dissolve(duplicates_df, "id", "use")
        .selectExpr("n_members", measures.area("geometry"))
        .collect()
    ] == [(50_001, 7)]


def test_representative_row_results_propagate_to_all_duplicates(spark, either_plan):
    layer_df = create_shapes_df(
        spark, ["POINT (1 2)", "MULTIPOINT (1 2)", "point(1.0 2)", None] * 50
    )
    duplicate_groups = DuplicateGroups(
        layer_df.selectExpr("*", "id = 198 AS odd_one"), "id", ["odd_one"]
    )
    counts_df = duplicate_groups.originals("n_copies").selectExpr(
        "id", "n_copies AS figure"
    )
    assert dict(counts_df.collect()) == {0: 99, 1: 50, 3: 50, 198: 1}
    expected = {n: 50 if n % 2 else 99 for n in range(200)} | {198: 1}
    assert (
        dict(duplicate_groups.spread(counts_df).select("id", "figure").collect())
        == expected
    )


def test_large_group_is_dissolved_in_multiple_passes(spark, either_plan):
    squares = [
        make_square(float(i), float(j), 1.0)
        for i in range(12)
        for j in range(12)
        if (i + j) % 2 or i < 6
    ]
    layer_df = create_shapes_df(
        spark, [*squares, make_square(20.0, 0.0, 1.0), make_square(21.0, 0.0, 1.0)]
    )
    groups_df = dissolve(
        layer_df.selectExpr("*", f"IF(id = {len(squares)}, 'park', 'farm') AS use"),
        "id",
        "use",
        fan_in=16,
    )
    large_group, *singletons = sorted(
        groups_df.selectExpr(
            "group_id", "n_members", measures.area("geometry"), wkt.write("geometry")
        ).collect()
    )
    assert large_group[:3] == (0, len(squares), len(squares)) and is_valid(
        read_wkt(large_group[3])
    )
    assert [row[:3] for row in singletons] == [
        (len(squares), 1, 1),
        (len(squares) + 1, 1, 1),
    ]


def test_distance_join_and_snapping_match_brute_force(spark, either_plan):
    lattice = Lattice(seed=11, size=8)
    rng = random.Random(11)
    lines = [
        *(lattice.any("MultiLineString") for _ in range(15)),
        ("LineString", [(-900.0, -800.0), (900.0, 801.0)]),
    ]
    lines += [lines[3]] * 5
    positions = [
        (rng.randint(-24, 48) / 8, rng.randint(-24, 48) / 8) for _ in range(300)
    ] + [(0.0, 0.25)] * 100
    distances = [Shape(line).distances(positions).tolist() for line in lines]
    expected_nearby = [
        (p, n, distances[n][p])
        for p in range(len(positions))
        for n in range(len(lines))
        if distances[n][p] <= 0.25 + 1e-12
    ]
    points_df = create_points_df(spark, [*positions, (None, None)])
    lines_df = create_shapes_df(spark, lines, "line")
    assert_same_rows(
        join_nearby_lines(points_df, lines_df, 0.25)
        .select("id", "line", "distance")
        .collect(),
        expected_nearby,
    )
    expected_snapped = [
        min(matches, key=lambda row: round(row[2], 11))
        for _, matches in groupby(expected_nearby, lambda row: row[0])
    ]
    assert_same_rows(
        snap_to_lines(points_df, "id", lines_df, "line", 0.25)
        .select("id", "line", "distance")
        .collect(),
        expected_snapped,
    )


@pytest.mark.parametrize("count", [0, 2, 400])
def test_nearest_join_matches_brute_force(spark, either_plan, count):
    rng = random.Random(12)
    targets = [
        (rng.randint(0, 30) / 2, rng.randint(0, 30) / 2) if n % 3 else (5.0, 5.0)
        for n in range(count)
    ]
    positions = [
        (rng.randint(-8, 68) / 4, rng.randint(-8, 68) / 4) for _ in range(200)
    ] + [(-900.0, 70.0)] * 100
    result_df = nearest_join(
        create_points_df(spark, [*positions, (None, None)]),
        "id",
        create_points_df(spark, targets, "place"),
        "place",
        3,
    )
    expected = [
        (p, rank, n, math.sqrt(squared_distance))
        for p, (x, y) in enumerate(positions)
        for rank, (squared_distance, n) in enumerate(
            sorted(
                ((x - a) ** 2 + (y - b) ** 2, n) for n, (a, b) in enumerate(targets)
            )[:3],
            1,
        )
    ]
    assert_same_rows(result_df.collect(), expected, may_be_empty=not count)


def test_zone_visits_spanning_multiple_chunks(spark):
    tracks = {1: "..###########.#.####", 2: "#####..##"}
    rows = [
        (100 * sensor + n, sensor, n // 2, float(marker == "#"), 1.0)
        for sensor, track in tracks.items()
        for n, marker in enumerate(track)
    ]
    observations_df = spark.createDataFrame(
        rows, "obs_id BIGINT, sensor_id BIGINT, observed_at BIGINT, x DOUBLE, y DOUBLE"
    )
    visits_df = find_zone_visits(
        observations_df, create_shapes_df(spark, ["POINT (1 1)"], "zone_id"), stretch=4
    ).drop("zone_id")
    expected = [
        (102, 1, 1, 6, 6, 11),
        (114, 1, 7, 7, 7, 1),
        (116, 1, 8, 9, None, 4),
        (200, 2, 0, 2, 2, 5),
        (207, 2, 3, 4, None, 2),
    ]
    assert_same_rows(visits_df.collect(), expected)


def test_geometries_are_looked_up_once_and_only_for_same_level_pairs(
    spark, either_plan, monkeypatch
):
    squares = [
        make_square(x * side, y * side, side)
        for side in (1, 1.5, 5)
        for x, y in product(range(3), repeat=2)
    ]
    areas_df = create_shapes_df(spark, squares).withColumn(
        "level", F.expr("nullif(id % 3, 2)")
    )
    lookup_counts = []
    original_lookup_join = candidates.lookup_join

    def spy_lookup_join(pairs_df, *args):
        lookup_counts.append(pairs_df.count())
        return original_lookup_join(pairs_df, *args)

    monkeypatch.setattr(candidates, "lookup_join", spy_lookup_join)
    actual = (
        self_join(areas_df, "id", "touches", same="level")
        .select("a.id", "b.id")
        .collect()
    )
    same_level_ids = [
        (a, b) for a, b in combinations(range(len(squares)), 2) if a % 3 == b % 3 != 2
    ]
    pairs = {
        (a, b): ShapePair(Shape(squares[a]), Shape(squares[b]))
        for a, b in same_level_ids
    }
    assert_same_rows(
        actual, [ids for ids, pair in pairs.items() if pair.holds("touches")]
    )
    assert max(lookup_counts) <= sum(
        pair.holds("intersects") for pair in pairs.values()
    )
