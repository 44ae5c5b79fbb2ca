"""Test the SQL functions against exact reference geometry, using highly degenerate synthetic shapes."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurequery import settings, sql
from featurequery.functions import wkt
from featurequery.functions.measures import EARTH_RADIUS_KM
from featurequery.functions.topology import PREDICATES
from featurequery.kernels import outline
from featurequery.kernels.segments import Segments
from featurequery.operators.spatial_filter import SearchShape
from featurequery.plans.columns import with_columns_once
from featurequery.plans.staging import stage_columns
from tests.brute.formats import read_wkt, write_wkb, write_wkt
from tests.brute.geometry import ShapePair, Shape, distance, is_valid
from tests.checks import check_buffer
from tests.helpers import (
    assert_same_rows,
    forbidden_kernels,
    physical_plan,
    create_points_df,
    create_shapes_df,
)
from tests.random_shapes import GEOMETRY_TYPES, Lattice, make_disc

EMPTY_AS_JSON = '{"type": "Polygon", "coordinates": []}'
BOX_CORNERS = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
SQUARE_WITH_HOLE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"
INNER_SQUARE = "POLYGON ((1 1, 3 1, 3 3, 1 3, 1 1))"
SQUARE_HALVES = "GEOMETRYCOLLECTION (POLYGON ((0 0, 2 0, 2 4, 0 4, 0 0)), POLYGON ((2 0, 4 0, 4 4, 2 4, 2 0)))"

KNOWN_RELATIONS = [
    (SQUARE, "POINT (2 2)", "intersects contains"),
    (SQUARE, "POINT (4 2)", "intersects touches"),
    (SQUARE_WITH_HOLE, "POINT (2 2)", ""),
    (SQUARE_WITH_HOLE, "POINT (1 2)", "intersects touches"),
    (SQUARE, SQUARE, "intersects contains within"),
    (SQUARE_WITH_HOLE, INNER_SQUARE, "intersects touches"),
    (SQUARE_WITH_HOLE, SQUARE, "intersects within"),
    (SQUARE, "POLYGON ((2 2, 6 2, 6 6, 2 2))", "intersects overlaps"),
    (SQUARE, "LINESTRING (0 0, 4 0)", "intersects touches"),
    (SQUARE, "LINESTRING (2 2, 6 2)", "intersects crosses"),
    (SQUARE_HALVES, "POINT (2 2)", "intersects contains"),
    (SQUARE_HALVES, SQUARE, "intersects contains within"),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (0 2, 2 0)", "intersects crosses"),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (1 1, 2 0)", "intersects touches"),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (1 1, 3 3)", "intersects overlaps"),
    ("LINESTRING (0 0, 2 2)", "LINESTRING (1 1, 2 0, 3 0, 1 1)", "intersects crosses"),
    ("POINT (1 1)", "POINT (1 1)", "intersects contains within"),
    # Both points are on their line as decimals, but only the first is as doubles.
    ("LINESTRING (30 50, 30.3 50.6)", "POINT (30.1 50.2)", "intersects contains"),
    ("LINESTRING (30 50, 30.3 50.9)", "POINT (30.1 50.3)", ""),
    (SQUARE, "POLYGON EMPTY", ""),
]


@pytest.fixture(scope="module")
def stored_shapes(spark):
    return stage_columns(create_shapes_df(spark, [INNER_SQUARE, "POINT (9 9)"]))


def evaluate_predicates(spark, pairs):
    wkt_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    pairs_df = sql.query(
        spark,
        "SELECT ST_GeomFromWKT(a) AS a, ST_GeomFromWKT(b) AS b FROM texts",
        texts=wkt_df,
    ).checkpoint()
    return sql.query(
        spark,
        f"SELECT {', '.join(f'ST_{name}(a, b)' for name in PREDICATES)} FROM pairs",
        pairs=pairs_df,
    ).collect()


def select(spark, expressions, shapes):
    return sql.query(
        spark,
        f"SELECT {expressions} FROM shapes",
        shapes=create_shapes_df(spark, shapes),
    ).collect()


@pytest.mark.parametrize("prefilter", ["true", "false"])
def test_known_relations(spark, prefilter):
    with settings.configured(spark, {settings.EXTENT_PREFILTER: prefilter}):
        *actual, null_row = evaluate_predicates(
            spark, [*(case[:2] for case in KNOWN_RELATIONS), (SQUARE, None)]
        )
    assert [tuple(row) for row in actual] == [
        tuple(name in true_predicates.split() for name in PREDICATES)
        for *_, true_predicates in KNOWN_RELATIONS
    ]
    assert set(null_row) == {None}


@pytest.mark.parametrize("decimal", [False, True])
def test_predicates_on_a_lattice(spark, decimal):
    lattice = Lattice(seed=2, decimal=decimal)
    pairs = [(lattice.valid(), lattice.valid()) for _ in range(250)]
    for (a, b), actual in zip(
        pairs,
        evaluate_predicates(spark, [tuple(map(write_wkt, pair)) for pair in pairs]),
    ):
        assert tuple(actual) == tuple(
            map(ShapePair(Shape(a), Shape(b)).holds, PREDICATES)
        ), (a, b)


@pytest.mark.parametrize("decimal", [False, True])
def test_validity_and_repair_on_a_lattice(spark, decimal):
    lattice = Lattice(seed=3, decimal=decimal)
    shapes = [
        lattice.any(geometry_type)
        for geometry_type in ["Polygon", "MultiPolygon", None] * 50
    ]
    for shape, (valid, repaired_wkt) in zip(
        shapes,
        select(
            spark, "ST_IsValid(geometry), ST_AsText(ST_MakeValid(geometry))", shapes
        ),
    ):
        repaired = Shape(read_wkt(repaired_wkt))
        assert (
            valid == is_valid(shape) and is_valid(repaired.geometry) and repaired.extent
        ), shape
        assert not valid or repaired.area == pytest.approx(Shape(shape).area)


def test_make_valid_returns_expected_type_and_area(spark):
    cases = {
        "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))": ("MultiPolygon", 2),
        "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((1 1, 3 1, 3 3, 1 3, 1 1)))": (
            "Polygon",
            7,
        ),
        "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (3 1, 5 1, 5 2, 3 2, 3 1))": (
            "Polygon",
            15,
        ),
        "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (0 2, 2 1, 4 2, 2 3, 0 2))": (
            "MultiPolygon",
            12,
        ),
        "POLYGON ((0 0, 1 1, 2 2, 0 0))": ("LineString", 0),
        "LINESTRING (1 1, 1 1)": ("Point", 0),
        "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 6, 7 7, 5 5)))": (
            "GeometryCollection",
            0.5,
        ),
    }
    actual = select(
        spark,
        "ST_IsValid(geometry), ST_MakeValid(geometry).type, ST_Area(ST_MakeValid(geometry))",
        cases,
    )
    assert [tuple(row) for row in actual] == [
        (False, *expected) for expected in cases.values()
    ]


def test_make_valid_preserves_collapsed_and_valid_parts(spark):
    cases = {
        "MULTILINESTRING ((0 0, 1 1), (5 5, 5 5))": "GEOMETRYCOLLECTION (LINESTRING (0 0, 1 1), POINT (5 5))",
        "GEOMETRYCOLLECTION (MULTIPOLYGON (((5 5, 6 6, 7 7, 5 5)), ((9 9, 9 9, 9 9, 9 9))), POINT (1 1))": (
            "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (LINESTRING (5 5, 6 6, 7 7, 5 5), POINT (9 9)), POINT (1 1))"
        ),
    }
    assert [
        text for [text] in select(spark, "ST_AsText(ST_MakeValid(geometry))", cases)
    ] == list(cases.values())


def test_trace_outline_raises_when_rounding_does_not_converge(monkeypatch):
    monkeypatch.setattr(
        outline, "border", lambda curves, *_: (curves, np.ones(len(curves.start), bool))
    )
    vertices = np.array([0, 1, 1j])
    zeros = np.zeros(3, np.int64)
    with np.errstate(all="ignore"), pytest.raises(ArithmeticError, match="too close"):
        outline.trace_outline(
            Segments(zeros, zeros, zeros + 2, vertices, np.roll(vertices, -1))
        )


def test_predicates_and_validity_are_exact_at_any_magnitude(spark):
    def scale(value, factors):
        match value:
            case list():
                return [scale(item, factors) for item in value]
            case str(geometry_type), content:
                return geometry_type, scale(content, factors)
        return value[0] * factors[0], value[1] * factors[1]

    lattice = Lattice(seed=6)
    pairs = [(lattice.valid(), lattice.valid()) for _ in range(60)]
    shapes = [lattice.any() for _ in range(60)]
    scales = [
        (1, 1),
        (2.0**-1074,) * 2,
        (2.0**-500,) * 2,
        (2.0**500,) * 2,
        (2.0**1022,) * 2,
        (2.0**900, 2.0**-900),
    ]
    wkt_pairs = [
        tuple(write_wkt(scale(shape, factors)) for shape in pair)
        for factors in scales
        for pair in pairs
    ]
    actual = evaluate_predicates(spark, wkt_pairs)
    assert actual == actual[:60] * len(scales)
    validity = select(
        spark,
        "ST_IsValid(geometry)",
        [scale(shape, factors) for factors in scales for shape in shapes],
    )
    assert validity == validity[:60] * len(scales)
    near_boundary = [
        "POINT (1e-120 0.5)",
        "LINESTRING (0 0, 1e-120 0)",
        "LINESTRING (1e-320 1, 1e300 2)",
    ]
    rows = select(
        spark,
        f"ST_IsValid(geometry), ST_Contains(ST_GeomFromWKT('{SQUARE}'), geometry)",
        near_boundary,
    )
    assert [tuple(row) for row in rows] == [(True, True), (True, False), (True, False)]


@pytest.mark.parametrize("prefilter", ["true", "false"])
def test_distances_on_a_lattice(spark, prefilter):
    lattice = Lattice(seed=7, size=12)
    pairs = [(lattice.valid(), lattice.valid()) for _ in range(150)]
    rows = [(n, *map(write_wkt, pair)) for n, pair in enumerate(pairs)]
    rows += [(-1, "POINT EMPTY", SQUARE), (-2, None, SQUARE)]
    df = with_columns_once(
        spark.createDataFrame(rows, "n INT, a STRING, b STRING"),
        a=wkt.read("a"),
        b=wkt.read("b"),
    )
    with settings.configured(spark, {settings.EXTENT_PREFILTER: prefilter}):
        result_df = sql.query(
            spark,
            "SELECT n, ST_Distance(a, b), ST_DWithin(a, b, 1.05) FROM pairs",
            pairs=df,
        )
    distances = [distance(*map(Shape, pair)) for pair in pairs]
    expected = [(n, dist, dist <= 1.05) for n, dist in enumerate(distances)]
    assert_same_rows(
        result_df.collect(), [*expected, (-1, None, False), (-2, None, None)]
    )


def test_spherical_area_and_length(spark):
    half_pi = math.pi / 2
    tiny_side = math.radians(2**-24)
    tiny_box = "Polygon", [
        [(180 + i * 2**-25, 60 + j * 2**-25) for i, j in BOX_CORNERS]
    ]
    cases = {
        "POLYGON ((0 0, 90 0, 0 90, 0 0))": (half_pi, 3 * half_pi),
        "POLYGON ((135 0, 0 90, -135 0, 135 0))": (half_pi, 3 * half_pi),
        "POLYGON ((0 0, 90 0, 180 0, 270 0, 0 0))": (4 * half_pi, 4 * half_pi),
        "POLYGON ((0 0, 120 0, 240 0, 0 0), (10 0, 100 0, 0 90, 10 0))": (
            3 * half_pi,
            7 * half_pi,
        ),
        write_wkt(tiny_box): (tiny_side**2 / 2, 3 * tiny_side),
        "LINESTRING (170 0, -100 0)": (0.0, half_pi),
    }
    actual = select(
        spark, "id, ST_AreaSphere(geometry), ST_LengthSphere(geometry)", cases
    )
    expected = [
        (n, area * EARTH_RADIUS_KM**2, length * EARTH_RADIUS_KM)
        for n, (area, length) in enumerate(cases.values())
    ]
    assert_same_rows(actual, expected, absolute=0)


def test_wkb_round_trip(spark):
    lattice = Lattice(seed=8, decimal=True)
    nested = "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT EMPTY, GEOMETRYCOLLECTION EMPTY), MULTIPOINT (1 2))"
    shapes = [
        *(lattice.any() for _ in range(50)),
        *((geometry_type, []) for geometry_type in GEOMETRY_TYPES),
        read_wkt(nested),
        None,
    ]
    actual = select(
        spark, "ST_AsWKB(geometry), ST_FromWKB(ST_AsWKB(geometry)) <=> geometry", shapes
    )
    assert [tuple(row) for row in actual] == [
        (shape and write_wkb(shape), True) for shape in shapes
    ]
    # The first input is valid big-endian WKB; the rest are deliberately corrupted.
    point_hex = write_wkb(("Point", (1.0, 2.0))).hex()
    inputs = [
        "00000000013ff00000000000004000000000000000",
        "",
        point_hex[:-2],
        point_hex + "00",
        "0102000000ffffffff",
        "0109",
    ]
    statement = "SELECT ST_AsText(ST_FromWKB(unhex(value))) FROM given"
    parsed = sql.query(
        spark, statement, given=spark.createDataFrame(inputs, "STRING")
    ).collect()
    assert [text for [text] in parsed] == ["POINT (1 2)"] + [None] * 5


def test_buffer_handles_all_geometry_types_and_jagged_polygon(spark):
    lattice, rng = Lattice(seed=4), random.Random(4)
    jagged_ring = [
        (r * math.cos(n * math.tau / 5000), r * math.sin(n * math.tau / 5000))
        for n in range(5000)
        for r in [rng.uniform(1, 1.1)]
    ]
    shapes = [
        *(lattice.valid() for _ in range(30)),
        ("Polygon", [[*jagged_ring, jagged_ring[0]]]),
    ]
    for shape, (narrow_buffer, wide_buffer) in zip(
        shapes,
        select(
            spark,
            "ST_AsText(ST_Buffer(geometry, 0.5)), ST_AsText(ST_Buffer(geometry, 3))",
            shapes,
        ),
    ):
        check_buffer(Shape(shape), narrow_buffer, 0.5)
        check_buffer(Shape(shape), wide_buffer, 3)


def test_buffer_with_non_positive_distance_or_empty_input(spark):
    areas = select(
        spark,
        "ST_Area(ST_Buffer(geometry, -1)), ST_Area(ST_Buffer(geometry, 0))",
        [SQUARE, SQUARE_WITH_HOLE, "POINT (1 1)", "POINT EMPTY", None],
    )
    assert [tuple(row) for row in areas] == [
        pytest.approx((4, 16)),
        (0, 12),
        (0, 0),
        (0, 0),
        (None, None),
    ]


def test_extreme_coordinates_do_not_fail_the_job(spark):
    bowties = [
        f"POLYGON ((0 0, {coord} {coord}, {coord} 0, 0 {coord}, 0 0))"
        for coord in ("1e-300", "1e200", "-1.7e308")
    ]
    expressions = "ST_IsValid(geometry), ST_IsValid(ST_MakeValid(geometry)), ST_IsValid(ST_Buffer(geometry, 1))"
    assert {tuple(row) for row in select(spark, expressions, bowties)} == {
        (False, True, True)
    }


@pytest.mark.parametrize(
    "condition",
    [
        "ST_Touches(ST_GeomFromWKT(text), ST_GeomFromWKT('MULTIPOINT (4 4, 9 9)'))",
        "ST_IsValid(ST_GeomFromGeoJSON(ST_AsGeoJSON(geometry)))",
        "ST_IsValid(ST_GeomFromWKT(ST_AsText(geometry)))",
        "ST_Within(ST_Centroid(geometry), geometry)",
        "ST_Contains(ST_Buffer(ST_Point(2, 2), ST_Area(geometry) / ST_Length(geometry) + 2), geometry)",
        "ST_IsValid(ST_Simplify(ST_Buffer(ST_MakeValid(geometry), 1), 0.1))",
    ],
)
def test_nested_function_calls(spark, condition):
    square_df = (
        create_shapes_df(spark, [SQUARE])
        .withColumn("text", F.expr(wkt.write("geometry")))
        .checkpoint()
    )
    assert (
        sql.query(
            spark, f"SELECT id FROM square WHERE {condition}", square=square_df
        ).count()
        == 1
    )


def test_accessors(spark):
    statement = """
        SELECT ST_AsGeoJSON(ST_Point(1, 2)), ST_X(ST_Centroid(line)), ST_Y(ST_Centroid(line)), ST_Length(line),
               ST_NPoints(line), ST_AsText(ST_Simplify(line, 0.1)), ST_IsEmpty(line), ST_X(line)
        FROM (SELECT ST_GeomFromGeoJSON(:line) AS line)"""
    row = sql.query(
        spark,
        statement,
        {"line": '{"type":"LineString","coordinates":[[0,1],[1,1],[4,1]]}'},
    ).first()
    assert tuple(row) == (
        '{"type":"Point","coordinates":[1.0,2.0]}',
        2,
        1,
        4,
        3,
        "LINESTRING (0 1, 4 1)",
        False,
        None,
    )


def test_literal_geometry_extent_is_pushed_down_to_parquet_scan(spark, tmp_path):
    create_shapes_df(spark, [INNER_SQUARE, "POINT (9 9)"]).write.parquet(
        f"{tmp_path}/shapes"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/shapes")
    with settings.configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        for result_df in (
            sql.query(
                spark,
                f"SELECT id FROM stored WHERE ST_Contains(ST_GeomFromWKT('{SQUARE}'), geometry)",
                stored=stored_df,
            ),
            stored_df.filter(SearchShape(spark, SQUARE).as_second("within")),
        ):
            assert "LessThanOrEqual(geometry.xmax,4.0)" in physical_plan(result_df)
            assert [row.id for row in result_df.collect()] == [0]


@pytest.mark.parametrize(
    "text",
    [
        "POINT (3 2)",
        "MULTIPOINT ((1 1), 3 2)",
        "linestring (0 0, 3e0 2)",
        "MULTILINESTRING ((0 0, 1 1), (2 2, 3 2))",
        "POLYGON ((3 2, 0 0, 0 2, 3.0 2.00))",
        "MULTIPOLYGON (((3 2, 2 1, 2 2, 3 2)), ((0 0, 1 0, 1 1, 0 0)))",
        "GEOMETRYCOLLECTION (POINT (3 2), POLYGON ((0 0, 1 0, 1 1, 0 0)))",
    ],
)
def test_extent_pushdown_supports_all_literal_types_and_formats(
    spark, stored_shapes, text
):
    [[geojson]] = select(spark, "ST_AsGeoJSON(geometry)", [text])
    indented_geojson = json.dumps(json.loads(geojson), indent=1, sort_keys=True)
    for reader, source in (
        ("ST_GeomFromWKT", text),
        ("ST_GeomFromGeoJSON", indented_geojson),
    ):
        statement = (
            f"SELECT id FROM stored WHERE ST_Intersects(geometry, {reader}(:source))"
        )
        result_df = sql.query(
            spark, statement, {"source": source}, stored=stored_shapes
        )
        assert "LessThanOrEqual(geometry.xmin,3.0)" in physical_plan(
            result_df
        ) and result_df.collect() == [(0,)]


def test_dwithin_extent_is_pushed_down(spark, stored_shapes):
    statement = "SELECT id FROM stored WHERE ST_DWithin(ST_Point(9, 7), geometry, 2)"
    result_df = sql.query(spark, statement, stored=stored_shapes)
    assert "LessThanOrEqual(geometry.xmin,11.0" in physical_plan(
        result_df
    ) and result_df.collect() == [(1,)]


def test_rows_well_inside_box_or_detailed_shape_skip_the_kernel(spark):
    shapes_df = create_shapes_df(
        spark, ["POINT (1 1)", "LINESTRING (1 1, 2 1)", "POINT (4.9 4.9)"]
    )
    with forbidden_kernels(spark):
        for text in (SQUARE, write_wkt(make_disc(5, 2000))):
            assert [
                row.id
                for row in shapes_df.filter(
                    SearchShape(spark, text).as_second("within")
                ).collect()
            ] == [0, 1]
            assert (
                shapes_df.filter(
                    SearchShape(spark, text).as_first("intersects")
                ).count()
                == 2
            )


def test_join_view_matches_plain_sql_join(spark):
    lattice = Lattice(seed=5, size=9)
    views = {
        name: create_shapes_df(spark, [lattice.valid() for _ in range(20)])
        for name in ("here", "there")
    }
    expected_df = sql.query(
        spark,
        "SELECT a.id, b.id FROM here a JOIN there b ON ST_Intersects(a.geometry, b.geometry)",
        **views,
    )
    sql.create_join_view(spark, "pairs", "here", "there")
    grid_join_df = spark.sql("SELECT a.id, b.id FROM pairs")
    assert sorted(grid_join_df.collect()) == sorted(expected_df.collect())
    assert "NestedLoop" not in physical_plan(
        grid_join_df
    ) and "Cartesian" not in physical_plan(grid_join_df)


def test_empty_and_high_vertex_count_search_shapes(spark):
    disc = SearchShape(spark, write_wkt(make_disc(3, 3000)))
    empty_shape = SearchShape(spark, EMPTY_AS_JSON)
    shapes_df = create_shapes_df(
        spark, [SQUARE, "POINT (3 0)", "POINT (3 3)", "POINT EMPTY", None]
    )
    points_df = create_points_df(
        spark, [(0.0, 0.0), (3.0, 0.0), (3.0, 3.0), (None, None)]
    )
    assert [
        row.id for row in shapes_df.filter(disc.as_second("intersects")).collect()
    ] == [0, 1]
    assert [
        row.id for row in shapes_df.filter(~empty_shape.as_first("contains")).collect()
    ] == [0, 1, 2, 3]
    assert [
        (row.id, row.on_border) for row in disc.select_points(points_df).collect()
    ] == [(0, False), (1, True)]
    assert empty_shape.select_points(points_df).count() == 0


def test_search_shape_rejects_malformed_geometry_and_unknown_predicate(spark):
    with pytest.raises(ValueError, match="not readable"):
        SearchShape(spark, "POLYGON ((0 0, 1 1))")
    with pytest.raises(ValueError, match="Unknown predicate"):
        SearchShape(spark, SQUARE).as_first("near")
