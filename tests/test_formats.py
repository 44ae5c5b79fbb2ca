"""Edge-case tests for JSON, timestamps, GeoJSON and WKT. Inputs are synthetic and often deliberately malformed."""

import json
import random
from datetime import UTC, datetime

import pytest

from featurequery import settings
from featurequery.functions import datetimes, geojson, jsontext, measures, wkt
from featurequery.plans.columns import with_columns_once
from featurequery.sources.features import parse_properties
from tests.brute.formats import (
    read_geojson,
    read_instant,
    read_json,
    read_object,
    read_wkt,
    cast_value,
    write_wkt,
)
from tests.brute.geometry import Shape
from tests.helpers import assert_same_rows, create_shapes_df
from tests.random_shapes import Lattice, generate_mutations

VALUES = [
    *[
        "0",
        "-0",
        "58.7",
        "-2.5",
        "2.50",
        "58.0",
        "0.49999999999999994",
        "2147483647.4",
        "2147483647.5",
    ],
    *[
        "-2147483648.5",
        "-2147483648.6",
        "1e3",
        "1E-2",
        "1e400",
        "-1e30",
        "123456789012345678901234567890",
    ],
    *[
        '"7"',
        '""',
        '" a "',
        '"null"',
        '"true"',
        '"|"',
        '"1|"',
        r'"a\"b\\"',
        r'"\u00e9\ud83d\ude00\n"',
        '"a: 1, $1"',
    ],
    *["true", "false", "null", "[]", '[1, "a:1"]', '{"v": 3}', '"2025-03-01T10:00Z"'],
    *["01", "1.", ".5", "+1", "NaN", "'a'", '"a\nb"', "tru", ""],
]
OBJECTS = [
    *(f'{{"v": {value}}}' for value in VALUES),
    *[
        '{"v": 1, "v": "last"}',
        '{"v": 1, "v": null}',
        '{"V": 1}',
        r'{"\u0076": 4}',
        ' {"w": {"v": 1}, "v"\n:\t2} ',
    ],
    *[
        '{"v": 1} x',
        '{"v": 1}{"v": 2}',
        '{"v": 1},{"v": 2}',
        '{"v": 1,}',
        '{"v": 1',
        '[{"v": 1}]',
        '"v"',
        "3",
        "",
        None,
    ],
]
DATE_TIMES = [
    *[
        "2020-01-02T03:04:05Z",
        "2020-01-02t03:04z",
        "2020-01-02T03:04",
        "2020-01-02T03:04+05:30",
    ],
    *[
        "2020-01-02T03:04:05+05",
        "2020-01-02T03:04:05-05:30:15",
        "2020-07-02T03:04:05+01:00[Europe/Paris]",
    ],
    *[
        "1969-12-31T23:59:59.9999999Z",
        "2020-01-02T03:04:05.5",
        "2020-02-29T24:00:00Z",
        "2016-12-31T23:59:60Z",
    ],
    *[
        "2020-01-02T03:04:05+18:00",
        "0001-01-02T00:00Z",
        "9999-12-30T23:59:59Z",
        "1582-10-10T00:00Z",
    ],
    *[
        "2020-01-02T03:04:05+18:01",
        "2020-01-02T24:00:01Z",
        "2020-01-02T24:00:00",
        "2020-01-02T12:59:60Z",
    ],
    *[
        "2020-01-02",
        "2020-01-02 03:04:05",
        "2020-1-2T03:04:05Z",
        "2020-01-02T03:04:05+0530",
        "T03:04:05Z",
    ],
    *[
        "2020-01-02T03:04:05.1234567891",
        "2020-01-02T03:04:05[Europe/Paris]",
        "2021-02-29T00:00Z",
        "2020-13-01T00:00Z",
    ],
    *[
        " 2020-01-02T03:04Z",
        "2020-01-02T03:04Z\n",
        "2020-01-02T03:04.5",
        "２０２０-01-02T03:04Z",
        "",
    ],
]
GEOJSON = [
    '{"type":"Point","coordinates":[30.5,-50]}',
    '{ "coordinates": [1e-7, 2E+2, 9], "bbox": [0, 0, 1, 1], "type": "Point" }',
    '{"type":"Point","bbox":[1, 2, 1, 2],"coordinates":[1.5,2,3]}',
    '{"coordinates":[ 10,\n0.25 ],"type":"Point"}',
    '{"type":"LineString","type":"Point","coordinates":[[0,0]],"coordinates":[1,2]}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":["NaN",2]}',
    '{"type":"Point","coordinates":[1,2,null]}',
    '{"type":"Point","coordinates":[1e999,2]}',
    '{"type":"Point","coordinates":"[1,2]"}',
    '{"type":"Point","coordinates":[ ]}',
    '{"type":"MultiPoint","coordinates":[[1,2],[3,4,5]]}',
    '{"type":"MultiLineString","coordinates":[[[1,2],[3,4]],[]]}',
    '{"type":"Polygon","coordinates":[[]]}',
    '{"type":"Polygon","coordinates":[[[0,0,1],[1,0],[1,1],[0.0,0,2]]]}',
    '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}',
    '{"type":"MultiPolygon","coordinates":[[]]}',
    '{"type":"GeometryCollection","coordinates":[]}',
    '{"type":"GeometryCollection","geometries":[null]}',
    '{"type":"GeometryCollection","geometries":[{"type":"GeometryCollection","geometries":[{"type":"Point",'
    '"coordinates":[]},{"type":"GeometryCollection","geometries":[]}]},{"type":"Point","coordinates":[1,2]}]}',
]
WKT = [
    "point(1 2)",
    " POINT\n( +1.  -.5E1 )\t",
    "POINT (1 2 3)",
    "POINT Z (1 2 3)",
    "POINT (1e999 2)",
    "POINT  EMPTY",
    "MULTIPOINT (1 2, (3 4))",
    "LINESTRING (0.0000001 12345678.9, 1e21 -0.001, 2e-3 5e-324, 1.7976931348623157e308 2e23)",
    "POLYGON ((0 0, 4 0, 4 4, 0 0), (2 1, 3 1, 3 2, 2 1))",
    "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))",
    "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",
    "GEOMETRYCOLLECTION EMPTY",
    "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT EMPTY, GEOMETRYCOLLECTION EMPTY), MULTIPOINT ((1 2)))",
    "GEOMETRYCOLLECTION (POINT (1 2), GEOMETRYCOLLECTION (LINESTRING (1 2, 3 4)))",
]


def texts(spark, values, name="text"):
    return spark.createDataFrame(list(enumerate(values)), f"n INT, {name} STRING")


@pytest.mark.parametrize(
    "spark_type", ["string", "int", "double", "boolean", "timestamp"]
)
def test_casts_json_values_to_each_spark_type(spark, spark_type):
    cases = OBJECTS + generate_mutations(OBJECTS[:-2], 1500)
    actual = parse_properties(
        texts(spark, cases, "properties"), {"v": spark_type}, ["n"]
    ).collect()
    assert_same_rows(
        actual,
        [
            (n, cast_value((read_object(text) or {}).get("v"), spark_type))
            for n, text in enumerate(cases)
        ],
    )


def test_handles_special_characters_and_collisions_in_field_names(spark):
    names = [
        "a.b",
        "a b",
        "höhe",
        "`",
        "it's",
        "score",
        "Score",
        "n",
        "n_",
        "corrupt",
        "${env:HOME}",
    ]
    input_df = texts(
        spark,
        [json.dumps({name: value for value, name in enumerate(names)})],
        "properties",
    )
    parsed_df = parse_properties(input_df, dict.fromkeys(names, "int"), ["n"])
    assert parsed_df.columns == ["n", *names[:7], "n__", *names[8:]]
    assert tuple(parsed_df.first()) == (0, *range(len(names)))


def test_bigint_parsing_preserves_precision(spark):
    input_df = texts(
        spark, [f'{{"v": {value}}}' for value in (2**63 - 1, 2**63, -2.5)], "properties"
    )
    assert [
        row.v for row in parse_properties(input_df, {"v": "bigint"}, []).collect()
    ] == [2**63 - 1, None, -2]


def test_scalar_tagging_round_trips(spark):
    valid_objects = [text for text in OBJECTS if read_object(text)]
    restored = (
        texts(spark, valid_objects)
        .selectExpr(jsontext.untag_scalars(jsontext.tag_scalars("text")))
        .collect()
    )
    assert [read_json(text) for [text] in restored] == [
        read_json(text) for text in valid_objects
    ]


def test_timestamps_are_independent_of_session_time_zone(spark):
    cases = DATE_TIMES + generate_mutations(
        DATE_TIMES[:12], 1500, "0123456789:-+.TZ[] "
    )
    with settings.configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        parsed_df = texts(spark, cases).selectExpr(
            "n", f"{datetimes.parse_timestamp('text')} AS instant"
        )
        round_trip_df = parsed_df.selectExpr(
            "n",
            "instant",
            datetimes.parse_timestamp(datetimes.format_timestamp("instant")),
        )
        micros = (
            round_trip_df.toDF("n", "a", "b")
            .selectExpr("n", "unix_micros(a)", "unix_micros(b)")
            .collect()
        )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    instants = [
        instant and (instant - epoch) // datetime.resolution
        for instant in map(read_instant, cases)
    ]
    assert_same_rows(
        micros, [(n, instant, instant) for n, instant in enumerate(instants)]
    )
    assert sum(instant is not None for instant in instants[: len(DATE_TIMES)]) == 15
    for text, instant in zip(cases, instants):
        if instant is None:
            with pytest.raises(ValueError):
                datetimes.timestamp_literal(text)
        else:
            assert datetimes.timestamp_literal(text) == f"timestamp_micros({instant}L)"


@pytest.mark.parametrize("reader", [geojson.read, geojson.read_foldable])
def test_geojson_reader_matches_reference_parser(spark, reader):
    cases = [*GEOJSON, *generate_mutations(GEOJSON, 4000), "", "null", "[]", None]
    parsed_df = with_columns_once(texts(spark, cases), shape=reader("text"))
    for n, as_wkt, as_geojson, position in parsed_df.selectExpr(
        "n", wkt.write("shape"), geojson.write("shape"), geojson.parse_point("text")
    ).collect():
        expected = read_geojson(cases[n])
        assert (as_wkt, read_geojson(as_geojson)) == (
            expected and write_wkt(expected),
            expected,
        ), cases[n]
        assert position == (
            list(expected[1]) or None if expected and expected[0] == "Point" else None
        ), cases[n]


@pytest.mark.parametrize("reader", [wkt.read, wkt.read_foldable])
def test_wkt_reader_matches_reference_parser(spark, reader):
    cases = [*WKT, *generate_mutations(WKT, 4000, "(),. -1E"), "", None]
    for n, as_wkt, *extent in (
        with_columns_once(texts(spark, cases), g=reader("text"))
        .selectExpr("n", wkt.write("g"), "g.xmin", "g.ymin", "g.xmax", "g.ymax")
        .collect()
    ):
        expected = read_wkt(cases[n])
        assert as_wkt == (expected and write_wkt(expected)), cases[n]
        assert tuple(extent) == (
            (expected and Shape(expected).extent) or (None,) * 4
        ), cases[n]


def test_wkt_writer_uses_shortest_decimal_representation(spark):
    rng = random.Random(0)
    points = [
        ("Point", (rng.uniform(-180, 180), rng.random() * 10.0 ** rng.randint(-12, 12)))
        for _ in range(3000)
    ]
    points += [
        ("Point", (2.0**power, round(rng.uniform(-90, 90), 6)))
        for power in range(-20, 40)
    ]
    assert [
        text
        for [text] in create_shapes_df(spark, points)
        .selectExpr(wkt.write("geometry"))
        .collect()
    ] == [*map(write_wkt, points)]


def test_measures_of_valid_invalid_and_tiny_geometries(spark):
    lattice = Lattice(seed=1)
    tiny_ring = [
        (179.9999991, 89.9999991),
        (179.9999994, 89.9999991),
        (179.9999992, 89.9999995),
        (179.9999991, 89.9999991),
    ]
    shapes = [*(lattice.any() for _ in range(300)), ("Polygon", [tiny_ring])]
    centroid_expr = measures.centroid("geometry")
    actual = (
        create_shapes_df(spark, shapes)
        .selectExpr(
            "id", measures.area("geometry"), measures.length("geometry"), centroid_expr
        )
        .collect()
    )
    expected = [
        (n, shape.area, float(shape.length), *shape.centroid)
        for n, shape in enumerate(map(Shape, shapes))
    ]
    assert_same_rows([(*row[:3], *row[3]) for row in actual], expected)
    assert actual[-1][1] == pytest.approx(expected[-1][1], rel=1e-9, abs=0)
