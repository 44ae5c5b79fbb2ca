"""Tests for edge-based distances on synthetic geometries."""

import math
from itertools import product

from featurequery import settings, sql
from featurequery.jobs import joins, tables
from tests.brute.formats import write_wkt
from tests.brute.geometry import Shape, distance
from tests.helpers import assert_same_rows, create_shapes_df


def test_edge_distances_match_brute_force_on_lattice(spark):
    positions = [(0, 0), (1, 1), (2, 2), (3, 3), (0, 3)]
    segments = list(product(positions, repeat=2))
    query = """
        SELECT a.id, b.id, ST_EdgeDistance(a.edge, b.edge)
        FROM (SELECT id, ST_Ends(geometry) AS edge FROM lines) a,
             (SELECT id, get(ST_Edges(geometry), 0) AS edge FROM lines) b"""
    lines_df = create_shapes_df(
        spark,
        [*(("LineString", list(pair)) for pair in segments), "LINESTRING EMPTY", None],
    )
    shapes = [
        *(
            Shape(("Point", p) if p == q else ("LineString", [p, q]))
            for p, q in segments
        ),
        None,
        None,
    ]
    pairs = product(enumerate(shapes), repeat=2)
    expected = [
        (i, j, None if a is None or b is None else float(distance(a, b)))
        for (i, a), (j, b) in pairs
    ]
    assert_same_rows(sql.query(spark, query, lines=lines_df).collect(), expected)


def test_parcel_road_access_handles_containment_holes_and_crossings(spark, tmp_path):
    parcel_with_hole = "POLYGON ((1 0, 1.1 0, 1.1 0.1, 1 0.1, 1 0), (1.02 0.02, 1.08 0.02, 1.08 0.08, 1.02 0.08, 1.02 0.02))"
    parcels = ["POLYGON ((0 0, 0.1 0, 0.1 0.1, 0 0.1, 0 0))", parcel_with_hole, None]
    inside = [[0.04, 0.05], [0.06, 0.05]]
    crossing = [[-0.1, 0.03], [0.2, 0.03]]
    nearby = [[0, -0.001], [0.1, -0.001]]
    hole_centre = [[1.04, 0.05], [1.06, 0.05]]
    hole_edge = [[1.04, 0.0205], [1.06, 0.0205]]
    roads = [
        f'{{"type":"LineString","coordinates":{path}}}'
        for path in (inside, crossing, nearby, hole_centre, hole_edge)
    ]
    for table_name, geometries in (("parcels", parcels), ("roads", roads)):
        rows = [
            (feature_id, None, None, None, text)
            for feature_id, text in enumerate(geometries)
        ]
        spark.createDataFrame(rows, tables.TABLES[table_name].schema).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    expected = [(0, None, 3, 0, 0.0), (1, None, 1, 4, 0.0005), (2, None, 0, None, None)]
    assert_same_rows(joins.parcel_road_access(spark, str(tmp_path)).collect(), expected)


def get_max_output_rows(plan):
    """Return the largest ``numOutputRows`` metric of any node in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    output_rows = metric.get().value() if metric.isDefined() else 0
    return max(
        [
            output_rows,
            *(get_max_output_rows(children.apply(n)) for n in range(children.size())),
        ]
    )


def test_roads_join_only_nearby_edges_of_detailed_parcel(spark, tmp_path):
    def make_circle_points(radius, count):
        angles = (math.tau * n / count for n in range(count))
        return [
            (radius * math.cos(angle), radius * math.sin(angle)) for angle in angles
        ]

    parcel = (
        "Polygon",
        [
            [*ring, ring[0]]
            for ring in (make_circle_points(0.1, 800), make_circle_points(0.03, 200))
        ],
    )
    hole_radii = (0.01, 0.0285, 0.0295)
    interior_radii = (0.031, 0.06, 0.0999)
    exterior_radii = (0.1005, 0.10095, 0.1015)
    starts = [
        start
        for radius in (*hole_radii, *interior_radii, *exterior_radii)
        for start in make_circle_points(radius, 24)
    ]
    paths = [[[x, y], [x + 0.0002, y + 0.0001]] for x, y in starts]
    roads = [f'{{"type":"LineString","coordinates":{path}}}' for path in paths]
    for table_name, geometries in (("parcels", [write_wkt(parcel)]), ("roads", roads)):
        rows = [
            (feature_id, None, None, None, text)
            for feature_id, text in enumerate(geometries)
        ]
        spark.createDataFrame(rows, tables.TABLES[table_name].schema).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    parcel_shape = Shape(parcel)
    distances = [
        distance(parcel_shape, Shape(("LineString", list(map(tuple, path)))))
        for path in paths
    ]

    with settings.configured(spark, {"spark.sql.adaptive.enabled": False}):
        access_df = joins.parcel_road_access(spark, str(tmp_path))
        assert_same_rows(
            access_df.collect(),
            [(0, None, sum(d <= 0.001 for d in distances), distances.index(0), 0.0)],
        )
    assert get_max_output_rows(
        access_df._jdf.queryExecution().executedPlan()
    ) < 50 * len(roads)
