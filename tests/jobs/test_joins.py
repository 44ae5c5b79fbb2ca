"""Test spatial joins against exact geometry predicates evaluated on every pair with intersecting extents."""

from itertools import groupby

import numpy as np

from featurequery import settings, sql
from featurequery.jobs import joins
from tests.brute.geometry import ShapePair, distance
from tests.brute.tables import group_by_key
from tests.helpers import assert_same_rows, physical_plan


def filter_by_predicate(predicate, pairs):
    return [(a, b) for a, b in pairs if ShapePair(a.shape, b.shape).holds(predicate)]


def join_districts(data, layer):
    return [
        (row, boundary)
        for boundary, row in data.meeting("boundaries", layer)
        if boundary.admin_level == 3
    ]


def find_pairs_within_distance(points, roads, radius):
    positions = np.array([point.position for point in points])
    for road in roads:
        low, high = np.reshape(road.shape.extent, (2, 2))
        candidates = np.flatnonzero(
            ((positions >= low - 2 * radius) & (positions <= high + 2 * radius)).all(
                axis=1
            )
        )
        for i, dist in zip(
            candidates, road.shape.distances(positions[candidates]).tolist()
        ):
            if dist <= radius + 1e-12:
                yield points[i], road, dist


def test_join_datasets_intersects(run, data):
    expected = [
        (a.id, b.id, a.name, a.admin_level, b.land_use, b.assessed_value)
        for a, b in data.meeting("boundaries", "parcels")
    ]
    assert_same_rows(run(joins.join_datasets_intersects), expected)


def test_sql_intersects_join_matches_job_and_uses_equi_join(spark, run, data):
    expected = [row[:2] for row in run(joins.join_datasets_intersects)]
    statement = """
        WITH a AS (SELECT *, explode(cells) AS cell
                   FROM (SELECT *, ST_Cells(geometry, 0.5) AS cells FROM boundary_shapes)),
             b AS (SELECT *, explode(cells) AS cell
                   FROM (SELECT *, ST_Cells(geometry, 0.5) AS cells FROM parcel_shapes))
        SELECT boundary_id, parcel_id
        FROM a JOIN b ON a.cell = b.cell AND a.cell = ST_SharedCell(a.geometry, b.geometry, 0.5)
        WHERE ST_Intersects(a.geometry, b.geometry)"""
    with settings.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        sql_df = sql.query(spark, statement)
        assert_same_rows(sql_df.collect(), expected)
    assert not any(
        node in physical_plan(sql_df)
        for node in ("Cartesian", "NestedLoop", "BroadcastHashJoin")
    )


def test_parcel_road_access(run, data):
    roads, expected = data.usable("roads"), []
    bboxes = np.array([road.shape.extent for road in roads]) + np.repeat(
        [-0.002, 0.002], 2
    )
    for parcel in data.rows("parcels"):
        extent = parcel.shape.extent if parcel.shape else [np.nan] * 4
        candidates = np.flatnonzero(
            ((bboxes[:, :2] <= extent[2:]) & (bboxes[:, 2:] >= extent[:2])).all(axis=1)
        )
        dists = {
            roads[i].id: d
            for i in candidates
            if (d := distance(parcel.shape, roads[i].shape)) <= 0.001 + 1e-12
        }
        min_dist = min(dists.values(), default=None)
        nearest_id = min(
            (road_id for road_id, d in dists.items() if d <= min_dist + 1e-12),
            default=None,
        )
        expected.append((parcel.id, parcel.land_use, len(dists), nearest_id, min_dist))
    assert_same_rows(run(joins.parcel_road_access), expected, absolute=1e-12)


def test_join_boundaries_contain_points(run, data):
    matches = data.located("observations", "boundaries")
    expected = [
        (boundary.id, point.id, boundary.admin_level)
        for point, boundary, loc in matches
        if loc == "interior"
    ]
    assert_same_rows(run(joins.join_boundaries_contain_points), expected)


def test_join_parcels_within_boundaries(run, data):
    expected = [
        (p.id, district.id, p.land_use)
        for p, district in filter_by_predicate(
            "within", join_districts(data, "parcels")
        )
    ]
    assert_same_rows(run(joins.join_parcels_within_boundaries), expected)


def test_join_roads_crossing_boundaries(run, data):
    expected = [
        (r.id, d.id, r.road_class)
        for r, d in filter_by_predicate("crosses", join_districts(data, "roads"))
    ]
    assert_same_rows(run(joins.join_roads_crossing_boundaries), expected)


def test_join_touching_boundaries(run, data):
    same_level_pairs = [
        (a, b)
        for a, b in data.meeting("boundaries", "boundaries")
        if a.admin_level is not None and a.admin_level == b.admin_level
    ]
    pairs = [(a, b, ShapePair(a.shape, b.shape)) for a, b in same_level_pairs]
    expected = [
        (a.id, b.id, a.admin_level, pair.length)
        for a, b, pair in pairs
        if pair.holds("touches")
    ]
    assert_same_rows(run(joins.join_touching_boundaries), expected)


def test_join_overlapping_parcels(run, data):
    expected = [
        (
            a.id,
            b.id,
            None if None in (a.land_use, b.land_use) else a.land_use == b.land_use,
        )
        for a, b in filter_by_predicate("overlaps", data.meeting("parcels", "parcels"))
    ]
    assert_same_rows(run(joins.join_overlapping_parcels), expected)


def test_join_crossing_roads(run, data):
    assert_same_rows(
        run(joins.join_crossing_roads),
        [
            (a.id, b.id)
            for a, b in filter_by_predicate("crosses", data.meeting("roads", "roads"))
        ],
    )


def test_join_places_near_highways(run, data):
    highways = [road for road in data.usable("roads") if road.road_class == "highway"]
    expected = [
        (place.id, road.id, dist)
        for place, road, dist in find_pairs_within_distance(
            data.points("places"), highways, 0.01
        )
    ]
    assert_same_rows(run(joins.join_places_near_highways), expected)


def test_snap_observations_to_roads(run, data):
    nearby_pairs = find_pairs_within_distance(
        data.points("observations"), data.usable("roads"), 0.001
    )
    candidates = group_by_key(
        (point.id, (road.id, road.road_class, dist))
        for point, road, dist in nearby_pairs
    )
    expected = [
        (key, *min(r for r in roads if r[2] <= min(d for *_, d in roads) + 1e-12))
        for key, roads in candidates.items()
    ]
    assert_same_rows(run(joins.snap_observations_to_roads), expected)


def test_join_nearest_clinics(run, data):
    clinics = sorted(
        (place for place in data.points("places") if place.category == "clinic"),
        key=lambda place: place.id,
    )
    positions = np.array([clinic.position for clinic in clinics]).reshape(-1, 2)
    expected = []
    for point in data.points("observations"):
        sq_dists = ((positions - point.position) ** 2).sum(axis=1)
        nearest = np.argsort(sq_dists, kind="stable")[:3]
        expected += [
            (point.id, rank, clinics[i].id, float(sq_dists[i] ** 0.5))
            for rank, i in enumerate(nearest, 1)
        ]
    assert_same_rows(run(joins.join_nearest_clinics), expected)


def test_find_uncovered_observations(run, data):
    covered = {
        point
        for point, boundary, _ in data.located("observations", "boundaries")
        if boundary.admin_level == 3
    }
    expected = [
        (
            (row.id, "outside", *row.position)
            if row.position
            else (row.id, "no_geometry", None, None)
        )
        for row in data.rows("observations")
        if row not in covered
    ]
    assert_same_rows(run(joins.find_uncovered_observations), expected)


def test_reverse_geocode_places(run, data):
    boundaries = group_by_key(
        ((place, b.admin_level), (b.id, b.name))
        for place, b, _ in data.located("places", "boundaries")
    )
    expected = []
    for place in data.rows("places"):
        admin1, admin2, admin3 = (
            min(boundaries[place, level], default=(None, None)) for level in (1, 2, 3)
        )
        expected.append((place.id, admin1[0], admin2[0], *admin3))
    assert_same_rows(run(joins.reverse_geocode_places), expected)


def test_build_boundary_hierarchy(run, data):
    pairs = [
        pair
        for a, b in data.meeting("boundaries", "boundaries")
        for pair in ((a, b), (b, a))
    ]
    nested = filter_by_predicate(
        "within",
        [
            (a, b)
            for a, b in pairs
            if (a.admin_level, b.admin_level) in ((2, 1), (3, 2))
        ],
    )
    parents = group_by_key((child, parent.id) for child, parent in nested)
    children = [
        boundary
        for boundary in data.rows("boundaries")
        if boundary.admin_level in (2, 3)
    ]
    expected = [
        (c.id, c.admin_level, min(parents[c], default=None), len(parents[c]))
        for c in children
    ]
    assert_same_rows(run(joins.build_boundary_hierarchy), expected)


def test_sensor_zone_visits(run, data):
    zones = group_by_key(
        (point, zone.id) for point, zone, _ in data.located("observations", "zones")
    )
    events = [
        point
        for point in data.points("observations")
        if point.sensor_id is not None and point.observed_at
    ]
    expected = []
    for sensor_id, track in group_by_key(
        (p.sensor_id, p) for p in sorted(events, key=lambda p: (p.observed_at, p.id))
    ).items():
        times = [point.observed_at for point in track] + [None]
        for zone_id in {zone_id for point in track for zone_id in zones[point]}:
            in_zone = [zone_id in zones[point] for point in track]
            visits = (
                list(indices)
                for is_visit, indices in groupby(range(len(track)), in_zone.__getitem__)
                if is_visit
            )
            expected += [
                (
                    zone_id,
                    track[v[0]].id,
                    sensor_id,
                    times[v[0]],
                    times[v[-1]],
                    times[v[-1] + 1],
                    len(v),
                )
                for v in visits
            ]
    assert_same_rows(run(joins.sensor_zone_visits), expected)
