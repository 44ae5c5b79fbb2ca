"""Check spatial aggregates against exact geometry, and approximations against their documented error bounds."""

import math
from collections import Counter
from statistics import fmean

import numpy as np

from featurequery.jobs import summaries
from tests.brute.geometry import ShapePair
from tests.brute.tables import group_by_key
from tests.checks import check_tiles
from tests.helpers import assert_same_rows


def points_by_shape(data, layer):
    return group_by_key(
        (shape, point) for point, shape, _ in data.located("observations", layer)
    )


def count_distinct_sensors(points):
    return len({point.sensor_id for point in points} - {None})


def test_join_zones_to_observations(run, data):
    points = points_by_shape(data, "zones")
    expected = [
        (zone.id, zone.name, len(points[zone]), count_distinct_sensors(points[zone]))
        for zone in data.rows("zones")
    ]
    assert_same_rows(run(summaries.join_zones_to_observations), expected)


def test_summarize_observations_by_boundary(run, data):
    points_by_boundary = points_by_shape(data, "boundaries")
    expected = []
    for boundary in data.usable("boundaries"):
        points = points_by_boundary[boundary]
        noise_readings = [
            point.reading
            for point in points
            if point.kind == "noise" and point.reading is not None
        ]
        expected.append(
            (
                boundary.id,
                boundary.admin_level,
                len(points),
                count_distinct_sensors(points),
                fmean(noise_readings) if noise_readings else None,
                len(points) / boundary.shape.area,
            )
        )
    assert_same_rows(run(summaries.summarize_observations_by_boundary), expected)


def test_approx_sensors_per_boundary(run, data):
    exact = {
        (boundary.id, boundary.admin_level): count_distinct_sensors(points)
        for boundary, points in points_by_shape(data, "boundaries").items()
    }
    estimates = {
        row[:2]: row.approx_sensors
        for row in run(summaries.approx_sensors_per_boundary)
    }
    assert estimates.keys() == {
        key for key, count in exact.items() if count and key[1] in (1, 2)
    }
    assert all(
        abs(estimate - exact[key]) <= max(2, 0.05 * exact[key])
        for key, estimate in estimates.items()
    )


def test_road_length_by_boundary(run, data):
    pairs = [
        (boundary, road)
        for boundary, road in data.meeting("boundaries", "roads")
        if boundary.admin_level == 3
    ]
    segments = group_by_key(
        (boundary, (road.road_class, ShapePair(road.shape, boundary.shape).length))
        for boundary, road in pairs
    )
    expected = [
        (
            boundary.id,
            math.fsum(length for _, length in segments[boundary]),
            math.fsum(
                length
                for road_class, length in segments[boundary]
                if road_class == "highway"
            ),
        )
        for boundary in data.usable("boundaries")
        if boundary.admin_level == 3
    ]
    assert_same_rows(run(summaries.road_length_by_boundary), expected)


def test_land_use_area_by_boundary(run, data):
    totals = Counter()
    for boundary, parcel in data.meeting("boundaries", "parcels"):
        if boundary.admin_level == 3:
            totals[
                boundary, "unknown" if parcel.land_use is None else parcel.land_use
            ] += float(ShapePair(parcel.shape, boundary.shape).area)
    expected = [
        (boundary.id, land_use, total, total / boundary.shape.area)
        for (boundary, land_use), total in totals.items()
        if total > 1e-10
    ]
    assert_same_rows(run(summaries.land_use_area_by_boundary), expected, absolute=1e-18)


def test_approx_parcel_area_percentiles(run, data):
    parcel_areas = group_by_key(
        ("unknown" if parcel.land_use is None else parcel.land_use, parcel.shape.area)
        for parcel in data.usable("parcels")
    )
    rows = run(summaries.approx_parcel_area_percentiles)
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (land_use, p, len(areas))
            for land_use, areas in parcel_areas.items()
            for p in (10, 50, 90, 99)
        ],
    )
    for land_use, percentile, count, estimate in rows:
        assert (
            sum(area < estimate * (1 - 1e-9) for area in parcel_areas[land_use])
            <= count * (percentile + 1) / 100
        )
        assert (
            sum(area <= estimate * (1 + 1e-9) for area in parcel_areas[land_use])
            >= count * (percentile - 1) / 100
        )


def test_balanced_spatial_tiles(run, data):
    check_tiles(
        run(summaries.balanced_spatial_tiles),
        [point.position for point in data.points("observations")],
    )


def test_population_density_on_sphere(run, data):
    def measure_ring(ring):
        """Return the ring's area (summed between each arc and the equator) and haversine length on the unit sphere."""
        x, y = np.radians(np.array(ring, float)).T
        lat_factor = np.sin((y[1:] + y[:-1]) / 2) / np.cos(np.diff(y) / 2)
        haversine = (
            np.sin(np.diff(y) / 2) ** 2
            + np.cos(y[1:]) * np.cos(y[:-1]) * np.sin(np.diff(x) / 2) ** 2
        )
        return (
            abs(2 * np.arctan(np.tan(np.diff(x) / 2) * lat_factor).sum()),
            2 * np.arcsin(np.sqrt(haversine)).sum(),
        )

    expected = []
    for boundary in data.usable("boundaries"):
        ring_metrics = [
            (-1 if i else 1, *measure_ring(ring))
            for rings in boundary.shape.polygons
            for i, ring in enumerate(rings)
        ]
        area_km2 = (
            float(sum(sign * solid_angle for sign, solid_angle, _ in ring_metrics))
            * 6371.0088**2
        )
        perimeter_km = float(sum(length for *_, length in ring_metrics)) * 6371.0088
        density = (
            None
            if boundary.population is None or not area_km2
            else boundary.population / area_km2
        )
        expected.append(
            (
                boundary.id,
                boundary.name,
                boundary.admin_level,
                area_km2,
                perimeter_km,
                density,
            )
        )
    assert_same_rows(run(summaries.population_density_on_sphere), expected)
