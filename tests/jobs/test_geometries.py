"""Test geometry conversion, measurement and construction jobs against the exact reference implementation."""

import math

import numpy as np
import pytest

from featurequery.jobs import geometries
from tests.brute.formats import read_geojson, read_wkt, write_wkt
from tests.brute.geometry import ShapePair, Shape, components, is_valid, orientation
from tests.brute.tables import group_by_key
from tests.checks import check_buffer, check_simplified_ring, douglas_peucker
from tests.helpers import assert_same_rows


def status(line, default):
    return (
        "null"
        if line.geometry is None
        else "unreadable" if not line.parsed else default if line.shape else "empty"
    )


def test_parse_geojson_geometries(run, data):
    def describe(line):
        shape = Shape(line.parsed)
        return (
            line.parsed[0],
            len(shape.positions),
            len(shape.rings) - len(shape.polygons),
            *(shape.extent or [None] * 4),
        )

    expected = [
        (x.id, status(x, "ok"), *(describe(x) if x.parsed else [None] * 7))
        for x in data.rows("raw_features")
    ]
    assert_same_rows(run(geometries.parse_geojson_geometries), expected)


def test_convert_geojson_to_wkt(run, data):
    expected = [
        (line.id, line.parsed and write_wkt(line.parsed))
        for line in data.rows("raw_features")
    ]
    assert_same_rows(run(geometries.convert_geojson_to_wkt), expected)


def test_convert_wkt_to_geojson(run, data):
    expected = [
        (
            layer,
            row.id,
            *(
                (row.parsed[0], len(Shape(row.parsed).positions), row.parsed)
                if row.parsed
                else [None] * 3
            ),
        )
        for layer in ("parcels", "zones")
        for row in data.rows(layer)
    ]
    assert_same_rows(
        [
            (*row[:-1], read_geojson(row.geojson))
            for row in run(geometries.convert_wkt_to_geojson)
        ],
        expected,
    )


def test_measure_geometries(run, data):
    expected = [
        (x.id, x.shape.area, float(x.shape.length), *x.shape.centroid)
        for x in data.usable("raw_features")
    ]
    assert_same_rows(run(geometries.measure_geometries), expected, absolute=1e-18)


def test_preview_boundaries(run, data):
    head = sorted(data.rows("boundaries"), key=lambda boundary: boundary.id)[:10]
    expected = [
        (
            b.id,
            b.name,
            b.parsed and Shape(b.parsed).area,
            *(b.shape.centroid if b.shape else [None] * 2),
        )
        for b in head
    ]
    assert_same_rows(run(geometries.preview_boundaries), expected)


def test_boundary_area_report(run, data):
    areas = [boundary.shape.area for boundary in data.usable("boundaries")]
    assert_same_rows(
        run(geometries.boundary_area_report),
        [
            (
                len(data.rows("boundaries")),
                len(areas),
                sum(area > 0.001 for area in areas),
            )
        ],
    )


def test_collection_extents(run, data):
    expected = []
    for name, lines in group_by_key(
        (line.collection, line) for line in data.rows("raw_features")
    ).items():
        usable, times = [line for line in lines if line.shape], [
            line.received_at for line in lines
        ]
        extent = [
            agg((line.shape.extent[i] for line in usable), default=None)
            for i, agg in enumerate((min, min, max, max))
        ]
        types = ",".join(sorted({line.parsed[0] for line in usable})) or None
        feature_ids = {line.feature_id for line in lines} - {None}
        expected.append(
            (
                name,
                len(lines),
                len(feature_ids),
                len(usable),
                types,
                *extent,
                min(times),
                max(times),
            )
        )
    assert_same_rows(run(geometries.collection_extents), expected)


def test_validate_geometries(run, data):
    expected = [
        (
            line.id,
            line.collection,
            status(
                line, "valid" if line.shape and is_valid(line.parsed) else "invalid"
            ),
        )
        for line in data.rows("raw_features")
    ]
    assert_same_rows(run(geometries.validate_geometries), expected)


def is_collinear(ring):
    return not any(orientation(min(ring), max(ring), position) for position in ring)


def test_repair_invalid_geometries(run, data):
    rows = {row.line_id: row for row in run(geometries.repair_invalid_geometries)}
    assert rows.keys() == {line.id for line in data.usable("raw_features")}
    for line in data.usable("raw_features"):
        row, repaired = rows[line.id], Shape(read_geojson(rows[line.id].geometry))
        assert row.repaired != is_valid(
            line.parsed
        ) and row.area_after == pytest.approx(repaired.area)
        assert (
            (repaired.extent and is_valid(repaired.geometry))
            if row.repaired
            else repaired.geometry == line.parsed
        )
        degenerate_shells = [
            shell for shell, *_ in line.shape.polygons if is_collinear(shell)
        ]
        for path in line.shape.lines + degenerate_shells if row.repaired else ():
            assert repaired.locate(path[0]) != "exterior"


def test_simplify_boundaries(run, data):
    rows = {row.boundary_id: row for row in run(geometries.simplify_boundaries)}
    reference_vertex_count = 0
    assert rows.keys() == {boundary.id for boundary in data.usable("boundaries")}
    for boundary in data.usable("boundaries"):
        simplified = Shape(read_geojson(rows[boundary.id].simplified))
        assert simplified.geometry[0] == boundary.parsed[0] and [
            *map(len, simplified.polygons)
        ] == [*map(len, boundary.shape.polygons)]
        assert rows[boundary.id][1:3] == (
            len(boundary.shape.positions),
            len(simplified.positions),
        )
        for before, after in zip(boundary.shape.rings, simplified.rings):
            check_simplified_ring(before, after, 0.001)
            reference_vertex_count += max(4, len(douglas_peucker(before, 0.001)))
    assert sum(row.n_after for row in rows.values()) <= 1.01 * reference_vertex_count


def test_buffer_places(run, data):
    rows = run(geometries.buffer_places)
    places = {place.id: place.position for place in data.points("places")}
    area = 16 * 0.01**2 * math.sin(math.pi / 16)
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (place_id, area, x - 0.01, y - 0.01, x + 0.01, y + 0.01)
            for place_id, (x, y) in places.items()
        ],
    )
    for row in rows:
        _, [ring] = read_wkt(row.buffer_wkt, ["Polygon"])
        assert np.allclose(
            (np.array(ring) - places[row.place_id]) @ (1, 1j),
            0.01 * np.exp(1j * np.pi / 16 * np.arange(33)),
            0,
            1e-12,
        )


def test_buffer_highways(run, data):
    rows = run(geometries.buffer_highways)
    roads = {r.id: r.shape for r in data.usable("roads") if r.road_class == "highway"}
    assert_same_rows(
        [row[:2] for row in rows],
        [(road_id, shape.length) for road_id, shape in roads.items()],
    )
    for row in rows:
        assert row.buffer_area == pytest.approx(
            check_buffer(roads[row.road_id], row.buffer_wkt, 0.01).area, rel=1e-9
        )


def test_measure_and_buffer_boundaries(run, data):
    rows = run(geometries.measure_and_buffer_boundaries)
    boundaries = {b.id: b for b in data.usable("boundaries") if b.shape.area > 0.001}
    assert_same_rows(
        [row[:5] for row in rows],
        [(b.id, b.name, b.shape.area, *b.shape.centroid) for b in boundaries.values()],
    )
    for row in rows:
        assert row.buffer_area == pytest.approx(
            check_buffer(boundaries[row.boundary_id].shape, row.buffer_wkt, 0.01).area,
            rel=1e-9,
        )


def test_dissolve_parcels_by_land_use(run, data):
    parcels = [
        parcel for parcel in data.usable("parcels") if parcel.land_use is not None
    ]
    edges = [
        (a, b)
        for a, b in data.meeting("parcels", "parcels")
        if a.land_use is not None and a.land_use == b.land_use
    ]
    groups = {
        min(p.id for p in group): group
        for group in components([*zip(parcels, parcels), *edges]).values()
    }
    rows = run(geometries.dissolve_parcels_by_land_use)
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, group[0].land_use, len(group)) for key, group in groups.items()],
    )
    for row in rows:
        dissolved = read_wkt(row.wkt)
        collection = ("GeometryCollection", [p.parsed for p in groups[row.group_id]])
        assert is_valid(dissolved)
        assert [
            Shape(dissolved).area,
            float(ShapePair(Shape(collection), Shape(collection)).area),
        ] == pytest.approx([row.area] * 2, rel=1e-9)
