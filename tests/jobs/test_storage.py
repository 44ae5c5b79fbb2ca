"""Test storage and export jobs for lossless round trips and idempotent reruns."""

import json
from itertools import batched

import pytest

from featurequery.jobs import storage
from featurequery.sources.exports import export_pages
from featurequery.sources.quarantine import read_quarantine
from featurequery.sources.store import read_store
from tests.brute.formats import read_wkt, write_wkb
from tests.brute.geometry import (
    ShapePair,
    Shape,
    distance,
    extents_intersect,
    intersects,
    is_valid,
)
from tests.brute.tables import parse_page
from tests.helpers import assert_same_rows, physical_plan, create_shapes_df


def follow_page_links(export_dir):
    """Yield each exported page body, starting at the first page and following its next links."""
    volume_dir, href = max(export_dir.iterdir()) / "volume=0", "#line=0"
    while href:
        relative_path, _, line_no = href.partition("#line=")
        volume_dir = (volume_dir / relative_path).resolve()
        [part_file] = volume_dir.glob("part-*")
        body = part_file.read_text(encoding="utf-8").split("\n")[int(line_no)]
        yield body
        href = parse_page(body).next_href


def test_store_features_by_location(spark, run, data, tmp_path):
    usable = data.usable("raw_features")
    expected = [
        (x.id, x.collection, *x.shape.extent)
        for x in usable
        if extents_intersect(x.shape.extent, (30, 50, 31, 51))
    ]
    for _ in range(2):
        assert_same_rows(
            run(storage.store_features_by_location, out_dir=str(tmp_path)), expected
        )
    assert read_quarantine(spark, str(tmp_path)).count() == len(
        data.rows("raw_features")
    ) - len(usable)
    stored_df = read_store(spark, f"{tmp_path}/table", "Sites").select(
        "line_id", "properties"
    )
    assert_same_rows(
        stored_df.collect(),
        [(line.id, line.properties) for line in usable if line.collection == "Sites"],
    )


def test_search_stored_boundaries(spark, data):
    box = Shape(read_wkt(storage.SEARCH_BOX))
    result_df = storage.search_stored_boundaries(spark, data.folder)
    plan = physical_plan(result_df)
    assert (
        "EqualTo(admin_level,3)" in plan
        and "LessThanOrEqual(geometry.xmin,31.0)" in plan
    )
    expected = [
        (b.id, b.name, 3)
        for b in data.usable("boundaries")
        if b.admin_level == 3 and intersects(b.shape, box)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_upsert_is_idempotent(spark, run, data, tmp_path):
    first_run, second_run = (
        run(storage.upsert_feature_table, out_dir=str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    null_key_rows = [
        (line.id,) for line in data.rows("raw_features") if line.feature_id is None
    ]
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)).select("line_id").collect(), null_key_rows
    )


def test_export_feature_pages(run, data, tmp_path):
    pages = list(
        batched(sorted(data.rows("observations"), key=lambda row: row.id), 2000)
    )
    expected = [
        (
            i,
            len(page),
            sum(row.position is not None for row in page),
            page[0].id,
            page[-1].id,
            i + 1 < len(pages),
        )
        for i, page in enumerate(pages)
    ]
    for _ in range(2):
        assert_same_rows(
            run(storage.export_feature_pages, out_dir=str(tmp_path)), expected
        )

    for rows, body in zip(pages, follow_page_links(tmp_path), strict=True):
        exported_properties, page = [
            feature["properties"] for feature in json.loads(body)["features"]
        ], parse_page(body)
        assert [
            (p["obs_id"], p["note"], p["reading"]) for p in exported_properties
        ] == [(row.id, row.note, row.reading) for row in rows]
        assert [geometry and geometry[1] for _, geometry in page.features] == [
            row.position for row in rows
        ]


def test_export_splits_files_by_size_not_page_count(spark, tmp_path):
    export_pages(
        create_shapes_df(spark, ["POINT (1 2)"] * 1000),
        "id",
        str(tmp_path),
        page_size=2,
        file_bytes=40_000,
    )
    assert [
        json.loads(body)["page_no"] for body in follow_page_links(tmp_path)
    ] == list(range(500))
    assert 2 <= len(list(tmp_path.glob("*/*/part-*"))) <= 5


def test_export_and_reload_wkb(spark, run, data, tmp_path):
    lines = data.rows("raw_features")
    expected = [
        (
            x.id,
            x.collection,
            x.parsed and x.parsed[0],
            *(x.shape.extent if x.shape else [None] * 4),
            wkb_hex,
        )
        for x in lines
        for wkb_hex in [x.parsed and write_wkb(x.parsed).hex().upper()]
    ]
    for _ in range(2):
        assert_same_rows(
            run(storage.export_and_reload_wkb, out_dir=str(tmp_path)), expected
        )
    malformed_rows = [
        (line.id,) for line in lines if line.geometry is not None and not line.parsed
    ]
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)).select("line_id").collect(),
        malformed_rows,
    )


def test_search_features_in_radius(spark, data):
    centre = Shape(("Point", (30.5, 50.5)))
    result_df = storage.search_features_in_radius(spark, data.folder)
    assert "LessThanOrEqual(geometry.xmin,31.0" in physical_plan(result_df)
    distances = [
        (x.id, x.collection, x.parsed[0], distance(x.shape, centre))
        for x in data.usable("raw_features")
    ]
    excluded_ids = {
        x.id
        for x in data.usable("raw_features")
        if extents_intersect(x.shape.extent, centre.extent)
    }
    excluded_ids -= {
        x.id
        for x in data.usable("raw_features")
        if x.id in excluded_ids and is_valid(x.parsed)
    }
    expected = [
        row for row in distances if row[3] <= 0.5 + 1e-12 and row[0] not in excluded_ids
    ]
    assert_same_rows(
        [row for row in result_df.collect() if row.line_id not in excluded_ids],
        expected,
    )


def test_extract_layers_by_zone(run, data, tmp_path):
    actual = {
        row[:3]: row
        for row in run(storage.extract_layers_by_zone, out_dir=str(tmp_path))
    }
    expected = {}
    for layer in ("roads", "parcels"):
        for zone, feature in data.meeting("zones", layer):
            if zone.parsed[0].endswith("Polygon"):
                boundary_edges = zone.shape.edges_in(*feature.shape.extent)
                overlap = (
                    ShapePair(feature.shape, zone.shape)
                    if boundary_edges
                    else feature.shape
                )
                expected[zone.id, layer, feature.id] = (
                    overlap.length if layer == "roads" else float(overlap.area)
                )
    expected_sizes = [(*key, size) for key, size in expected.items() if size > 1e-10]
    assert_same_rows(
        [row[:4] for row in actual.values()], expected_sizes, absolute=1e-12
    )
    for wkt, row in {row.wkt: row for row in actual.values()}.items():
        clipped = Shape(read_wkt(wkt))
        assert is_valid(clipped.geometry)
        assert row.size == pytest.approx(
            clipped.length if row.layer == "roads" else clipped.area
        )
    assert {(path.parent.name, path.name) for path in tmp_path.glob("*/*/*")} == {
        (f"zone_id={zone_id}", f"layer={layer}") for zone_id, layer, _ in actual
    }


def test_export_and_reload_feature_lines(run, data):
    expected = [
        (
            p.id,
            p.capacity,
            p.category,
            p.is_open,
            p.name,
            p.rating,
            p.updated_at,
            *(p.position or [None] * 2),
        )
        for p in data.rows("places")
    ]
    assert_same_rows(run(storage.export_and_reload_feature_lines), expected)
