"""Test the catalog, page and scan jobs against a sequential reference reader."""

import json
import re
from collections import Counter
from datetime import UTC, datetime
from functools import cache

import pytest

from featurequery.jobs import datasets, tables
from featurequery.jobs.spatial_filters import BBOX_COLUMNS, SEARCH_BOX
from featurequery.sources.catalog import DatasetError
from featurequery.sources.quarantine import read_quarantine
from featurequery.sources.resumable import ResumableLoad
from tests.brute.formats import read_geojson, read_json, read_wkt, cast_value, write_wkt
from tests.brute.geometry import Shape, intersects
from tests.brute.searches import matches_request, parse_request
from tests.brute.tables import Feature, declared_types, parse_page
from tests.helpers import assert_same_rows, physical_plan


def iter_scanned_features(scans):
    for scan in scans:
        for page_no, response in enumerate(scan.read):
            for position, feature in enumerate(response.page.features):
                yield (scan.id, page_no, position), *feature


def district_scans(data):
    districts_key = (
        "global",
        datasets.DISTRICTS_DATASET_ID,
        datasets.DISTRICTS_DATASET_ID,
    )
    return [
        scan
        for scan in data.scans
        if (scan.project_id, scan.dataset_id, scan.collection_id) == districts_key
    ]


def test_read_dataset_catalog(run, data):
    def summarize_document(document):
        config = document.get("config") or {}
        fields = document["fields"]
        provider = config.get("provider_name"), cast_value(
            config.get("max_page_size"), "int"
        )
        return (
            True,
            document["alias"],
            *provider,
            len({*fields, *document["geometry_types"]}),
            sum(map(len, fields.values())),
        )

    expected = [
        (*key, *(summarize_document(doc) if doc else [False] + [None] * 5))
        for key, doc in data.documents.items()
    ]
    assert_same_rows(run(datasets.read_dataset_catalog), expected)


def test_infer_dataset_schemas(run, data):
    expected = []
    for key, document in data.documents.items():
        for collection in (
            {*document["fields"], *document["geometry_types"]} if document else ()
        ):
            columns = list(declared_types(document, collection).items())
            columns += [("geometry", "geometry")] * (
                document["geometry_types"].get(collection, "none") != "none"
            )
            schema = [column for column in columns if column[1] != "dropped"]
            expected += [
                (
                    *key,
                    collection,
                    *column,
                    schema.index(column) if column in schema else None,
                )
                for column in columns
            ]
    assert_same_rows(run(datasets.infer_dataset_schemas), expected)


def test_resolve_scan_options(run, data):
    def resolve_options(scan):
        key = (scan.project_id, scan.dataset_id)
        raw_size = scan.page_size
        if not data.documents.get(key):
            return (
                "bad_document" if key in data.documents else "unknown_dataset",
                None,
                None,
                None,
            )
        if raw_size is not None and not (
            re.fullmatch("[-+]?[0-9]+", raw_size) and -(2**31) <= int(raw_size) < 2**31
        ):
            return "bad_page_size", None, None, None
        config = data.documents[key].get("config")
        limit = cast_value(config["max_page_size"], "int") if config else 2000
        size = limit if raw_size is None else int(raw_size)
        return (
            "ok",
            min(size, limit),
            size > limit,
            {"limit": min(size, limit), "collections": [scan.collection_id]},
        )

    actual = [
        (*row[:-1], row.request and json.loads(row.request))
        for row in run(datasets.resolve_scan_options)
    ]
    assert_same_rows(
        actual,
        [
            (s.id, s.project_id, s.collection_id, *resolve_options(s))
            for s in data.scans
        ],
    )


def test_decode_feature_pages(spark, run, data, tmp_path):
    pages = {
        response: parse_page(response.body)
        for response in data.rows("feature_pages")
        if response.status == 200
    }
    expected = [
        (
            response.id,
            position,
            response.scan_id,
            geometry and geometry[0],
            len(properties),
            properties,
            geometry,
        )
        for response, page in pages.items()
        for position, (properties, geometry) in enumerate(page.features if page else [])
    ]
    rows = run(datasets.decode_feature_pages, out_dir=str(tmp_path))
    assert_same_rows(
        [
            (*row[:5], read_json(row.properties), read_geojson(row.geometry))
            for row in rows
        ],
        expected,
    )
    quarantine_df = (
        read_quarantine(spark, str(tmp_path))
        .filter("reason IS NOT NULL")
        .select("response_id", "body")
    )
    assert_same_rows(
        quarantine_df.collect(),
        [(response.id, response.body) for response, page in pages.items() if not page],
    )


def test_count_scan_features(run, data):
    expected = [
        (
            scan.id,
            len(scan.read),
            len(list(iter_scanned_features([scan]))),
            scan.outcome,
        )
        for scan in data.scans
    ]
    assert_same_rows(run(datasets.count_scan_features), expected)


def test_audit_page_chains(run, data):
    attempts = Counter(
        (response.scan_id, response.href) for response in data.rows("feature_pages")
    )
    states = {key: ("unreached", None, None, None) for key in attempts}
    for scan in data.scans:
        for page_no, response in enumerate(scan.read):
            creates_cycle = response.page.next_href in [
                visited.href for visited in scan.read[: page_no + 1]
            ]
            states[scan.id, response.href] = (
                "read",
                page_no,
                len(response.page.features),
                creates_cycle,
            )
        if scan.outcome in ("missing", "unreadable"):
            states[scan.id, scan.wanted] = scan.outcome, None, None, None
    assert_same_rows(
        run(datasets.audit_page_chains),
        [(*key, state, attempts[key], *rest) for key, (state, *rest) in states.items()],
    )


def test_load_dataset(spark, run, data, tmp_path):
    fields = declared_types(
        data.documents["global", datasets.DISTRICTS_DATASET_ID],
        datasets.DISTRICTS_DATASET_ID,
    )
    expected = [
        (
            *key,
            geometry and geometry[0],
            *(
                cast_value(properties.get(name), dtype)
                for name, dtype in fields.items()
                if dtype != "dropped"
            ),
            geometry,
        )
        for key, properties, geometry in iter_scanned_features(district_scans(data))
    ]
    rows = run(datasets.load_dataset, out_dir=str(tmp_path))
    assert_same_rows(
        [(*row[:-1], read_geojson(row.geometry)) for row in rows], expected
    )
    quarantined = (
        read_quarantine(spark, str(tmp_path))
        .select("scan_id", "href", "outcome")
        .collect()
    )
    assert_same_rows(
        quarantined,
        [
            (s.id, s.wanted, s.outcome)
            for s in district_scans(data)
            if s.outcome != "complete"
        ],
    )


def test_load_dataset_raises_on_missing_or_unreadable_dataset(run, data):
    with pytest.raises(DatasetError, match="has no dataset 'absent'"):
        run(datasets.load_dataset, dataset="absent")
    project, dataset = next(
        key for key, document in data.documents.items() if document is None
    )
    with pytest.raises(DatasetError, match="unreadable"):
        run(datasets.load_dataset, project=project, dataset=dataset)


def test_load_and_search(run, data):
    box = Shape(read_wkt(SEARCH_BOX))
    expected = [
        (
            *key,
            cast_value(properties.get("name"), "string"),
            3,
            *(cast_value(properties.get(name), "double") for name in BBOX_COLUMNS),
        )
        for key, properties, geometry in iter_scanned_features(district_scans(data))
        if cast_value(properties.get("admin_level"), "int") == 3
        and geometry
        and intersects(Shape(geometry), box)
    ]
    assert_same_rows(run(datasets.load_and_search), expected)


def test_load_store_and_search(spark, run, data, tmp_path):
    types = tables.column_types("boundaries")
    expected = {}
    del types["boundary_id"]
    features = [
        (
            key,
            Feature(
                parsed=geometry,
                **{
                    name: cast_value(props.get(name), dtype)
                    for name, dtype in types.items()
                },
            ),
        )
        for key, props, geometry in iter_scanned_features(district_scans(data))
    ]
    for row in data.rows("search_requests"):
        request = parse_request(row.body)
        if (
            request.status == "ok"
            and request.collection == "boundaries"
            and '"boundary_id"' not in row.body
        ):
            expected[row] = [
                (*key, f.name, f.admin_level, f.population)
                for key, f in features
                if matches_request(request, f)
            ]
    for _ in range(2):
        result_df = datasets.load_store_and_search(spark, data.folder, str(tmp_path))
    assert "LessThanOrEqual(geometry.xmin," in physical_plan(result_df)
    assert_same_rows(
        result_df.collect(),
        [(row.id, *hit) for row, hits in expected.items() for hit in hits],
    )

    combined_requests = (
        row
        for row in expected
        if all(map(json.loads(row.body).get, ("filter", "intersects")))
    )
    row = max(combined_requests, key=lambda row: len(expected[row]))
    cql2_filter, shape = (
        json.dumps(json.loads(row.body)[field]) for field in ("filter", "intersects")
    )
    loaded = run(datasets.load_dataset, cql2_filter=cql2_filter, shape=shape)
    assert_same_rows(
        [feature[:3] for feature in loaded], [hit[:3] for hit in expected[row]]
    )


def test_load_and_outer_join(run, data):
    @cache
    def find_intersecting_roads(wkt):
        shape = wkt and Shape(read_wkt(wkt))
        return [
            (road.id, road.road_class)
            for road in data.usable("roads")
            if intersects(shape, road.shape)
        ]

    expected = [
        (*key, cast_value(properties.get("name"), "string"), *road)
        for key, properties, geometry in iter_scanned_features(district_scans(data))
        for road in find_intersecting_roads(geometry and write_wkt(geometry))
        or [(None, None)]
    ]
    assert_same_rows(run(datasets.load_and_outer_join), expected)


def test_load_all_datasets(spark, run, data, tmp_path):
    expected, rejected = [], []
    for scan in data.scans:
        document, rows = data.documents.get((scan.project_id, scan.dataset_id)), list(
            iter_scanned_features([scan])
        )
        if not document:
            rejected.append((scan.id,))
            continue
        expected += [
            (
                scan.id,
                name,
                spark_type,
                len(rows),
                sum(
                    cast_value(properties.get(name), spark_type) is not None
                    for _, properties, _ in rows
                ),
            )
            for name, spark_type in declared_types(document, scan.collection_id).items()
            if spark_type != "dropped"
        ]
    assert_same_rows(run(datasets.load_all_datasets, out_dir=str(tmp_path)), expected)
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)).select("scan_id").collect(), rejected
    )


def test_resume_stopped_load(spark, run, data, tmp_path):
    cutoff = datetime(2025, 3, 8, tzinfo=UTC)
    expected = [
        (
            scan.id,
            page_no,
            response.href,
            len(response.page.features),
            1 if all(r.fetched_at < cutoff for r in scan.read[: page_no + 1]) else 2,
        )
        for scan in data.scans
        for page_no, response in enumerate(scan.read)
        if response.page.features
    ]
    assert_same_rows(run(datasets.resume_stopped_load, out_dir=str(tmp_path)), expected)

    files_before = sorted(tmp_path.rglob("*"))
    load = ResumableLoad(spark, str(tmp_path))
    load.run(
        tables.read(spark, data.folder, "scans"),
        tables.read(spark, data.folder, "feature_pages"),
    )
    assert sorted(tmp_path.rglob("*")) == files_before
    stored = [
        (*row[:3], read_json(row.properties)) for row in load.features().collect()
    ]
    assert_same_rows(
        stored,
        [
            (*key, properties)
            for key, properties, _ in iter_scanned_features(data.scans)
        ],
    )
