"""Tests for catalog documents, pages, pagination and stored tables, using synthetic and deliberately malformed JSON."""

import json
from functools import partial

import pytest
from pyspark.errors import PySparkException

from featurequery.operators.spatial_filter import SearchShape
from featurequery.plans.columns import last_per_key
from featurequery.sources import catalog, chains, pages, store
from featurequery.sources.catalog import CollectionSchema
from featurequery.sources.features import read_feature_files, to_typed_rows
from featurequery.sources.keyed_table import KeyedTable
from featurequery.sources.versions import VersionedFolder
from tests.brute.tables import parse_document, parse_page
from tests.helpers import assert_same_rows, create_shapes_df
from tests.random_shapes import generate_mutations

DOCUMENT = {
    "name": "d",
    "alias": "D",
    "fields": {
        "d": {
            "b": {"title": "B", "type": "string", "format": "date-time"},
            "a": {"title": "A", "type": "integer"},
        }
    },
    "geometry_types": {"d": "none", "e": "Point"},
    "config": {"provider_name": "p", "url": "u", "max_page_size": 500},
}
PAGE = {
    "features": [
        {"properties": {"a": 1}, "geometry": {"type": "Point", "coordinates": [1, 2]}},
        {"properties": {}},
    ],
    "links": [
        {"href": "up", "rel": "self", "title": ""},
        {"href": "on", "rel": "next", "title": "t"},
    ],
}


def generate_json_variants(value):
    """Yield variants of a JSON value, each with one field removed or one value replaced, usually by another type."""
    yield from (None, "", "text", 7, 1.5, 2**31, True, [], {})
    if isinstance(value, dict):
        for name in value:
            yield {key: member for key, member in value.items() if key != name}
            yield from (
                {**value, name: variant}
                for variant in generate_json_variants(value[name])
            )
    elif isinstance(value, list):
        for n, item in enumerate(value):
            yield from (
                [*value[:n], variant, *value[n + 1 :]]
                for variant in generate_json_variants(item)
            )


def generate_fuzzed_bodies(value):
    text = json.dumps(value)
    duplicate_key_bodies = [f'{{"{name}": 3, {text[1:]}' for name in value] + [
        f'{text[:-1]}, "{name}": 3}}' for name in value
    ]
    return [
        text,
        *map(json.dumps, generate_json_variants(value)),
        *duplicate_key_bodies,
        *generate_mutations([text], 500),
        "<html>",
        "",
    ]


def test_fuzzed_documents_match_reference_parser(spark):
    bodies = generate_fuzzed_bodies(DOCUMENT)
    documents_df = spark.createDataFrame(
        [("p", body, body) for body in bodies],
        "project_id STRING, dataset_id STRING, body STRING",
    )
    actual = (
        catalog.read_catalog(documents_df).select("dataset_id", "readable").collect()
    )
    assert_same_rows(
        actual, [(body, parse_document(body) is not None) for body in bodies]
    )


def test_resolves_schemas_and_page_sizes(spark):
    bodies = [
        ("global", "d", json.dumps(DOCUMENT)),
        ("global", "plain", json.dumps({**DOCUMENT, "config": None})),
    ]
    documents_df = spark.createDataFrame(
        bodies, "project_id STRING, dataset_id STRING, body STRING"
    )
    schemas = [
        catalog.get_collection_schema(documents_df, "global", "d", name)
        for name in "def"
    ]
    assert [
        (list(schema.fields.items()), schema.has_geometry) for schema in schemas
    ] == [([("a", "int"), ("b", "timestamp")], False), ([], True), ([], False)]

    expected_limits = {
        ("d", None): 500,
        ("d", "+30"): 30,
        ("d", "501"): 500,
        ("d", "-1"): -1,
        ("plain", None): 2000,
        ("plain", "9999"): 2000,
    }
    expected_limits |= {
        ("d", text): None for text in ("", " 5", "5\n", "5.0", "５", "2147483648")
    }
    scans_df = spark.createDataFrame(
        [(None, None, *key) for key in expected_limits],
        "project_id STRING, collection_id STRING, dataset_id STRING, page_size STRING",
    )
    resolved = catalog.resolve_scans(
        scans_df, catalog.read_catalog(documents_df)
    ).collect()
    assert {
        (scan.dataset_id, scan.page_size): scan.page_limit for scan in resolved
    } == expected_limits


def test_fuzzed_pages_match_reference_parser(spark):
    bodies = [*generate_fuzzed_bodies(PAGE), None]
    decoded_df = pages.decode(
        spark.createDataFrame([(body,) for body in bodies], "body STRING")
    )
    expected = [
        (body, page is None, page and len(page.features), page and page.next_href)
        for body in bodies
        for page in [parse_page(body)]
    ]
    assert_same_rows(
        decoded_df.selectExpr(
            "body", "reason IS NOT NULL", "array_size(features)", "next_href"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("longest_in_one_row", [2, 100])
def test_pagination_detects_completion_cycles_and_broken_links(
    spark, longest_in_one_row
):
    last_links = {
        "complete": None,
        "loop": "p4",
        "missing": "lost",
        "unreadable": "bad",
    }
    log_rows = [
        (scan, f"p{n}", f"p{n + 1}" if n < 10 else last_link, None, n)
        for scan, last_link in last_links.items()
        for n in range(11)
    ]
    log_rows += [
        (scan, href, "p3", reason, 1)
        for scan in last_links
        for href, reason in (("stray", None), ("bad", "cut off"))
    ]
    log_rows += [("itself", "p0", "p0", None, 2), ("unknown", "p0", None, None, 2)]
    log_df = spark.createDataFrame(
        log_rows,
        "scan_id STRING, href STRING, next_href STRING, reason STRING, n_features INT",
    ).checkpoint()
    starts_df = spark.createDataFrame(
        [(scan, "p0") for scan in [*last_links, "itself", "silent"]],
        "scan_id STRING, start_href STRING",
    )

    visited_df = chains.follow_page_links(
        starts_df, log_df, longest_in_one_row
    ).checkpoint()
    expected = [(scan, f"p{n}", n) for scan in last_links for n in range(11)] + [
        ("itself", "p0", 0)
    ]
    assert_same_rows(
        visited_df.select("scan_id", "href", "page_no").collect(), expected
    )
    outcomes = (
        chains.endings(starts_df, log_df, visited_df)
        .select("scan_id", "n_pages", "n_features", "outcome")
        .collect()
    )
    assert_same_rows(
        outcomes,
        [
            *((scan, 11, 55, scan) for scan in last_links),
            ("itself", 1, 2, "loop"),
            ("silent", 0, 0, "missing"),
        ],
    )


def test_reads_page_files_as_typed_rows(spark, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps(PAGE, indent=2))
    (tmp_path / "cut.json").write_text(json.dumps(PAGE)[:40])
    pages_df = pages.read_page_files(spark, str(tmp_path))
    typed_df = to_typed_rows(
        pages.explode_features(pages_df, "file"),
        CollectionSchema({"a": "double"}),
        ["file", "position"],
    )
    assert_same_rows(
        typed_df.select("file", "position", "a", "geometry.ymin").collect(),
        [("good.json", 0, 1.0, 2.0), ("good.json", 1, None, None)],
    )
    assert dict(pages_df.select("file", "reason").collect()) == {
        "good.json": None,
        "cut.json": "not a feature collection",
    }


def test_malformed_record_in_feature_file_fails_job(spark, tmp_path):
    (tmp_path / "features.json").write_text(
        '{"properties": {"a": 1}}\n\n{"properties": {"a": 2}, "geometry": {}}\n'
    )
    with pytest.raises(PySparkException, match="geometry is unreadable"):
        read_feature_files(
            spark, str(tmp_path), CollectionSchema({"a": "int"})
        ).collect()


def test_uncommitted_version_is_never_read(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.writing() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(InterruptedError), versions.writing() as aborted_path:
        spark.range(2).write.parquet(aborted_path)
        raise InterruptedError
    assert versions.current() == first_path
    with versions.writing() as third_path:
        spark.range(3).write.parquet(third_path)
    assert list(versions.newest_first()) == [third_path, first_path]


@pytest.mark.parametrize(("rewrite_bytes", "kinds"), [(1 << 30, "WWWWW"), (0, "WCCCW")])
def test_merge_is_idempotent_and_order_independent(
    spark, tmp_path, rewrite_bytes, kinds
):
    get_latest_records = partial(last_per_key, keys=["id"], order=["version"])
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id BIGINT, version INT",
        ["id"],
        get_latest_records,
        rewrite_bytes,
    )
    assert table.read().count() == 0
    initial_batch = (90_000, 1, [(1, 90_000)])
    newer_batch = (10, 3, [(1, 89_990), (3, 10)])
    older_batch = (90_001, 2, [(2, 89_991), (3, 10)])
    for count, version, expected_counts in (
        initial_batch,
        newer_batch,
        newer_batch,
        older_batch,
        older_batch,
    ):
        table.merge(spark.range(count).selectExpr("id", f"{version} AS version"))
        assert_same_rows(
            table.read().groupBy("version").count().collect(), expected_counts
        )
    assert (
        "".join(
            folder.name.split("-")[1][0].upper()
            for folder in sorted(tmp_path.iterdir())
        )
        == kinds
    )


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    dedup_inputs = []

    def get_latest_records(df):
        dedup_inputs.append(df)
        return last_per_key(df, ["id"], ["version"])

    table = KeyedTable(
        spark,
        str(tmp_path),
        "id BIGINT, version INT",
        ["id"],
        get_latest_records,
        rewrite_bytes=0,
    )
    table.merge(spark.range(200_000).selectExpr("id", "0 AS version"))
    for version in range(1, 101):
        table.merge(spark.sql(f"SELECT {version % 30}L AS id, {version} AS version"))
    assert len(list(tmp_path.glob("*-whole"))) == 1 and len(table._live_folders()) <= 6
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 199_970
    } | dict.fromkeys(range(71, 101), 1)
    assert dedup_inputs[-1].count() <= 30 + 100


def test_store_clusters_nearby_features_and_preserves_collection_names(spark, tmp_path):
    names = ["sites", "Sites", "", "2024", "a/b c", "é" * 300]
    grid_df = create_shapes_df(
        spark,
        [f"POINT ({30 + i / 40} {50 + j / 40})" for i in range(40) for j in range(40)],
    )
    features_df = grid_df.selectExpr(
        "*",
        f"array({', '.join(map(repr, names))})[IF(id < {len(names)}, int(id), 0)] AS collection",
    )
    store.write_store(features_df, str(tmp_path), files=16)
    assert [store.read_store(spark, str(tmp_path), name).count() for name in names] == [
        1595,
        1,
        1,
        1,
        1,
        1,
    ]
    search_shape = SearchShape(spark, "LINESTRING (30.5 50.5, 30.61 50.61)")
    file_paths = [
        row[0]
        for row in store.read_store(spark, str(tmp_path))
        .filter(search_shape.meets_extent())
        .select("_metadata.file_path")
        .collect()
    ]
    assert len(file_paths) == 25 and len(set(file_paths)) <= 4
