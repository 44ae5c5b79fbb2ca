"""Small synthetic inputs with hand-computed results for jobs that are otherwise only checked against SQL."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurequery.jobs import (
    attribute_filters,
    audits,
    spatial_filters,
    storage,
    streams,
    summaries,
)
from tests.helpers import assert_same_rows


def at(day, hour=0):
    return datetime.fromisoformat(f"2025-03-{day:02}T{hour:02}:00Z")


def point(x, y):
    return f'{{"type":"Point","coordinates":[{x},{y}]}}'


DUST_OBSERVATION = (1, 7, "dust", None, at(5), 41.0, at(5), point(-0.25, 0.5))
INPUT_ROWS = {
    "boundaries": (
        "boundary_id name geometry_bbox_xmax",
        [(1, "Oskaven", 30.0), (2, "oskaven", 30.5), (3, None, None)],
    ),
    "places": (
        "place_id category is_open capacity rating name",
        [
            (1, "cafe", True, 11, 4.0, "Café Mill"),
            (2, "shop", False, 200, 3.0, "100% north_1"),
            (3, None, None, 50, 4.5, "1000 a.k.a. x1"),
            (4, "clinic", True, 10, None, None),
        ],
    ),
    "observations": (
        "obs_id sensor_id kind note observed_at reading received_at geometry",
        [
            DUST_OBSERVATION,
            DUST_OBSERVATION,
            (2, 7, "noise", "gap", at(7), None, at(7), point(31, 50)),
            (3, 8, "dust", None, at(6, 23), 40.0, at(9), point(31, 50)),
            (4, None, "noise", None, at(4, 23), None, at(5), None),
        ],
    ),
    "raw_features": (
        "line_id feature_id collection received_at properties geometry",
        [
            (1, 1, "sites", at(1), "{}", point(0, 0)),
            (2, 1, "sites", at(9), "{}", point(1, 0)),
            (3, 2, "sites", at(2), "{}", None),
            (4, 3, "sites", at(8), "{}", None),
            (5, 3, "sites", at(8), '{"a":1}', None),
            (6, None, "sites", at(3), "{}", None),
        ],
    ),
    "scans": ("scan_id dataset_id started_at start_href", [(1, "rivers", at(1), "a")]),
    "feature_pages": (
        "response_id scan_id href fetched_at status",
        [
            (1, 1, "a", at(1), 429),
            (2, 1, "a", at(2), 200),
            (3, 1, "b", at(3), None),
            *[(4, 1, "b", at(4), 503)] * 2,
        ],
    ),
}


def build_expected_matches(**places):
    return "test place_id", [
        (test, place_id) for test, place_ids in places.items() for place_id in place_ids
    ]


EXPECTED_RESULTS = {
    attribute_filters.attribute_filter_report: (
        "test n_rows",
        [("all", 3), ("name", 1), ("xmax", 1)],
    ),
    attribute_filters.filter_by_equality: build_expected_matches(
        equal=[1],
        not_equal=[1, 4],
        null_safe_null=[3],
        null_safe_not=[1, 3, 4],
        flag=[2],
    ),
    attribute_filters.filter_by_range: ("place_id", [(1,), (2,)]),
    attribute_filters.filter_by_value_list: build_expected_matches(
        **{"in": [4]}, not_in=[4], in_with_null=[3]
    ),
    attribute_filters.filter_missing_values: ("obs_id has_note", [(2, True)]),
    attribute_filters.filter_text_literal: build_expected_matches(
        starts=[2], ends=[2], contains=[3], accent=[1]
    ),
    attribute_filters.filter_like_patterns: build_expected_matches(
        suffix=[1], one_char=[1], escaped=[2], inner=[2]
    ),
    attribute_filters.filter_boolean_logic: ("place_id", [(1,)]),
    attribute_filters.filter_time_window: ("obs_id", [(1,), (3,)]),
    audits.request_failure_report: ("*", [("global", "rivers", 4, 1, 1, 1, 1, 1)]),
    spatial_filters.filter_spatial_with_subquery: ("obs_id", [(2,)]),
    summaries.observation_density_grid: (
        "cells_per_degree cell_x cell_y n_obs n_sensors",
        [(1, -1, 0, 1, 1), (8, -2, 4, 1, 1), (64, -16, 32, 1, 1)]
        + [(1, 31, 50, 2, 2), (8, 248, 400, 2, 2), (64, 1984, 3200, 2, 2)],
    ),
    storage.upsert_feature_table: (
        "line_id action",
        [(2, "updated"), (3, "kept"), (5, "inserted")],
    ),
    storage.feature_change_report: ("*", [(1, "moved", 1, 2), (3, "added", None, 5)]),
    streams.stream_latest_position: (
        "sensor_id obs_id x",
        [(7, 2, 31.0), (8, 3, 31.0)],
    ),
}


@pytest.fixture(scope="module")
def folder(data, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("examples")
    for name, (columns, rows) in INPUT_ROWS.items():
        records = [dict(zip(columns.split(), row)) for row in rows]
        table = pa.Table.from_pylist(
            records, pq.read_schema(f"{data.folder}/{name}.parquet")
        )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, folder, job):
    columns, expected = EXPECTED_RESULTS[job]
    assert_same_rows(job(spark, folder).select(*columns.split()).collect(), expected)
