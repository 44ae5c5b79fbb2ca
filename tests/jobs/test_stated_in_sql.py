"""Test job output against the equivalent SQL queries run in DuckDB."""

import duckdb
import pytest

from featurequery.jobs import (
    attribute_filters,
    audits,
    spatial_filters,
    storage,
    streams,
    summaries,
    tables,
)
from tests.helpers import assert_same_rows

SQL_BY_JOB = {
    attribute_filters.attribute_filter_report: attribute_filters.ATTRIBUTE_FILTER_REPORT_SQL,
    attribute_filters.filter_by_equality: attribute_filters.FILTER_BY_EQUALITY_SQL,
    attribute_filters.filter_by_range: attribute_filters.FILTER_BY_RANGE_SQL,
    attribute_filters.filter_by_value_list: attribute_filters.FILTER_BY_VALUE_LIST_SQL,
    attribute_filters.filter_missing_values: attribute_filters.FILTER_MISSING_VALUES_SQL,
    attribute_filters.filter_text_literal: attribute_filters.FILTER_TEXT_LITERAL_SQL,
    attribute_filters.filter_like_patterns: attribute_filters.FILTER_LIKE_PATTERNS_SQL,
    attribute_filters.filter_boolean_logic: attribute_filters.FILTER_BOOLEAN_LOGIC_SQL,
    attribute_filters.filter_time_window: attribute_filters.FILTER_TIME_WINDOW_SQL,
    audits.request_failure_report: audits.REQUEST_FAILURE_REPORT_SQL,
    spatial_filters.filter_spatial_with_subquery: spatial_filters.FILTER_SPATIAL_WITH_SUBQUERY_SQL,
    summaries.observation_density_grid: summaries.OBSERVATION_DENSITY_GRID_SQL,
    storage.upsert_feature_table: storage.UPSERT_FEATURE_TABLE_SQL,
    storage.feature_change_report: storage.FEATURE_CHANGE_REPORT_SQL,
    streams.stream_latest_position: streams.LATEST_POSITION_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data, job):
    with duckdb.connect() as connection:
        for name in tables.TABLES:
            connection.read_parquet(f"{data.folder}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_JOB[job])
        actual = job(spark, data.folder)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())
