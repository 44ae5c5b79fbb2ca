"""Test property type coercion jobs against the standard library's JSON parser."""

from collections import Counter

import pytest

from featurequery.jobs import properties
from featurequery.jobs.properties import PROPERTY_TYPES
from featurequery.sources.quarantine import read_quarantine
from tests.brute.formats import (
    ACCEPTED_JSON_TYPES,
    read_geojson,
    read_instant,
    read_object,
    cast_value,
)
from tests.brute.tables import group_by_key
from tests.helpers import assert_same_rows


def values(line, *names):
    props = read_object(line.properties) or {}
    return [cast_value(props.get(name), PROPERTY_TYPES[name]) for name in names]


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (properties.coerce_number_properties, ["visits", "height", "code"]),
        (properties.coerce_text_and_flag_properties, ["label", "active"]),
    ],
)
def test_coercion(run, data, job, names):
    assert_same_rows(
        run(job),
        [(line.id, *values(line, *names)) for line in data.rows("raw_features")],
    )


@pytest.mark.parametrize("collection", ["sites", "plots/2024 draft"])
def test_load_feature_lines(spark, run, data, tmp_path, collection):
    lines = [
        line for line in data.rows("raw_features") if line.collection == collection
    ]
    valid = {
        line
        for line in lines
        if read_object(line.properties) is not None
        and (line.geometry is None or line.parsed)
    }
    expected = [
        (
            x.id,
            x.feature_id,
            x.parsed and x.parsed[0],
            *values(x, *PROPERTY_TYPES),
            x.parsed,
        )
        for x in valid
    ]
    rows = run(
        properties.load_feature_lines, collection=collection, out_dir=str(tmp_path)
    )
    assert_same_rows(
        [(*row[:-1], read_geojson(row.geometry)) for row in rows], expected
    )
    quarantine_df = (
        read_quarantine(spark, str(tmp_path))
        .filter("reason IS NOT NULL")
        .select("line_id", "properties", "geometry")
    )
    invalid = [
        (line.id, line.properties, line.geometry) for line in lines if line not in valid
    ]
    assert_same_rows(
        quarantine_df.collect(), invalid, may_be_empty=collection != "sites"
    )


def test_parse_datetime_properties(run, data):
    raw_values = {
        line.id: (read_object(line.properties) or {}).get("seen_at")
        for line in data.rows("raw_features")
    }
    expected = [
        (line_id, raw, read_instant(raw))
        for line_id, raw in raw_values.items()
        if isinstance(raw, str)
    ]
    assert_same_rows(run(properties.parse_datetime_properties), expected)


def test_property_quality_report(run, data):
    def get_status(props, name):
        if props.get(name) is None:
            return "null" if name in props else "missing"
        if not isinstance(props[name], ACCEPTED_JSON_TYPES[PROPERTY_TYPES[name]]):
            return "wrong_kind"
        return (
            "bad_value"
            if cast_value(props[name], PROPERTY_TYPES[name]) is None
            else "ok"
        )

    records = [
        (line.collection, read_object(line.properties))
        for line in data.rows("raw_features")
    ]
    statuses = group_by_key(
        ((c, name), get_status(props, name))
        for c, props in records
        if props is not None
        for name in PROPERTY_TYPES
    )
    status_order = ("ok", "missing", "null", "wrong_kind", "bad_value")
    expected = [
        (*key, *(Counter(group)[status] for status in status_order))
        for key, group in statuses.items()
    ]
    assert_same_rows(run(properties.property_quality_report), expected)
