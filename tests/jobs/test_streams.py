"""Streaming job tests using two shuffled, overlapping batches and a restart after a lost checkpoint commit."""

import shutil
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from featurequery.jobs import streams
from featurequery.streaming.pages import read_quarantined_pages
from tests.brute.searches import matches_request, parse_request
from tests.brute.tables import group_by_key, parse_page
from tests.helpers import assert_same_rows


@pytest.fixture
def deliver(spark, data, tmp_path):
    def run(job, table_name):
        source_dir = tmp_path / f"{table_name}.parquet"
        out_dir = tmp_path / "out"
        source_dir.mkdir()
        for static_table in ("zones", "boundaries", "search_requests"):
            shutil.copyfile(
                f"{data.folder}/{static_table}.parquet",
                tmp_path / f"{static_table}.parquet",
            )
        table = pq.read_table(f"{data.folder}/{table_name}.parquet")
        order = np.random.default_rng(0).permutation(len(table))

        pq.write_table(
            table.take(order[: len(order) // 2]), source_dir / "first.parquet"
        )
        job(spark, str(tmp_path), out_dir=str(out_dir))
        # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
        for commit in (out_dir / "checkpoint" / "commits").iterdir():
            commit.unlink()
        pq.write_table(
            table.take(order[len(order) // 3 :]), source_dir / "second.parquet"
        )
        return job(spark, str(tmp_path), out_dir=str(out_dir)).collect()

    return run


def test_stream_page_ingest(spark, deliver, data, tmp_path):
    expected = [
        (*key, position, response.id, geometry and geometry[0])
        for key, response in data.pages.items()
        for position, (_, geometry) in enumerate(
            response.page.features if response.page else []
        )
    ]
    assert_same_rows(deliver(streams.stream_page_ingest, "feature_pages"), expected)
    malformed = [
        (r.id, r.body)
        for r in data.rows("feature_pages")
        if r.status == 200 and not parse_page(r.body)
    ]
    assert_same_rows(
        read_quarantined_pages(spark, f"{tmp_path}/out")
        .read()
        .select("response_id", "body")
        .collect(),
        malformed,
    )


def test_stream_geofence_hits(deliver, data):
    expected = [
        (point.id, zone.id, point.sensor_id, point.observed_at)
        for point, zone, _ in data.located("observations", "zones")
    ]
    assert_same_rows(deliver(streams.stream_geofence_hits, "observations"), expected)


def test_stream_hourly_boundary_counts(deliver, data):
    hourly_noise = group_by_key(
        (
            (boundary.id, point.observed_at.replace(minute=0, second=0, microsecond=0)),
            point.reading if point.kind == "noise" else None,
        )
        for point, boundary, _ in data.located("observations", "boundaries")
        if boundary.admin_level == 2 and point.observed_at
    )
    expected = [
        (*key, len(values), max(set(values) - {None}, default=None))
        for key, values in hourly_noise.items()
    ]
    assert_same_rows(
        deliver(streams.stream_hourly_boundary_counts, "observations"), expected
    )


def test_stream_latest_position(deliver, data):
    points = [
        point
        for point in data.points("observations")
        if point.sensor_id is not None and point.observed_at
    ]
    latest = {
        point.sensor_id: point
        for point in sorted(points, key=lambda point: (point.observed_at, point.id))
    }
    expected = [
        (sensor_id, point.id, point.observed_at, *point.position)
        for sensor_id, point in latest.items()
    ]
    assert_same_rows(deliver(streams.stream_latest_position, "observations"), expected)


def test_stream_standing_searches(deliver, data):
    requests = [
        (row.id, parse_request(row.body)) for row in data.rows("search_requests")
    ]
    hits = Counter(
        (request_id, row.received_at.date())
        for request_id, request in requests
        if request.status == "ok" and request.collection == "observations"
        for row in data.rows("observations")
        if matches_request(request, row)
    )
    assert_same_rows(
        deliver(streams.stream_standing_searches, "observations"),
        [(*key, count) for key, count in hits.items()],
    )
