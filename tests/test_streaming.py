"""Tests for long-running streaming queries, using synthetic observations."""

import json
from datetime import date, datetime

from featurequery.operators.point_join import join_points
from featurequery.operators.search import validate_requests
from featurequery.streaming.observations import (
    stream_hourly_counts,
    stream_latest_positions,
    stream_search_counts,
)
from tests.helpers import assert_same_rows, create_points_df, create_shapes_df

SCHEMA = "obs_id BIGINT, sensor_id BIGINT, observed_at BIGINT, x DOUBLE, y DOUBLE"
READINGS_SCHEMA = """obs_id BIGINT, observed_at TIMESTAMP, received_at TIMESTAMP, kind STRING, reading DOUBLE,
    x DOUBLE, y DOUBLE"""
DAY = date(2025, 3, 1)
NOON = datetime(2025, 3, 1, 12)


def test_running_stream_upserts_newer_positions_and_ignores_older_ones(spark, tmp_path):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()
    positions = stream_latest_positions(
        spark.readStream.schema(SCHEMA).parquet(str(input_dir)), f"{tmp_path}/out"
    )
    query = positions.start(every="0 seconds")
    try:
        for obs_id, observed_at, x, expected in [
            (1, 20, 1.0, 1),
            (2, 10, 2.0, 1),
            (3, 30, None, 1),
            (4, 20, 4.0, 4),
        ]:
            spark.createDataFrame([(obs_id, 7, observed_at, x, x)], SCHEMA).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            assert [row.obs_id for row in positions.read().collect()] == [expected]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def append_readings(spark, base_dir, *obs_ids):
    """Append noise readings taken at (1, 1) at noon and return a streaming DataFrame over the input directory."""
    readings_df = spark.createDataFrame(
        [(obs_id, NOON, NOON, "noise", 5.0, 1.0, 1.0) for obs_id in obs_ids],
        READINGS_SCHEMA,
    )
    readings_df.coalesce(1).write.mode("append").parquet(f"{base_dir}/arriving")
    return spark.readStream.schema(READINGS_SCHEMA).parquet(f"{base_dir}/arriving")


def read_state_ids(spark, output_dir):
    operators_df = (
        spark.read.format("state-metadata")
        .load(f"{output_dir}/checkpoint")
        .filter("operatorName = 'dedupe'")
    )
    [operator] = operators_df.collect()
    state_df = spark.read.format("statestore").load(
        f"{output_dir}/checkpoint", operatorId=operator.operatorId
    )
    return sorted(row.key.obs_id for row in state_df.collect())


def test_duplicate_observation_is_counted_once_per_area(spark, tmp_path, either_plan):
    areas_df = create_shapes_df(
        spark,
        [f"POLYGON ((0 0, {side} 0, 0 {side}, 0 0))" for side in (3, 30, 300)],
        "boundary_id",
    )
    result_df = stream_hourly_counts(
        append_readings(spark, tmp_path, 1, 2, 2), areas_df, f"{tmp_path}/out"
    ).catch_up()
    assert sorted(result_df.collect()) == [
        (area_id, NOON, 2, 5.0) for area_id in range(3)
    ]


def test_duplicate_areas_produce_one_row_per_id_and_hour(spark, tmp_path, either_plan):
    small, large = (f"POLYGON ((0 0, {side} 0, 0 {side}, 0 0))" for side in (3, 30))
    shapes_df = create_shapes_df(
        spark, [small, small, small, large, small, None]
    ).coalesce(1)
    areas_df = shapes_df.selectExpr(
        "bigint(array(1, 1, 2, 2, NULL, 3)[id]) AS boundary_id", "geometry"
    )
    for obs_ids, expected_count in [((1, 2, 2), 2), ((2, 3), 3)]:
        result_df = stream_hourly_counts(
            append_readings(spark, tmp_path, *obs_ids), areas_df, f"{tmp_path}/out"
        ).catch_up()
        assert_same_rows(
            result_df.collect(),
            [(area_id, NOON, expected_count, 5.0) for area_id in (1, 2, None)],
        )


def get_shuffle_rows_by_stage(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    rows_by_stage = {}
    while stages.hasNext():
        stage = stages.next()
        rows_by_stage[stage.stageId()] = stage.shuffleWriteRecords()
    return rows_by_stage


def measure_shuffle_rows(spark, action):
    previous_stages = get_shuffle_rows_by_stage(spark)
    action()
    return sum(
        row_count
        for stage_id, row_count in get_shuffle_rows_by_stage(spark).items()
        if stage_id not in previous_stages
    )


def test_hourly_counts_are_not_reshuffled_on_write(spark, tmp_path):
    count = 5000
    timestamp_exprs = [
        f"timestamp_seconds(3600 * id) AS {name}"
        for name in ("observed_at", "received_at")
    ]
    readings_df = spark.range(count).selectExpr(
        "id AS obs_id", *timestamp_exprs, "'noise' kind", "5D reading", "1D x", "1D y"
    )
    readings_df.write.parquet(f"{tmp_path}/arriving")
    areas_df = create_shapes_df(
        spark,
        ["POLYGON ((0 0, 3 0, 0 3, 0 0))", "POINT (7 7)", "POINT (7 7)"],
        "boundary_id",
    )
    hourly_counts = stream_hourly_counts(
        spark.readStream.schema(READINGS_SCHEMA).parquet(f"{tmp_path}/arriving"),
        areas_df,
        f"{tmp_path}/out",
    )
    # Each reading falls in a distinct hour, so it is shuffled once for deduplication and once for aggregation.
    assert measure_shuffle_rows(spark, hourly_counts.catch_up) == 2 * count
    assert hourly_counts.read().count() == count


def test_area_edges_are_shuffled_once(spark):
    # A point has one edge, which lies in one cell.
    shapes_df = create_shapes_df(
        spark, [f"POINT ({x} 1)" for x in range(50)], "boundary_id"
    )
    assert (
        measure_shuffle_rows(
            spark, lambda: join_points(create_points_df(spark, [(1.0, 1.0)]), shapes_df)
        )
        == 50
    )


def test_observation_matching_multiple_requests_is_stored_once_in_state(
    spark, tmp_path, either_plan
):
    def run_search_counts(spatial_filters, *obs_ids):
        bodies = [
            json.dumps({"collections": ["observations"], "limit": 1, **spatial_filter})
            for spatial_filter in spatial_filters
        ]
        raw_requests_df = spark.createDataFrame(
            list(enumerate(bodies)), "request_id BIGINT, body STRING"
        )
        requests_df = validate_requests(
            raw_requests_df, {"observations": {}}
        ).checkpoint()
        return (
            stream_search_counts(
                append_readings(spark, tmp_path, *obs_ids),
                requests_df,
                f"{tmp_path}/out",
            )
            .catch_up()
            .collect()
        )

    polygon_filter = {
        "intersects": {
            "type": "Polygon",
            "coordinates": [[[0, 0], [9, 0], [0, 9], [0, 0]]],
        }
    }
    assert sorted(run_search_counts([{}, {}], 1, 2, 2)) == [(0, DAY, 2), (1, DAY, 2)]
    assert sorted(run_search_counts([{}, {}, polygon_filter], 2, 3)) == [
        (0, DAY, 3),
        (1, DAY, 3),
        (2, DAY, 1),
    ]
    assert sorted(run_search_counts([], 3, 4)) == [
        (0, DAY, 3),
        (1, DAY, 3),
        (2, DAY, 1),
    ]
    assert read_state_ids(spark, f"{tmp_path}/out") == [1, 2, 3, 4]
