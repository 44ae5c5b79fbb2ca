"""Streaming queries over sensor observations with ``x`` and ``y`` coordinates.

Late or duplicate observations can arrive at any time, so no watermark is set. Where duplicates would inflate
counts, the state store keeps one key per observation, or per observation and containing area for hourly counts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.operators.copies import DuplicateGroups
from featurequery.operators.point_join import join_points
from featurequery.operators.search import search
from featurequery.plans.columns import last_per_key
from featurequery.plans.staging import checkpoint
from featurequery.streaming.sinks import (
    StreamingResult,
    count_stream_by_key,
    upsert_stream,
)

_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def geofence_hits(
    observations: DataFrame, zones: DataFrame, folder: str
) -> StreamingResult:
    """Maintain one row per observation and containing zone. Repeated hits are deduplicated on upsert."""
    points_df = observations.select("obs_id", "sensor_id", "observed_at", "x", "y")
    keys = ["obs_id", "zone_id"]
    hits_df = join_points(points_df, zones.select("zone_id", "geometry")).select(
        *keys, "sensor_id", "observed_at"
    )
    return upsert_stream(hits_df, folder, keys, lambda df: df.distinct())


def stream_hourly_counts(
    observations: DataFrame, areas: DataFrame, folder: str
) -> StreamingResult:
    """Maintain the observation count and maximum noise per area and UTC hour. Late rows update their stored hour."""
    bucketed_df = observations.dropna(subset=["observed_at", "x"]).withColumns(
        {
            "hour_start": F.expr(
                f"timestamp_micros({_period_start_sql('observed_at', _HOUR)})"
            ),
            "noise": F.expr("IF(kind = 'noise', reading, NULL)"),
        }
    )
    duplicates = DuplicateGroups(areas.select("boundary_id", "geometry"), "boundary_id")
    keys = ["boundary_id", "hour_start"]
    hourly_df = (
        join_points(
            bucketed_df.select("obs_id", "hour_start", "noise", "x", "y"),
            duplicates.originals(),
        )
        .dropDuplicates(["obs_id", "boundary_id"])
        .groupBy(*keys)
        .agg(F.count("*").alias("n_obs"), F.max("noise").alias("max_noise"))
    )

    def add_duplicate_areas(batch_df: DataFrame) -> DataFrame:
        # The batch is already partitioned by key. Co-partition the added rows so the upsert needs no extra shuffle.
        df = checkpoint(batch_df)
        return df.unionByName(
            duplicates.passed_on(df).repartition(df.rdd.getNumPartitions(), *keys)
        )

    # Counts increase monotonically, so the row with the highest count is the latest.
    keep_latest = partial(last_per_key, keys=keys, order=["n_obs"])
    return upsert_stream(hourly_df, folder, keys, keep_latest, add_duplicate_areas)


def stream_latest_positions(observations: DataFrame, folder: str) -> StreamingResult:
    """Maintain each sensor's latest position. The table is the only state: upserts drop stale and duplicate rows."""
    positions_df = observations.select(
        "sensor_id", "obs_id", "observed_at", "x", "y"
    ).dropna()
    keys = ["sensor_id"]
    return upsert_stream(
        positions_df,
        folder,
        keys,
        partial(last_per_key, keys=keys, order=["observed_at", "obs_id"]),
    )


def stream_search_counts(
    observations: DataFrame, requests: DataFrame, folder: str
) -> StreamingResult:
    """Count matching observations per validated request and UTC arrival date.

    Requests may change between runs. A new request only counts observations first received after it was added.
    """
    day_col = F.expr(
        f"date_from_unix_date(int({_period_start_sql('received_at', _DAY)} DIV {_DAY}))"
    )
    deduplicated_df = observations.withColumn("day", day_col).dropDuplicates(["obs_id"])
    return count_stream_by_key(
        deduplicated_df,
        folder,
        lambda df: search(df, requests, "day"),
        "request_id BIGINT, day DATE",
    )


def _period_start_sql(timestamp: str, period_micros: int) -> str:
    """Build SQL for the start of the UTC hour or day in epoch microseconds, regardless of the session time zone."""
    return (
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}))"
    )
