"""Zone visit detection. A visit is a run of consecutive track observations inside a zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurequery.operators.point_join import join_points
from featurequery.plans.ordering import number_rows
from featurequery.plans.staging import stage


def find_zone_visits(
    tracks: DataFrame, zones: DataFrame, stretch: int = 1 << 16
) -> DataFrame:
    """Return one row for each maximal run of a sensor's consecutive observations in a zone.

    ``tracks`` has non-null ``obs_id``, ``sensor_id``, ``observed_at``, ``x`` and ``y`` columns, and
    ``zones`` has ``zone_id`` and ``geometry``. To avoid a window over an entire track, runs are found within
    batches of ``stretch`` observations, and only those that touch a batch boundary are merged afterwards.
    """
    numbered = number_rows(
        stage(tracks), ["sensor_id", "observed_at", "obs_id"], "step"
    )
    matches = join_points(numbered, zones.select("zone_id", "geometry")).selectExpr(
        "zone_id",
        "sensor_id",
        "obs_id AS first_obs_id",
        "observed_at AS entered_at",
        "observed_at AS last_seen_at",
        "step AS first_step",
        "step AS last_step",
    )
    partial_runs = _merge_adjacent_runs(matches, f"first_step DIV {stretch}")
    runs = _merge_adjacent_runs(
        partial_runs,
        f"IF(first_step % {stretch} = 0 OR (last_step + 1) % {stretch} = 0, -1, first_step)",
    )
    next_observations = numbered.selectExpr(
        "sensor_id", "step - 1 AS last_step", "observed_at AS left_at"
    )
    return runs.join(next_observations, ["sensor_id", "last_step"], "left").selectExpr(
        "zone_id",
        "first_obs_id",
        "sensor_id",
        "entered_at",
        "last_seen_at",
        "left_at",
        "last_step - first_step + 1 AS n_obs",
    )


def _merge_adjacent_runs(runs: DataFrame, batch_sql: str) -> DataFrame:
    """Merge contiguous runs within each zone, sensor and batch (gaps and islands)."""
    keys = ["zone_id", "sensor_id", "_batch"]
    window = (
        Window.partitionBy(*keys)
        .orderBy("first_step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    island_id = F.col("last_step") - F.sum(F.expr("last_step - first_step + 1")).over(
        window
    )
    grouped = (
        runs.withColumn("_batch", F.expr(batch_sql))
        .withColumn("_skipped", island_id)
        .groupBy(*keys, "_skipped")
    )
    return grouped.agg(
        F.min_by("first_obs_id", "first_step").alias("first_obs_id"),
        *(F.min(name).alias(name) for name in ("entered_at", "first_step")),
        *(F.max(name).alias(name) for name in ("last_seen_at", "last_step")),
    ).drop("_batch", "_skipped")
