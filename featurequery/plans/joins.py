"""Equi-joins that handle skewed join keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.functions.sqltext import quote_identifier
from featurequery.plans.staging import Staged, stage

# Caps the broadcast list of hot keys. Any key past this limit has less than a millionth of the rows.
_MAX_HOT_KEYS = 1_000_000
_SAMPLE_ROWS_PER_TASK = 500
# A stream cannot be counted in advance, so every key gets this many salt buckets.
_STREAM_SALTS = 16
# Keys with more rows than this on the smaller side are salted according to their output row count.
_FANOUT_THRESHOLD = 256
# Approximate limit on build-side bytes per task, because a hash table cannot spill to disk.
_HASHED_BYTES_PER_TASK = 16 << 20


def lookup_join(
    large: DataFrame, other: Staged, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the measured size of ``other`` allows, otherwise a shuffle join with salted hot keys.

    ``how`` is inner, left, left_semi or left_anti. Inputs co-partitioned on a join key are not reshuffled.

    If a join key is unique in ``other``, that side is split evenly into as many partitions as its size requires.
    Each task then holds only one partition in memory and streams the rows of ``large`` without sorting them.
    """
    if other.dealt_by in keys:
        return large.join(other.rows.hint("shuffle_hash"), list(keys), how)
    if other.fits_broadcast:
        return large.join(F.broadcast(other.rows), list(keys), how)
    salted, replicated = salt_hot_keys(large, other.rows, keys)
    if is_unique := other.unique_by in keys:
        shuffle_partitions = int(
            large.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(
            shuffle_partitions, math.ceil(other.n_bytes / _HASHED_BYTES_PER_TASK)
        )
        salted, replicated = (
            side.repartition(n_partitions, *keys, "_salt")
            for side in (salted, replicated)
        )
    return salted.join(
        replicated.hint("shuffle_hash" if is_unique else "merge"), [*keys, "_salt"], how
    ).drop("_salt")


def many_to_many_join(
    large: DataFrame, other: Staged, keys: Sequence[str], max_pairs: int
) -> DataFrame:
    """Run an inner :func:`lookup_join` on keys that may have many rows on both sides, causing high fan-out.

    High-fan-out keys are salted so that each bucket's output fits one task. The partition count is set explicitly
    because Spark would derive it from the small input size. ``max_pairs`` is an upper bound on the output rows
    of any one key. If that is within a regular task's limit, fan-out detection is skipped.
    """
    keys, rows_per_task = list(keys), settings.get_rows_per_task(large.sparkSession)
    max_fanout = get_max_fanout(large.sparkSession)
    hot_counts = (
        other.rows.groupBy(*keys)
        .agg(F.count("*").alias("_crowd"))
        .filter(F.col("_crowd") > max_fanout)
    )
    if (
        other.count <= max_fanout
        or max_pairs <= rows_per_task * max_fanout
        or not (hot_keys := stage(hot_counts)).count
    ):
        return lookup_join(large, other, keys)
    key_loads = (
        lookup_join(large, hot_keys, keys)
        .groupBy(*keys)
        .agg((F.sum("_crowd") / rows_per_task).alias("_load"))
    )
    salt_plan = stage(key_loads, tasks="coalesce(ceil(sum(_load)), 1)")

    def salt_and_repartition(side: DataFrame, salt_sql: str) -> DataFrame:
        # Serialize the keys and salt into one string, because Spark would reshuffle on a double-typed key.
        salted = (
            lookup_join(side, salt_plan, keys)
            .withColumn("_share", F.expr(salt_sql))
            .drop("_load")
        )
        keyed = salted.withColumn("_share", F.to_json(F.struct(*keys, "_share")))
        return keyed.repartition(salt_plan.metrics["tasks"], "_share")

    replicated = (
        salt_and_repartition(other.rows, "explode(sequence(0L, ceil(_load) - 1))")
        .drop(*keys)
        .hint("shuffle_hash")
    )
    hot_matches = (
        salt_and_repartition(large, f"pmod({_row_hash(large)}, ceil(_load))")
        .join(replicated, "_share")
        .drop("_share")
    )
    return lookup_join(
        lookup_join(large, hot_keys, keys, "left_anti"), other, keys
    ).unionByName(hot_matches)


def get_max_fanout(spark: SparkSession) -> int:
    """Return the maximum rows per key on the smaller join side before that key's output needs multiple tasks."""
    return min(_FANOUT_THRESHOLD, math.isqrt(settings.get_rows_per_task(spark)))


def salt_hot_keys(
    large: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the hot keys of ``large`` into task-sized ``_salt`` buckets and replicate ``other`` to each bucket."""
    if large.isStreaming:
        large, other = (
            side.withColumn("_shares", F.lit(_STREAM_SALTS)) for side in (large, other)
        )
    else:
        hot_keys = F.broadcast(_estimate_hot_keys(large, keys))
        large, other = (
            side.join(hot_keys, list(keys), "left") for side in (large, other)
        )
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    hash_sql = _row_hash(large)
    salt_sql = f"CASE WHEN {has_null_key} THEN {hash_sql} WHEN _shares > 1 THEN pmod({hash_sql}, _shares) ELSE 0 END"
    return (
        large.withColumn("_salt", F.expr(salt_sql)).drop("_shares"),
        other.withColumn(
            "_salt", F.expr("explode(sequence(0L, coalesce(_shares, 1) - 1))")
        ).drop("_shares"),
    )


def _row_hash(df: DataFrame) -> str:
    """Return SQL that hashes all columns except those containing maps or variants, which Spark cannot hash."""
    hashable = [
        quote_identifier(name)
        for name, spark_type in df.dtypes
        if not re.search(r"\b(map<|variant)", spark_type)
    ]
    return (
        "xxhash64(*)"
        if len(hashable) == len(df.columns)
        else f"xxhash64({', '.join(hashable)})"
    )


def _estimate_hot_keys(large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate from a sample which keys have too many rows for one task. The estimate only affects salting."""
    rows_per_task = settings.get_rows_per_task(large.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task)
    n_buckets = F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_shares")
    hot_keys = (
        large.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_buckets)
        .filter("_shares > 1")
    )
    return stage(hot_keys.orderBy(F.desc("_shares")).limit(_MAX_HOT_KEYS)).rows
