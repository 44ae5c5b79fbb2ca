"""Streaming sinks that store their output table and streaming checkpoint under one folder.

Restarting with the same folder resumes the stream without data loss or duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from featurequery.plans.columns import last_per_key
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage
from featurequery.sources.keyed_table import KeyedTable

Transform = Callable[[DataFrame], DataFrame]

# Without a watermark, state can outgrow memory, so default to RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingResult:
    """A streaming query that is ready to start, with a ``read`` function that returns its stored output."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Update the result on a processing-time trigger until the returned query is stopped."""
        return self._start(self.writer.trigger(processingTime=every))

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with state store defaults set temporarily, since it copies the session config at startup."""
        unset_keys = [
            key for key in _STATE_DEFAULTS if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def upsert_stream(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    deduplicate: Transform,
    preprocess: Transform = lambda df: df,
) -> StreamingResult:
    """Apply ``preprocess`` to each micro-batch and upsert it into a :class:`KeyedTable`. Replays are idempotent."""
    table = KeyedTable(df.sparkSession, f"{folder}/table", df.schema, keys, deduplicate)
    writer = for_each_batch(
        df, folder, lambda batch_df: table.merge(preprocess(batch_df))
    )
    return StreamingResult(df.sparkSession, writer, table.read)


def count_stream_by_key(
    df: DataFrame, folder: str, find_hits: Transform, key_schema: str
) -> StreamingResult:
    """Maintain ``n_hits``, a running count per key of the rows returned by ``find_hits``. Keys must not be null.

    ``find_hits`` may read its batch multiple times without duplicating streaming state. Each stored count records
    the last batch ID it includes, so a batch replayed after a restart is not double-counted.
    """
    spark = df.sparkSession
    keys = StructType.fromDDL(key_schema).names
    keep_latest = partial(last_per_key, keys=keys, order=["batch"])
    table = KeyedTable(
        spark,
        f"{folder}/table",
        f"{key_schema}, n_hits BIGINT, batch BIGINT",
        keys,
        keep_latest,
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments = stage(
            find_hits(checkpoint(batch_df))
            .groupBy(*keys)
            .agg(F.count("*").alias("gain"))
        )
        existing_df = lookup_join(table.read(), increments, keys, "left_semi")
        pending_df = increments.rows.join(existing_df, keys, "left").filter(
            f"batch IS NULL OR batch < {batch_id:d}"
        )
        table.merge(
            pending_df.selectExpr(
                *keys, "coalesce(n_hits, 0) + gain AS n_hits", f"{batch_id:d}L AS batch"
            )
        )

    return StreamingResult(
        spark,
        _create_update_writer(df, folder).foreachBatch(upsert_counts),
        lambda: table.read().drop("batch"),
    )


def for_each_batch(
    df: DataFrame, folder: str, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that passes new and updated rows to ``write_batch``, which must be idempotent."""
    return _create_update_writer(df, folder).foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )


def _create_update_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
