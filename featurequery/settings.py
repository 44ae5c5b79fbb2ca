"""Configuration options used by this library. Set them on the session like any other Spark config."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.featurequery.broadcastBytes"
ROWS_PER_TASK = "spark.featurequery.rowsPerTask"
EXTENT_PREFILTER = "spark.featurequery.extentPrefilter"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Join inputs with a larger measured size are shuffled.

    Building a broadcast takes several times its size in memory, so the default is lower for heaps under 3 GB.
    """
    if threshold := spark.conf.get(BROADCAST_BYTES, None):
        return int(threshold)
    roles = (
        ["driver"]
        if re.fullmatch(r"local(\[.*)?", spark.sparkContext.master)
        else ["driver", "executor"]
    )
    return min(
        128 << 20,
        *(
            _parse_heap_bytes(spark.conf.get(f"spark.{role}.memory", "1g")) // 24
            for role in roles
        ),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate per-task row limit for a single join key or graph block."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def is_extent_prefilter_enabled(spark: SparkSession) -> bool:
    """Return whether spatial filters compare extents first. This does not affect results."""
    return spark.conf.get(EXTENT_PREFILTER, "true").lower() == "true"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB. The default is 64 MB, and Spark and Python hold several copies of each batch.

    The limit is only read at execution time, so it remains set on the session. A user-configured limit is preserved.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 2 << 20)


@contextmanager
def configured(
    spark: SparkSession, options: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_heap_bytes(size: str) -> int:
    """Parse a heap size such as ``4g`` into bytes. As in Spark, the default unit is megabytes."""
    number, unit = re.match(r"\s*(\d+)([a-z]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "m")
