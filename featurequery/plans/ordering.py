"""Range partitioning and global row numbering without moving all rows to a single partition."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged, stage

# More partitions mean more boundaries to reconcile, so until tasks reach their row limit,
# the partition count grows with the square root of the row count.
_MAX_SINGLE_BLOCK_ROWS = 1_000
# Per the Spark docs, monotonically_increasing_id stores the partition ID in the upper 31 bits
# and the row number within the partition in the lower 33.
_MOST_BLOCKS, _IDS_PER_BLOCK = 2**31 - 1, 2**33
_OFFSETS_SCHEMA = pa.schema({"_partition": pa.int32(), "_shift": pa.int64()})
_BYTES_PER_OFFSET = 24


def range_partition(df: DataFrame, n_rows: int, order: Sequence[str]) -> DataFrame:
    """Range-partition ``n_rows`` rows so that each partition fits in a task's memory.

    ``order`` should end with tie-breaker columns so that runs of equal values can also be split.
    """
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(math.sqrt(n_rows / _MAX_SINGLE_BLOCK_ROWS)),
    )
    return df.repartitionByRange(
        max(math.ceil(n_rows / settings.get_rows_per_task(spark)), parallelism, 1),
        *order,
    )


def number_rows(staged: Staged, order: Sequence[str], name: str) -> DataFrame:
    """Assign zero-based global row numbers in the given order.

    Rows are numbered within each partition, then offset by the cumulative size of the preceding partitions. Sizes
    are collected during staging with a histogram, which is exact because it has one bin per partition.
    """
    ordered = range_partition(staged.rows, staged.count, order).sortWithinPartitions(
        *order
    )
    numbered = stage(
        ordered.withColumns(
            {
                "_partition": F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        ),
        sizes=f"histogram_numeric(_partition, {_MOST_BLOCKS})",
    )
    shifted = lookup_join(
        numbered.rows, _compute_partition_offsets(numbered), ["_partition"]
    ).withColumn(name, F.col(name) + F.col("_shift"))
    return shifted.drop("_partition", "_shift")


def _compute_partition_offsets(staged: Staged) -> Staged:
    """Compute the ``_shift`` per ``_partition`` that converts its IDs to consecutive global row numbers."""
    offsets, preceding_rows = [], 0
    for partition, size in sorted(staged.metrics["sizes"] or []):
        offsets.append(
            {
                "_partition": int(partition),
                "_shift": preceding_rows - int(partition) * _IDS_PER_BLOCK,
            }
        )
        preceding_rows += int(size)
    offsets_df = staged.rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, _OFFSETS_SCHEMA)
    )
    return Staged(offsets_df, len(offsets), _BYTES_PER_OFFSET * len(offsets))
