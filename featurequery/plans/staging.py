"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from featurequery import settings
from featurequery.functions.sqltext import quote_identifier


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count, in-memory size and other metrics.

    ``dealt_by`` names the partitioning column, where each partition fits in a task's memory.
    ``unique_by`` names a column with no duplicate values.
    """

    rows: DataFrame
    count: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)
    dealt_by: str | None = None
    unique_by: str | None = None

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= settings.get_broadcast_bytes(self.rows.sparkSession)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="featurequery-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, **metrics: str) -> Staged:
    """Checkpoint the DataFrame and collect its statistics in the same job. ``metrics`` are extra SQL aggregates."""
    return _stage_with_metrics(df, checkpoint, metrics)


def stage_table(df: DataFrame, **metrics: str) -> Staged:
    """Like :func:`stage`, but uses :func:`stage_columns`. Intended for wide rows or the output of a large shuffle."""
    return _stage_with_metrics(df, stage_columns, metrics)


def stage_columns(df: DataFrame) -> DataFrame:
    """Stage a wide DataFrame as Parquet so that downstream reads benefit from column pruning.

    Upstream shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    path = new_staging_path(df.sparkSession, "staged")
    with settings.configured(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stage_with_metrics(
    df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: dict[str, str],
) -> Staged:
    aggregates = {
        "count": "count(*)",
        "n_bytes": f"coalesce(sum({row_bytes(df)}), 0)",
        **metrics,
    }
    observation = Observation()
    staged_df = materialize(
        df.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        )
    )
    observed_metrics = observation.get
    return Staged(
        staged_df,
        observed_metrics.pop("count"),
        observed_metrics.pop("n_bytes"),
        observed_metrics,
    )


def row_bytes(df: DataFrame) -> str:
    """Return SQL for a row's in-memory size. Unlike Spark's estimate, it includes array and string contents."""
    return " + ".join(
        [
            "8L",
            *(
                _value_bytes_sql(quote_identifier(column.name), column.dataType)
                for column in df.schema
            ),
        ]
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Return SQL for an upper bound on a value's size within a row, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return f"16 + coalesce(octet_length({value}), 0)"
        case StructType():
            return " + ".join(
                [
                    "16",
                    *(
                        _value_bytes_sql(
                            f"{value}.{quote_identifier(f.name)}", f.dataType
                        )
                        for f in data_type
                    ),
                ]
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_bytes_sql(f"map_entries({value})", ArrayType(entry_type))
        case ArrayType():
            item_size_sql = _value_bytes_sql("item", data_type.elementType)
            if "item" not in item_size_sql:
                return f"24 + coalesce((1L + {item_size_sql}) * array_size({value}), 0)"
            return f"24 + coalesce(aggregate({value}, 0L, (total, item) -> total + 1 + {item_size_sql}), 0)"
        case _:
            return "8"
