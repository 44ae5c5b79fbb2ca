"""Helpers for running numpy text kernels on size-bounded Arrow batches, with models deserialized once per worker."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import settings
from featurequery.kernels.arrays import slice_by_weight
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import Staged

# Kernels use on the order of a dozen bytes of memory per byte of text, so limit each call to about this much text.
_MAX_BATCH_BYTES = 2 << 20


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup_column(
    df: DataFrame, lookup: DataFrame | Staged, keys: dict[str, Column], column: str
) -> tuple[DataFrame, str]:
    """Left join ``column`` from ``lookup`` under a temporary name, and return the result and that name.

    ``keys`` maps the other columns of ``lookup`` to join key expressions on ``df``. Stage ``lookup`` if it may be
    small enough to broadcast, which avoids shuffling ``df``, or if the join keys may be skewed.
    """
    temp_names = {name: temp_column_name() for name in [*keys, column]}
    join_keys = {temp_names[name]: value for name, value in keys.items()}
    if isinstance(lookup, Staged):
        renamed = replace(lookup, rows=lookup.rows.withColumnsRenamed(temp_names))
        joined = lookup_join(
            df.withColumns(join_keys), renamed, list(join_keys), "left"
        )
    else:
        joined = df.withColumns(join_keys).join(
            lookup.withColumnsRenamed(temp_names), list(join_keys), "left"
        )
    return joined.drop(*join_keys), temp_names[column]


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate an expensive ``value`` once per row, and add or replace the columns derived from it.

    Wrapping the value in a generator prevents Spark from inlining it into every projection and filter.
    """
    name = temp_column_name()
    return (
        df.withColumn(name, F.explode(F.array(value)))
        .withColumns(derive_columns(F.col(name)))
        .drop(name)
    )


def with_kernel_columns(
    df: DataFrame, kernel: Callable[..., dict], fields: dict[str, str], *input_cols: str
) -> DataFrame:
    """Apply a row-wise kernel to ``input_cols``, adding or replacing the columns in ``fields`` (name to type).

    The first input must be the text column. Only the input columns are transferred out of the JVM.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[batch_slice] for column in columns))
            for batch_slice in _iter_batch_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    settings.limit_arrow_batch_size(df.sparkSession)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    value = F.arrow_udf(apply_kernel, schema)(*input_cols)
    return with_derived_columns(
        df, value, lambda result: {name: result[name] for name in fields}
    )


def map_text_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map a kernel over size-bounded Arrow batches of ``df``, which must have a ``text`` column."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_batch_slices(batch["text"]):
                yield pa.record_batch(kernel(batch[batch_slice]))
        # This worker may now sit idle while others are busy, so also return memory freed by numpy to the OS.
        pa.system_memory_pool().release_unused()

    settings.limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a size-bounded model. Each Python worker loads it once and reuses it and its caches across tasks."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> T:
        payload = broadcast.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload.pop("packed"))
        return payload["model"]

    return get_model


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    yield from slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), _MAX_BATCH_BYTES
    )
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
