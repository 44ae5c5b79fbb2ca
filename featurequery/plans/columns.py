"""DataFrame helpers shared across the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurequery.functions.sqltext import quote_identifier


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns from expensive SQL expressions, evaluating each only once per row.

    Spark inlines a regular column's expression into every predicate it pushes down. Wrapping the expressions
    in a generator prevents this, while predicates on other columns are still pushed down to the scan.
    """
    passthrough_columns = [
        quote_identifier(name) for name in df.columns if name not in expressions
    ]
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return df.selectExpr(*passthrough_columns, f"inline(array(named_struct({fields})))")


def explode_by_conditions(
    df: DataFrame,
    label_column: str,
    conditions: Mapping[str, Column],
    columns: Sequence[str],
) -> DataFrame:
    """Emit each row once per matching condition, in a single pass, with the condition's name in ``label_column``."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.select(F.explode(labels).alias(label_column), *columns).dropna(
        subset=[label_column]
    )


def extent_of_points() -> list[Column]:
    """Return the ``xmin``, ``ymin``, ``xmax`` and ``ymax`` aggregates over the ``x`` and ``y`` columns."""
    return [
        F.min("x").alias("xmin"),
        F.min("y").alias("ymin"),
        F.max("x").alias("xmax"),
        F.max("y").alias("ymax"),
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order``. ``aggregates`` add or replace columns.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _select_one_per_key(df, keys, order, "min_by", aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key. See :func:`first_per_key`."""
    return _select_one_per_key(df, keys, order, "max_by", aggregates)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_function: str,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        quote_identifier(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    ]
    selected_row = F.call_function(
        agg_function, F.struct(*value_columns), F.struct(*order)
    ).alias("_chosen")
    aggregated = df.groupBy(*keys).agg(
        selected_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return aggregated.select(*keys, "_chosen.*", *aggregates)
