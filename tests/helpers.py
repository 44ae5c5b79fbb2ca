import math
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from featurequery import kernels, settings
from featurequery.functions import wkt
from featurequery.plans.columns import with_columns_once
from tests.brute.formats import write_wkt

# The default tables produce rows for every job. Other tables may not, so selecting them disables this check.
ROWS_REQUIRED = True


def assert_same_rows(actual, expected, absolute=1e-13, may_be_empty=False):
    """Assert that rows match in any order, comparing doubles to nine significant digits.

    An empty comparison verifies nothing, so it fails unless ``may_be_empty`` is set or ``ROWS_REQUIRED`` is off.
    """
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _same(a, b, absolute) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)
    assert (
        expected or may_be_empty or not ROWS_REQUIRED
    ), "no rows were expected, so nothing was compared"


def create_shapes_df(spark, geometries, id_column="id"):
    """Create a DataFrame from WKT strings or ``(type, content)`` tuples, with ids starting at 0."""
    wkt_strings = [
        write_wkt(shape) if isinstance(shape, tuple) else shape for shape in geometries
    ]
    df = spark.createDataFrame(
        list(enumerate(wkt_strings)), f"{id_column} BIGINT, geometry STRING"
    )
    return with_columns_once(df, geometry=wkt.read("geometry"))


def create_points_df(spark, positions, id_column="id"):
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    return spark.createDataFrame(rows, f"{id_column} BIGINT, x DOUBLE, y DOUBLE")


def physical_plan(df):
    with settings.configured(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 100_000}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def forbidden_kernels(spark):
    """Fail any query that passes non-null geometries to the exact spatial predicate UDFs."""

    def assert_all_null(a: pa.Array, b: pa.Array) -> pa.Array:
        assert a.null_count == b.null_count == len(a)
        return pa.nulls(len(a))

    kernels.register(spark)
    udf_names = ("fq_intersects", "fq_relate")
    try:
        for name in udf_names:
            spark.udf.register(
                name, F.arrow_udf(assert_all_null, kernels._KERNELS[name][1])
            )
        yield
    finally:
        for name in udf_names:
            spark.udf.register(name, F.arrow_udf(*kernels._KERNELS[name]))


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _order(row):
    numbers = [
        -math.inf if value is None else value
        for value in row
        if value is None or isinstance(value, float)
    ]
    return [
        repr(value) for value in row if not isinstance(value, float | dict)
    ], numbers


def _same(a, b, absolute):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=absolute)
    return a == b
