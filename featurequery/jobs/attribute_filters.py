"""Filter features by attribute. Filters use three-valued logic, and strings are compared by code point."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import cql2, datetimes
from featurequery.jobs import tables
from featurequery.plans.columns import explode_by_conditions


def attribute_filter_report(
    spark: SparkSession, data_dir: str, name: str = "Oskaven", east_of: float = 30.0
) -> DataFrame:
    """Count boundaries in one pass: all rows, exact name matches, and rows whose published xmax exceeds ``east_of``.

    Intended as a quick sanity check on a newly loaded layer. Does not read the geometry column.
    """
    counts = tables.read(spark, data_dir, "boundaries").agg(
        F.count("*").alias("all"),
        F.count_if(F.col("name") == name).alias("name"),
        F.count_if(F.col("geometry_bbox_xmax") > east_of).alias("xmax"),
    )
    return counts.unpivot([], counts.columns, "test", "n_rows")


def filter_by_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five equality filters, returning one row per filter and matching place.

    Standard comparisons drop rows with nulls, while null-safe comparisons evaluate to true or false for them.
    """
    category = F.col("category")
    return _apply_named_filters(
        tables.read(spark, data_dir, "places"),
        ["place_id", "category"],
        equal=category == "cafe",
        not_equal=category != "shop",
        null_safe_null=category.eqNullSafe(None),
        null_safe_not=~category.eqNullSafe("shop"),
        flag=~F.col("is_open"),
    )


def filter_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places with ``10 < capacity <= 200`` and ``3 <= rating < 4.5``."""
    places = tables.read(spark, data_dir, "places")
    return places.filter(
        "capacity > 10 AND capacity <= 200 AND rating >= 3 AND rating < 4.5"
    ).select("place_id", "capacity", "rating")


def filter_by_value_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four IN and NOT IN filters, returning one row per filter and matching place.

    NOT IN is never true for a list that contains null, so the last filter matches no rows.
    """
    capacity_in_list = F.col("capacity").isin(0, 50, None)
    filters = {
        "in": F.col("category").isin("clinic", "hospital", "school"),
        "not_in": ~F.col("category").isin("shop", "cafe"),
        "in_with_null": capacity_in_list,
        "not_in_with_null": ~capacity_in_list,
    }
    return _apply_named_filters(
        tables.read(spark, data_dir, "places"),
        ["place_id", "category", "capacity"],
        **filters,
    )


def filter_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct observations that have a sensor ID and timestamp but a null reading."""
    missing_readings = (
        tables.read(spark, data_dir, "observations")
        .filter("reading IS NULL")
        .dropna(subset=["sensor_id", "observed_at"])
    )
    return missing_readings.selectExpr(
        "obs_id", "sensor_id", "kind", "observed_at", "note IS NOT NULL AS has_note"
    ).distinct()


def filter_text_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match place names against literal substrings, returning one row per filter and matching place.

    No character is treated as a wildcard, and accents are not normalized.
    """
    name = F.col("name")
    return _apply_named_filters(
        tables.read(spark, data_dir, "places"),
        ["place_id", "name"],
        starts=name.startswith("100%"),
        ends=name.endswith("_1"),
        contains=name.contains("a.k.a."),
        accent=name.contains("Café"),
    )


def filter_like_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match full place names against four LIKE patterns, returning one row per filter and matching place."""
    patterns = {
        "suffix": "%Mill",
        "one_char": "Caf_ %",
        "escaped": r"100\%%",
        "inner": "%or%th%",
    }
    filters = {
        filter_name: F.expr(cql2.like("name", pattern))
        for filter_name, pattern in patterns.items()
    }
    return _apply_named_filters(
        tables.read(spark, data_dir, "places"), ["place_id", "name"], **filters
    )


def filter_boolean_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly rated cafes and high-capacity places that are known to be open with a capacity of at least 10."""
    places = tables.read(spark, data_dir, "places").select(
        "place_id", "category", "rating", "capacity", "is_open"
    )
    return places.filter(
        "(category = 'cafe' AND rating >= 4) OR capacity > 100"
    ).filter("NOT (is_open = false OR capacity < 10)")


def filter_time_window(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-05T02:00:00+02:00",
    end: str = "2025-03-06T19:00:00-05:00",
) -> DataFrame:
    """Return distinct observations from ``start`` (inclusive) to ``end`` (exclusive).

    The bounds may have any UTC offset. They are converted to timestamp literals to enable Parquet predicate pushdown.
    """
    time_filter = f"observed_at >= {datetimes.timestamp_literal(start)} AND observed_at < {datetimes.timestamp_literal(end)}"
    return (
        tables.read(spark, data_dir, "observations")
        .filter(time_filter)
        .select("obs_id", "sensor_id", "observed_at", "reading")
        .distinct()
    )


def _apply_named_filters(
    rows: DataFrame, columns: list[str], **filters: Column
) -> DataFrame:
    """Return each row once per matching filter, named in ``test``. The filters are pushed down as one OR predicate."""
    return explode_by_conditions(
        rows.filter(reduce(operator.or_, filters.values())), "test", filters, columns
    )


ATTRIBUTE_FILTER_REPORT_SQL = """
    SELECT 'all' AS test, count(*) AS n_rows FROM boundaries
    UNION ALL SELECT 'name', count(*) FROM boundaries WHERE name = 'Oskaven'
    UNION ALL SELECT 'xmax', count(*) FROM boundaries WHERE geometry_bbox_xmax > 30"""

FILTER_BY_EQUALITY_SQL = """
    SELECT 'equal' AS test, place_id, category FROM places WHERE category = 'cafe'
    UNION ALL SELECT 'not_equal', place_id, category FROM places WHERE category <> 'shop'
    UNION ALL SELECT 'null_safe_null', place_id, category FROM places WHERE category IS NULL
    UNION ALL SELECT 'null_safe_not', place_id, category FROM places WHERE category IS DISTINCT FROM 'shop'
    UNION ALL SELECT 'flag', place_id, category FROM places WHERE is_open = false"""

FILTER_BY_RANGE_SQL = """
    SELECT place_id, capacity, rating FROM places WHERE capacity BETWEEN 11 AND 200 AND rating >= 3 AND rating < 4.5"""

FILTER_BY_VALUE_LIST_SQL = """
    SELECT 'in' AS test, place_id, category, capacity FROM places WHERE category IN ('clinic', 'hospital', 'school')
    UNION ALL SELECT 'not_in', place_id, category, capacity FROM places WHERE category NOT IN ('shop', 'cafe')
    UNION ALL SELECT 'in_with_null', place_id, category, capacity FROM places WHERE capacity IN (0, 50, NULL)
    UNION ALL SELECT 'not_in_with_null', place_id, category, capacity FROM places WHERE capacity NOT IN (0, 50, NULL)"""

FILTER_MISSING_VALUES_SQL = """
    SELECT DISTINCT obs_id, sensor_id, kind, observed_at, note IS NOT NULL AS has_note
    FROM observations WHERE reading IS NULL AND sensor_id IS NOT NULL AND observed_at IS NOT NULL"""

FILTER_TEXT_LITERAL_SQL = """
    SELECT 'starts' AS test, place_id, name FROM places WHERE starts_with(name, '100%')
    UNION ALL SELECT 'ends', place_id, name FROM places WHERE ends_with(name, '_1')
    UNION ALL SELECT 'contains', place_id, name FROM places WHERE contains(name, 'a.k.a.')
    UNION ALL SELECT 'accent', place_id, name FROM places WHERE contains(name, 'Caf' || chr(233))"""

FILTER_LIKE_PATTERNS_SQL = r"""
    SELECT 'suffix' AS test, place_id, name FROM places WHERE name LIKE '%Mill'
    UNION ALL SELECT 'one_char', place_id, name FROM places WHERE name LIKE 'Caf_ %'
    UNION ALL SELECT 'escaped', place_id, name FROM places WHERE name LIKE '100\%%' ESCAPE '\'
    UNION ALL SELECT 'inner', place_id, name FROM places WHERE name LIKE '%or%th%'"""

FILTER_BOOLEAN_LOGIC_SQL = """
    SELECT place_id, category, rating, capacity, is_open FROM places
    WHERE is_open AND capacity >= 10 AND (capacity > 100 OR (category = 'cafe' AND rating >= 4))"""

FILTER_TIME_WINDOW_SQL = """
    SELECT DISTINCT obs_id, sensor_id, observed_at, reading FROM observations
    WHERE observed_at >= TIMESTAMPTZ '2025-03-05 00:00:00Z' AND observed_at < TIMESTAMPTZ '2025-03-07 00:00:00Z'"""
