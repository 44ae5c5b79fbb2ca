"""Coerce the loosely typed properties of raw features to their declared types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import datetimes, jsontext
from featurequery.jobs import tables
from featurequery.jobs.datasets import as_geojson_rows
from featurequery.plans.columns import with_columns_once
from featurequery.plans.staging import new_staging_path
from featurequery.sources import features
from featurequery.sources.catalog import CollectionSchema
from featurequery.sources.quarantine import write_quarantine

# Declared properties of raw features, mapped to their Spark types.
PROPERTY_TYPES = {
    "active": "boolean",
    "code": "string",
    "height": "double",
    "label": "string",
    "seen_at": "timestamp",
    "visits": "int",
}


def load_feature_lines(
    spark: SparkSession,
    data_dir: str,
    collection: str = "sites",
    out_dir: str | None = None,
) -> DataFrame:
    """Load a collection's raw features into typed columns, without deduplicating redeliveries.

    Lines whose properties are not a JSON object or whose geometry cannot be parsed are quarantined with the reason.
    """
    lines = _read_raw_features(spark, data_dir).filter(
        F.col("collection") == collection
    )
    result = features.load_lines(
        lines, CollectionSchema(PROPERTY_TYPES), keep=["line_id", "feature_id"]
    )
    write_quarantine(
        result.rejected,
        out_dir or new_staging_path(spark, "lines"),
        "lines are unreadable",
    )
    return as_geojson_rows(result.rows, after="feature_id")


def coerce_number_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the JSON numbers in each raw feature to integer, double and string fields.

    Integers are rounded half up and are null on 32-bit overflow. String fields preserve the original literal, such as
    2.50.
    """
    return _read_typed_properties(spark, data_dir, "visits", "height", "code")


def coerce_text_and_flag_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each raw feature's ``label`` property to a string and ``active`` to a boolean.

    Boolean coercion is strict: the string "true" and the number 1 both become null.
    """
    return _read_typed_properties(spark, data_dir, "label", "active")


def parse_datetime_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw datetime string with its parsed timestamp, or null if it cannot be parsed.

    Strings without a time zone are interpreted as UTC, regardless of the session time zone.
    """
    seen_at_expr = f"{jsontext.extract_fields(jsontext.tag_scalars('properties'), ['seen_at'])}.seen_at"
    datetime_strings = with_columns_once(
        _read_raw_features(spark, data_dir), value=seen_at_expr
    ).selectExpr("line_id", f"{jsontext.string_value('value')} AS seen_text")
    return datetime_strings.filter("seen_text IS NOT NULL").withColumn(
        "seen_at", F.expr(datetimes.parse_timestamp("seen_text"))
    )


def property_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values lost to type coercion so that data providers know what to fix.

    Returns one row per collection and declared field, counting the lines whose value is ok, missing, null, of the
    wrong type or invalid.
    """
    return features.profile_property_quality(
        _read_raw_features(spark, data_dir), PROPERTY_TYPES, by="collection"
    )


def _read_typed_properties(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return features.parse_properties(
        _read_raw_features(spark, data_dir),
        {name: PROPERTY_TYPES[name] for name in names},
        keep=["line_id"],
    )


def _read_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_repartitioned(spark, data_dir, "raw_features")
