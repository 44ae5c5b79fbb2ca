"""Convert features to typed rows, with properties cast to their declared types and geometry as the last column."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import coercion, cql2, geojson, jsontext
from featurequery.functions.sqltext import string
from featurequery.plans.columns import with_columns_once
from featurequery.plans.staging import checkpoint
from featurequery.sources.catalog import COLUMN_TYPES, CollectionSchema

_OUTCOMES = ("ok", "missing", "null", "wrong_kind", "bad_value")


class LoadResult(NamedTuple):
    """The successfully loaded rows, and the rejected records with the reason for each."""

    rows: DataFrame
    rejected: DataFrame


def to_typed_rows(
    features: DataFrame,
    schema: CollectionSchema,
    keep: Sequence[str],
    cql2_filter: Mapping | None = None,
) -> DataFrame:
    """Select the ``keep`` columns, the schema's fields from the tagged ``properties``, and ``geometry`` if declared.

    A field whose name collides with one of the other columns gets an underscore suffix. The optional CQL2 filter
    is applied to the typed values and refers to fields by their declared names.
    """
    geometry_cols = ["geometry"] if schema.has_geometry else []
    # Alias fields by index, because two field names may differ only in case.
    field_aliases = {name: f"_field_{i}" for i, name in enumerate(schema.fields)}
    condition = (
        "true"
        if cql2_filter is None
        else cql2.to_sql(cql2_filter, schema.fields, field_aliases)
    )
    if not schema.fields:
        return features.select(*keep, *geometry_cols)
    cast_exprs = (
        f"{coercion.coerce(f'_values.field_{i}', spark_type)} AS _field_{i}"
        for i, spark_type in enumerate(schema.fields.values())
    )
    field_names = (
        _resolve_name_collision(name, [*keep, *geometry_cols], schema.fields)
        for name in schema.fields
    )
    df = with_columns_once(features, _values=_values("properties", schema.fields))
    return (
        df.selectExpr(*keep, *cast_exprs, *geometry_cols)
        .filter(condition)
        .toDF(*keep, *field_names, *geometry_cols)
    )


def parse_properties(
    df: DataFrame, fields: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and typed fields from the ``properties`` JSON. Non-objects yield all-null fields."""
    tagged_df = df.withColumn("properties", F.expr(jsontext.tag_scalars("properties")))
    return to_typed_rows(tagged_df, CollectionSchema(fields, has_geometry=False), keep)


def load_lines(
    df: DataFrame, schema: CollectionSchema, keep: Sequence[str]
) -> LoadResult:
    """Parse features with JSON ``properties`` and ``geometry`` strings into typed rows, rejecting malformed ones."""
    tag_expr = f"{jsontext.tag_scalars('properties')} AS properties"
    validated_df = _validate_features(
        df.selectExpr("struct(*) AS _line", *keep, tag_expr, "geometry AS _text"),
        geojson.read("_text"),
    )
    validated_df = checkpoint(
        validated_df.drop("_text").withColumn(
            "_line", F.expr("IF(reason IS NULL, NULL, _line)")
        )
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select("_line.*", "reason")
    return LoadResult(
        to_typed_rows(validated_df.filter("reason IS NULL"), schema, keep), rejected_df
    )


def read_feature_files(
    spark: SparkSession, path: str, schema: CollectionSchema
) -> DataFrame:
    """Read newline-delimited GeoJSON Features using a declared schema. A malformed line fails the job."""
    lines_df = spark.read.text(path).filter("trim(value) != ''")
    parsed_df = with_columns_once(
        lines_df,
        feature=jsontext.extract_fields(
            jsontext.tag_scalars("value"), ["properties", "geometry"]
        ),
    )
    parsed_df = parsed_df.selectExpr(
        "value", "feature.properties", "feature.geometry AS _text"
    )
    validated_df = _validate_features(parsed_df, geojson.read("_text", marked=True))
    return to_typed_rows(
        validated_df.filter(
            "assert_true(reason IS NULL, concat(reason, ': ', value)) IS NULL"
        ),
        schema,
        keep=[],
    )


def with_position(rows: DataFrame) -> DataFrame:
    """Replace the GeoJSON string in ``geometry`` with ``x`` and ``y``, which are null unless it is a valid Point."""
    # A separate projection lets Spark use codegen to parse the common Point formats.
    parsed_df = rows.withColumn("geometry", F.expr(geojson.parse_point("geometry")))
    return with_columns_once(parsed_df, x="geometry[0]", y="geometry[1]").drop(
        "geometry"
    )


def profile_property_quality(
    df: DataFrame, fields: Mapping[str, str], by: str
) -> DataFrame:
    """Count successful type coercions (``n_ok``) and each kind of failure per ``by`` and ``field``.

    Rows whose ``properties`` is not a JSON object are excluded.
    """
    tagged_df = with_columns_once(
        df.select(by, "properties"), properties=jsontext.tag_scalars("properties")
    )
    parsed_df = with_columns_once(
        tagged_df,
        _values=_values("properties", fields),
        _names=f"{jsontext.members('properties')}.key",
    )
    stack_args = ", ".join(
        f"""{string(name)},
            IF(array_contains(_names, {string(name)}), {coercion.outcome(f"_values.field_{i}", spark_type)}, 'missing')"""
        for i, (name, spark_type) in enumerate(fields.items())
    )
    outcomes_df = parsed_df.filter("_values IS NOT NULL").selectExpr(
        by, f"stack({len(fields)}, {stack_args}) AS (field, outcome)"
    )
    return outcomes_df.groupBy(by, "field").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in _OUTCOMES
        )
    )


def count_castable_values(features: DataFrame, by: str) -> DataFrame:
    """Count the values castable to each Spark type per ``by`` and property ``name``, as the map ``n_fitting``.

    Counting all types at once allows features with different schemas to be aggregated before joining to the schemas.
    """
    values_df = features.selectExpr(
        by, f"inline({jsontext.members('properties')}) AS (name, value)"
    )
    map_args = ", ".join(
        f"'{dtype}', count({coercion.coerce('value', dtype)})" for dtype in COLUMN_TYPES
    )
    return values_df.groupBy(by, "name").agg(F.expr(f"map({map_args}) AS n_fitting"))


def _validate_features(df: DataFrame, geometry_expr: str) -> DataFrame:
    """Add the ``geometry`` parsed from ``_text``, and a rejection ``reason`` if the feature is malformed."""
    object_expr = jsontext.parse("properties", "STRUCT<>")
    return with_columns_once(
        with_columns_once(df, geometry=geometry_expr),
        reason=f"""CASE WHEN {object_expr} IS NULL THEN 'properties is no JSON object'
                        WHEN _text IS NOT NULL AND geometry IS NULL THEN 'geometry is unreadable' END""",
    )


def _values(properties: str, field_names: Iterable[str]) -> str:
    """Build SQL for a struct of tagged values, named by index because Spark field names are case-insensitive."""
    fields_ddl = ", ".join(f"field_{i}: STRING" for i, _ in enumerate(field_names))
    return f"CAST({jsontext.extract_fields(properties, field_names)} AS STRUCT<{fields_ddl}>)"


def _resolve_name_collision(
    name: str, reserved: Sequence[str], fields: Iterable[str]
) -> str:
    candidate = name
    while candidate.lower() in reserved or (candidate != name and candidate in fields):
        candidate += "_"
    return candidate
