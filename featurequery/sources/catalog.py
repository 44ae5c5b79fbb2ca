"""Dataset metadata: collections, their schemas and page size limits."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.functions import jsontext
from featurequery.functions.jsontext import (
    is_string,
    members,
    extract_fields,
    string_value,
)
from featurequery.functions.sqltext import all_of, lookup
from featurequery.plans.columns import with_columns_once
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage

# Service defaults for scans without a project and datasets without a maximum page size.
DEFAULT_PROJECT = "global"
DEFAULT_PAGE_SIZE = 2000

DATASET_KEY = ("project_id", "dataset_id")

# Maps declared field types to Spark types. Fields of any other type are dropped.
_SPARK_TYPES = {
    "string": "string",
    "integer": "int",
    "number": "double",
    "boolean": "boolean",
}
COLUMN_TYPES = (*_SPARK_TYPES.values(), "timestamp")


class DatasetError(LookupError):
    """Raised when a dataset is unknown or its metadata document is unreadable."""


@dataclass(frozen=True)
class CollectionSchema:
    """The Spark type of each property in column order, and whether there is a trailing geometry column."""

    fields: Mapping[str, str]
    has_geometry: bool = True


def read_catalog(documents: DataFrame) -> DataFrame:
    """Parse ``(project_id, dataset_id, body)`` documents into catalog rows with a ``readable`` flag.

    Readable documents also have ``alias``, ``provider_name``, ``max_page_size`` and ``collections``. Each
    collection has a ``name``, ``has_geometry`` and ``fields`` as ``(name, spark_type)`` sorted by name.
    """
    metadata_columns = {
        "alias": string_value("doc.alias"),
        "provider_name": string_value("config.provider_name"),
        "max_page_size": _max_page_size_sql(),
        "collections": _collections_sql(),
    }
    return with_columns_once(
        _parse_documents(documents), readable=f"({_is_readable()}) IS TRUE"
    ).selectExpr(
        *DATASET_KEY,
        "readable",
        *(
            f"IF(readable, {sql}, NULL) AS {name}"
            for name, sql in metadata_columns.items()
        ),
    )


def list_collection_columns(catalog: DataFrame) -> DataFrame:
    """Return ``(project_id, dataset_id, collection, name, spark_type, position)`` per declared field and geometry.

    Supported fields are positioned by name, with the geometry last. Dropped fields have a null position.
    """
    columns_sql = """concat(
        transform(concat(filter(listed.fields, field -> field.spark_type != 'dropped'),
                         IF(listed.has_geometry, array(struct('geometry' AS name, 'geometry' AS spark_type)), array())),
                  (field, n) -> struct(field.name, field.spark_type, n AS position)),
        transform(filter(listed.fields, field -> field.spark_type = 'dropped'),
                  field -> struct(field.name, field.spark_type, int(NULL) AS position)))"""
    collections = catalog.selectExpr(*DATASET_KEY, "explode(collections) AS listed")
    return collections.selectExpr(
        *DATASET_KEY, "listed.name AS collection", f"inline({columns_sql})"
    )


def get_collection_schema(
    documents: DataFrame, project: str, dataset: str, collection: str
) -> CollectionSchema:
    """Return a collection's schema, parsing only its dataset's document. An undeclared collection has no columns."""
    document = documents.filter(
        (F.col("project_id") == project) & (F.col("dataset_id") == dataset)
    )
    metadata = read_catalog(document).first()
    if metadata is None:
        raise DatasetError(f"Project {project!r} has no dataset {dataset!r}.")
    if not metadata.readable:
        raise DatasetError(
            f"The metadata document of dataset {dataset!r} in project {project!r} is unreadable."
        )
    for entry in metadata.collections:
        if entry.name == collection:
            supported_fields = {
                name: spark_type
                for name, spark_type in entry.fields
                if spark_type != "dropped"
            }
            return CollectionSchema(supported_fields, entry.has_geometry)
    return CollectionSchema({}, has_geometry=False)


def with_defaults(scans: DataFrame) -> DataFrame:
    """Fill a null ``project_id`` with the default project and a null ``collection_id`` with the ``dataset_id``."""
    return scans.withColumns(
        {
            "project_id": F.coalesce("project_id", F.lit(DEFAULT_PROJECT)),
            "collection_id": F.coalesce("collection_id", "dataset_id"),
        }
    )


def resolve_scans(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate scans against the catalog and add a ``status``: ok, unknown_dataset, bad_document or bad_page_size.

    Valid scans also get a ``page_limit``, a ``clamped`` flag for limits capped at the dataset's maximum, and
    the initial ``request``.
    """
    limits = catalog.selectExpr(
        *DATASET_KEY,
        "readable",
        f"coalesce(max_page_size, {DEFAULT_PAGE_SIZE}) AS most",
    )
    requested_size = (
        r"IF(page_size RLIKE r'\A[-+]?[0-9]+\z', try_cast(page_size AS INT), NULL)"
    )
    status = f"""CASE WHEN readable IS NULL THEN 'unknown_dataset' WHEN NOT readable THEN 'bad_document'
                      WHEN page_size IS NOT NULL AND {requested_size} IS NULL THEN 'bad_page_size' ELSE 'ok' END"""
    resolved_columns = {
        "page_limit": f"least({requested_size}, most)",
        "clamped": f"({requested_size} > most) IS TRUE",
        "request": f"to_json(named_struct('limit', least({requested_size}, most), 'collections', array(collection_id)))",
    }
    validated = lookup_join(
        with_defaults(scans), stage(limits), DATASET_KEY, "left"
    ).withColumn("status", F.expr(status))
    return validated.selectExpr(
        *scans.columns,
        "status",
        *(
            f"IF(status = 'ok', {sql}, NULL) AS {name}"
            for name, sql in resolved_columns.items()
        ),
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` into ``doc`` with tagged scalars, then extract ``declared``, ``geometries`` and ``config``."""
    top_level = extract_fields(
        jsontext.tag_scalars("body"),
        ["name", "alias", "fields", "geometry_types", "config"],
    )
    field = f"named_struct('name', field.key, 'spec', {extract_fields('field.value', ['title', 'type', 'format'])})"
    return with_columns_once(
        with_columns_once(documents, doc=top_level),
        declared=f"""transform({members("doc.fields")}, listed ->
            named_struct('name', listed.key, 'fields', transform({members("listed.value")}, field -> {field})))""",
        geometries=members("doc.geometry_types"),
        config=extract_fields("doc.config", ["provider_name", "url", "max_page_size"]),
    )


def _is_readable() -> str:
    is_valid_field = all_of(
        is_string("field.spec.title"),
        is_string("field.spec.type"),
        f"field.spec.format IS NULL OR {is_string('field.spec.format')}",
    )
    is_valid_config = all_of(
        is_string("config.provider_name"),
        is_string("config.url"),
        f"{_max_page_size_sql()} IS NOT NULL",
    )
    return all_of(
        is_string("doc.name"),
        is_string("doc.alias"),
        f"forall(declared, listed -> forall(listed.fields, field -> {is_valid_field}))",
        f"forall(geometries, listed -> {is_string('listed.value')})",
        f"doc.config IS NULL OR {is_valid_config}",
    )


def _max_page_size_sql() -> str:
    number = f"double({jsontext.number_text('config.max_page_size')})"
    return f"IF({number} = rint({number}), try_cast({number} AS INT), NULL)"


def _collections_sql() -> str:
    """Return SQL for an array of all collections that declare fields or a geometry type."""
    declared_type = string_value("field.spec.type")
    spark_type = f"""IF({declared_type} = 'string' AND {string_value("field.spec.format")} = 'date-time',
                        'timestamp', coalesce({lookup(declared_type, _SPARK_TYPES)}, 'dropped'))"""
    return f"""transform(array_union(declared.name, geometries.key), collection -> named_struct(
        'name', collection,
        'has_geometry', exists(geometries, listed ->
            listed.key = collection AND {string_value("listed.value")} != 'none'),
        'fields', sort_array(transform(flatten(filter(declared, listed -> listed.name = collection).fields),
                                       field -> named_struct('name', field.name, 'spark_type', {spark_type})))))"""
