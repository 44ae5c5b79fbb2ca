"""Schemas and readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``.

Tables logged by a client of a feature-search service:

- ``dataset_docs``: the metadata document of each dataset.
- ``scans``: each attempt to read a collection, with its options.
- ``feature_pages``: the responses to those scans' page requests. May contain duplicates.
- ``search_requests``: stored searches as JSON.
- ``raw_features``: individual features as received, before parsing.

Layers loaded by the client, in which any geometry may be null, empty or malformed:

- ``boundaries``: administrative areas, from level 1 (largest) to level 3.
- ``roads``, ``parcels`` and ``places``: lines, land lots and points of interest.
- ``observations``: mobile sensor readings. May contain duplicate or late-arriving rows.
- ``zones``: user-defined areas of interest.
"""

import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from featurequery import sql
from featurequery.functions import geojson, geometry, wkt
from featurequery.plans.columns import union_all, with_columns_once
from featurequery.sources.features import with_position


class TableSpec(NamedTuple):
    """A table's schema and allowed geometry types. The first column is the row ID."""

    schema: str
    geometry_types: Collection[str] = ()


TABLES = {
    "dataset_docs": TableSpec("dataset_id STRING, project_id STRING, body STRING"),
    "scans": TableSpec(
        "scan_id BIGINT, project_id STRING, dataset_id STRING, collection_id STRING, page_size STRING, "
        "started_at TIMESTAMP, start_href STRING"
    ),
    "feature_pages": TableSpec(
        "response_id BIGINT, scan_id BIGINT, href STRING, fetched_at TIMESTAMP, status INT, body STRING"
    ),
    "search_requests": TableSpec("request_id BIGINT, body STRING"),
    "raw_features": TableSpec(
        "line_id BIGINT, feature_id BIGINT, collection STRING, received_at TIMESTAMP, "
        "properties STRING, geometry STRING",
        geometry.ALL_TYPES,
    ),
    "boundaries": TableSpec(
        "boundary_id BIGINT, admin_level INT, geometry_bbox_xmax DOUBLE, geometry_bbox_xmin DOUBLE, "
        "geometry_bbox_ymax DOUBLE, geometry_bbox_ymin DOUBLE, name STRING, population INT, geometry STRING",
        geometry.POLYGONAL_TYPES,
    ),
    "roads": TableSpec(
        "road_id BIGINT, lanes INT, name STRING, road_class STRING, geometry STRING",
        geometry.LINEAR_TYPES,
    ),
    "parcels": TableSpec(
        "parcel_id BIGINT, assessed_value DOUBLE, floors INT, land_use STRING, wkt STRING",
        geometry.POLYGONAL_TYPES,
    ),
    "places": TableSpec(
        "place_id BIGINT, capacity INT, category STRING, is_open BOOLEAN, name STRING, rating DOUBLE, "
        "updated_at TIMESTAMP, geometry STRING",
        geometry.POINT,
    ),
    "observations": TableSpec(
        "obs_id BIGINT, sensor_id BIGINT, kind STRING, note STRING, observed_at TIMESTAMP, reading DOUBLE, "
        "received_at TIMESTAMP, verified BOOLEAN, geometry STRING",
        geometry.POINT,
    ),
    "zones": TableSpec("zone_id BIGINT, name STRING, wkt STRING", geometry.ALL_TYPES),
}

# Below this on-disk size per core, a table has too few row groups to use all cores.
_BYTES_PER_CORE = 8 << 20
_MIN_BYTES_PER_TASK = 64 << 10


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name].schema).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it across cores only if it is small."""
    table = read(spark, data_dir, name)
    return _repartition_if_small(table, like=table)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table as a file stream, with at most ``batch_bytes`` per micro-batch."""
    # The glob pattern lets the source be either a single file or a directory that receives new files.
    reader = (
        spark.readStream.schema(TABLES[name].schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
    )
    return _repartition_if_small(
        reader.parquet(f"{data_dir}/{name}.parque[t]"), like=read(spark, data_dir, name)
    )


def shapes(
    spark: SparkSession, data_dir: str, name: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read the given columns and the parsed ``geometry``, which is null if missing, malformed or of the wrong type."""
    table = read_repartitioned(spark, data_dir, name).filter(where)
    return with_geometry(table, name).selectExpr(*columns, "geometry")


def query_boundaries(
    spark: SparkSession, data_dir: str, statement: str, **params: object
) -> DataFrame:
    """Run SQL with the ``ST_*`` functions over ``boundary_shapes``, a view of the boundaries with parsed geometry."""
    create_view(spark, data_dir, "boundaries", "boundary_shapes")
    return sql.query(spark, statement, params)


def create_view(spark: SparkSession, data_dir: str, name: str, view: str) -> None:
    with_geometry(read_repartitioned(spark, data_dir, name), name).drop(
        "geometry_text"
    ).createOrReplaceTempView(view)


def read_layers(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Union the given tables into ``layer`` (table name), ``feature_id`` (row ID) and ``geometry`` columns."""
    return union_all(
        shapes(
            spark,
            data_dir,
            name,
            f"'{name}' AS layer",
            f"{TABLES[name].schema.split()[0]} AS feature_id",
        )
        for name in names
    )


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``boundary_id`` and ``geometry`` for the level-3 (smallest) boundaries."""
    return shapes(spark, data_dir, "boundaries", "boundary_id", where="admin_level = 3")


def read_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes(spark, data_dir, "roads", "road_id", where="road_class = 'highway'")


def with_geometry(rows: DataFrame, name: str) -> DataFrame:
    """Parse a table's GeoJSON or WKT into ``geometry``, keeping the source text as ``geometry_text``."""
    column, parser = (
        ("wkt", wkt.read) if "wkt" in rows.columns else ("geometry", geojson.read)
    )
    renamed = rows.withColumnRenamed(column, "geometry_text")
    return with_columns_once(
        renamed, geometry=parser("geometry_text", TABLES[name].geometry_types)
    )


def points(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a point table, replacing the geometry with ``x`` and ``y``."""
    return with_position(read_repartitioned(spark, data_dir, name))


def places(spark: SparkSession, data_dir: str, where: str = "true") -> DataFrame:
    """Read ``place_id``, ``x`` and ``y`` from the places table."""
    return points(spark, data_dir, "places").filter(where).select("place_id", "x", "y")


def observations(
    spark: SparkSession, data_dir: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read ``obs_id``, the given columns, ``x`` and ``y``. May contain duplicates; use ``distinct`` to remove them."""
    return (
        points(spark, data_dir, "observations")
        .filter(where)
        .selectExpr("obs_id", *columns, "x", "y")
    )


def column_types(name: str) -> dict[str, str]:
    """Return the Spark type of each non-geometry column in a table."""
    all_types = dict(
        column.lower().split() for column in TABLES[name].schema.split(",")
    )
    return {
        column: spark_type
        for column, spark_type in all_types.items()
        if column not in ("geometry", "wkt")
    }


def positions_sql(name: str) -> str:
    """Build a DuckDB subquery for the distinct rows of a point table that have a valid Point, with ``x`` and ``y``."""
    return f"""(
        SELECT *, (point ->> '$.coordinates[0]')::DOUBLE AS x, (point ->> '$.coordinates[1]')::DOUBLE AS y
        FROM (SELECT DISTINCT *, try_cast(geometry AS JSON) AS point FROM {name})
        WHERE (point ->> '$.type') = 'Point' AND json_array_length(point, '$.coordinates') >= 2
          AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(point, '$.coordinates[*]')))"""


def _repartition_if_small(rows: DataFrame, like: DataFrame) -> DataFrame:
    size_bytes = int(like._jdf.queryExecution().analyzed().stats().sizeInBytes())
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if not _MIN_BYTES_PER_TASK < size_bytes < cores * _BYTES_PER_CORE:
        return rows
    return rows.repartition(
        min(cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)), rows.columns[0]
    )
