"""Jobs that parse, convert, measure, validate and transform geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import kernels
from featurequery.functions import geojson, geometry, measures, topology, wkt
from featurequery.functions.sqltext import double
from featurequery.jobs import tables
from featurequery.operators.dissolve import dissolve
from featurequery.plans.columns import with_columns_once

_IS_NON_EMPTY = geometry.is_non_empty("geometry")
_EXTENT_COLUMNS = tuple(f"geometry.{field}" for field in geometry.EXTENT_FIELDS)


def parse_geojson_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, type, vertex count, hole count and bounding box of each raw geometry."""
    return _read_raw_features(spark, data_dir).selectExpr(
        "line_id",
        f"{geometry.parse_status('geometry_text', 'geometry')} AS status",
        "geometry.type AS geometry_type",
        f"{geometry.position_count('geometry')} AS n_positions",
        f"{geometry.hole_count('geometry')} AS n_holes",
        *_EXTENT_COLUMNS,
    )


def convert_geojson_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw geometry to WKT for tools without GeoJSON support, preserving nesting and precision."""
    return _read_raw_features(spark, data_dir).selectExpr(
        "line_id", f"{wkt.write('geometry')} AS wkt"
    )


def convert_wkt_to_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each parcel and zone losslessly to GeoJSON, with its geometry type and vertex count."""
    return tables.read_layers(spark, data_dir, "parcels", "zones").selectExpr(
        "layer",
        "feature_id",
        "geometry.type AS geometry_type",
        f"{geometry.position_count('geometry')} AS n_positions",
        f"{geojson.write('geometry')} AS geojson",
    )


def measure_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area, length and centroid of each non-empty raw geometry."""
    return with_columns_once(
        _read_raw_features(spark, data_dir).filter(_IS_NON_EMPTY),
        centre=measures.centroid("geometry"),
    ).selectExpr(
        "line_id",
        f"{measures.area('geometry')} AS area",
        f"{measures.length('geometry')} AS length",
        "centre[0] AS centroid_x",
        "centre[1] AS centroid_y",
    )


def preview_boundaries(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` boundaries by id with their area and centroid. Only those geometries are parsed."""
    preview = tables.with_geometry(
        tables.read(spark, data_dir, "boundaries").orderBy("boundary_id").limit(rows),
        "boundaries",
    )
    return with_columns_once(preview, centre=measures.centroid("geometry")).selectExpr(
        "boundary_id",
        "name",
        f"{measures.area('geometry')} AS area",
        "centre[0] AS centroid_x",
        "centre[1] AS centroid_y",
    )


def boundary_area_report(
    spark: SparkSession, data_dir: str, large: float = 0.001
) -> DataFrame:
    """Count all boundaries, non-empty boundaries and those larger than ``large`` square degrees, using SQL."""
    statement = """
        SELECT count(*) AS n_rows, count_if(measured) AS n_measured, count_if(area > :large) AS n_large
        FROM (SELECT NOT ST_IsEmpty(geometry) AS measured, ST_Area(geometry) AS area FROM boundary_shapes)"""
    return tables.query_boundaries(spark, data_dir, statement, large=large)


def collection_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog metadata for each raw collection: counts, geometry types, and spatial and temporal extent."""
    geometry_types_expr = f"array_join(sort_array(collect_set(geometry.type) FILTER (WHERE {_IS_NON_EMPTY})), ',')"
    return (
        _read_raw_features(spark, data_dir)
        .groupBy("collection")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("feature_id").alias("n_features"),
            F.count("geometry.xmin").alias("n_usable"),
            F.expr(f"nullif({geometry_types_expr}, '') AS geometry_types"),
            *(
                F.expr(f"{field[1:]}(geometry.{field}) AS {field}")
                for field in geometry.EXTENT_FIELDS
            ),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def validate_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw geometry as valid, invalid, empty, unreadable or null.

    Run this before spatial predicates and overlays, which are defined only for valid geometries.
    """
    kernels.register(spark)
    validity_expr = f"IF({topology.is_valid('geometry')}, 'valid', 'invalid')"
    status_expr = geometry.parse_status("geometry_text", "geometry", validity_expr)
    return _read_raw_features(spark, data_dir).selectExpr(
        "line_id", "collection", f"{status_expr} AS status"
    )


def repair_invalid_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each non-empty raw geometry valid and return it as GeoJSON, with its type and area before and after.

    Only invalid geometries are repaired. Valid ones pass through unchanged.
    """
    kernels.register(spark)
    validated = with_columns_once(
        _read_raw_features(spark, data_dir).filter(_IS_NON_EMPTY),
        repaired=f"NOT {topology.is_valid('geometry')}",
    )
    repaired = with_columns_once(
        validated,
        valid=f"coalesce({topology.make_valid('IF(repaired, geometry, NULL)')}, geometry)",
    )
    return repaired.selectExpr(
        "line_id",
        "collection",
        "repaired",
        "geometry.type AS type_before",
        "valid.type AS type_after",
        f"{measures.area('geometry')} AS area_before",
        f"{measures.area('valid')} AS area_after",
        f"{geojson.write('valid')} AS geometry",
    )


def simplify_boundaries(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Simplify boundaries for rendering by dropping vertices within ``tolerance`` of the simplified outline.

    Every ring is preserved with at least four vertices. Adjacent boundaries are simplified independently.
    """
    kernels.register(spark)
    boundaries = tables.shapes(spark, data_dir, "boundaries", "boundary_id").filter(
        _IS_NON_EMPTY
    )
    return with_columns_once(
        boundaries, thinned=topology.simplify("geometry", double(tolerance))
    ).selectExpr(
        "boundary_id",
        f"{geometry.position_count('geometry')} AS n_before",
        f"{geometry.position_count('thinned')} AS n_after",
        f"{geojson.write('thinned')} AS simplified",
    )


def buffer_places(
    spark: SparkSession, data_dir: str, radius: float = 0.01
) -> DataFrame:
    """Buffer each place that has coordinates into a regular 32-sided polygon, with its area and bounding box."""
    buffers = with_columns_once(
        tables.places(spark, data_dir).dropna(),
        geometry=measures.buffer_point("x", "y", double(radius)),
    )
    return buffers.selectExpr(
        "place_id",
        f"{measures.area('geometry')} AS area",
        *_EXTENT_COLUMNS,
        f"{wkt.write('geometry')} AS buffer_wkt",
    )


def buffer_highways(
    spark: SparkSession, data_dir: str, distance: float = 0.01
) -> DataFrame:
    """Compute each highway's length and buffer it by ``distance`` into a valid polygon."""
    kernels.register(spark)
    highways = tables.read_highways(spark, data_dir).filter(_IS_NON_EMPTY)
    return with_columns_once(
        highways, corridor=topology.buffer("geometry", double(distance))
    ).selectExpr(
        "road_id",
        f"{measures.length('geometry')} AS length",
        f"{wkt.write('corridor')} AS buffer_wkt",
        f"{measures.area('corridor')} AS buffer_area",
    )


def measure_and_buffer_boundaries(
    spark: SparkSession, data_dir: str, large: float = 0.001, distance: float = 0.01
) -> DataFrame:
    """Compute the area, centroid and buffer of each boundary whose area exceeds ``large``, using SQL."""
    statement = """
        SELECT boundary_id, name, area, centre.xmin AS centroid_x, centre.ymin AS centroid_y,
               ST_AsText(widened) AS buffer_wkt, ST_Area(widened) AS buffer_area
        FROM (SELECT *, ST_Area(geometry) AS area, ST_Centroid(geometry) AS centre,
                     ST_Buffer(geometry, :distance) AS widened
              FROM boundary_shapes WHERE ST_Area(geometry) > :large)"""
    return tables.query_boundaries(
        spark, data_dir, statement, large=large, distance=distance
    )


def dissolve_parcels_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve parcels into one valid geometry per connected group with the same land use.

    Parcels that share only a corner are still connected, and overlapping area is counted once.
    """
    dissolved = dissolve(
        tables.shapes(spark, data_dir, "parcels", "parcel_id", "land_use"),
        "parcel_id",
        by="land_use",
    )
    return dissolved.selectExpr(
        "group_id",
        "land_use",
        "n_members AS n_parcels",
        f"{measures.area('geometry')} AS area",
        f"{wkt.write('geometry')} AS wkt",
    )


def _read_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.with_geometry(
        tables.read_repartitioned(spark, data_dir, "raw_features"), "raw_features"
    )
