"""Jobs that filter features by spatial predicates against constant WKT geometries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from featurequery.jobs import tables
from featurequery.operators.spatial_filter import SearchShape
from featurequery.plans.columns import explode_by_conditions
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage

SEARCH_BOX = "POLYGON((30 50, 31 50, 31 51, 30 51, 30 50))"
SEARCH_POINT = "POINT(30.5 50.5)"
SEARCH_LINE = "LINESTRING(30.5 49, 30.5 50.5, 32 52.25)"
_NOTCHED_RINGS = "((30 50, 31 50, 31 51, 30.5 50.75, 30 51, 30 50), (30.49 50.49, 30.5 50.49, 30.5 50.5, 30.49 50.5, 30.49 50.49))"
NOTCHED_BOX = f"POLYGON{_NOTCHED_RINGS}"
NOTCHED_BOX_AND_ORIGIN = (
    f"MULTIPOLYGON({_NOTCHED_RINGS}, ((-1 -1, 0 -1, 0 0, -1 0, -1 -1)))"
)

# Publisher-supplied bounding box columns. They may be stale, so they are passed through but never used for filtering.
BBOX_COLUMNS = (
    "geometry_bbox_xmin",
    "geometry_bbox_ymin",
    "geometry_bbox_xmax",
    "geometry_bbox_ymax",
)
_BOUNDARY_COLUMNS = ", ".join(["boundary_id", "name", "admin_level", *BBOX_COLUMNS])

_log = logging.getLogger(__name__)


def spatial_filter_report(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX, point: str = SEARCH_POINT
) -> DataFrame:
    """Test boundaries against a box and a point in a single SQL pass, and log the match count for each.

    Returns one row per search geometry (``probe``) and intersecting boundary.
    """
    statement = f"""
        SELECT probe, {_BOUNDARY_COLUMNS}
        FROM (SELECT {_BOUNDARY_COLUMNS},
                     ST_Intersects(geometry, ST_GeomFromWKT(:box)) AS box,
                     ST_Intersects(geometry, ST_GeomFromWKT(:point)) AS point
              FROM boundary_shapes)
        UNPIVOT (meets FOR probe IN (box, point))
        WHERE meets"""
    matches = tables.query_boundaries(spark, data_dir, statement, box=box, point=point)
    staged = stage(
        matches, box="count_if(probe = 'box')", point="count_if(probe = 'point')"
    )
    _log.info("%(box)d areas meet the box and %(point)d the point", staged.metrics)
    return staged.rows


def boundaries_in_box_by_level(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX, level: int = 3
) -> DataFrame:
    """Return boundaries at the given admin level that intersect a box, using SQL."""
    statement = f"""
        SELECT {_BOUNDARY_COLUMNS} FROM boundary_shapes
        WHERE ST_Intersects(geometry, ST_GeomFromWKT(:box)) AND admin_level = :level"""
    return tables.query_boundaries(spark, data_dir, statement, box=box, level=level)


def boundaries_at_point_by_name(
    spark: SparkSession, data_dir: str, point: str = SEARCH_POINT, word: str = "Velmora"
) -> DataFrame:
    """Return boundaries whose interior contains ``point`` and whose name contains ``word``, using SQL."""
    statement = f"""
        SELECT {_BOUNDARY_COLUMNS} FROM boundary_shapes
        WHERE ST_Contains(geometry, ST_GeomFromWKT(:point)) AND contains(name, :word)"""
    return tables.query_boundaries(spark, data_dir, statement, point=point, word=word)


def filter_intersects_shape(
    spark: SparkSession, data_dir: str, shape: str = NOTCHED_BOX_AND_ORIGIN
) -> DataFrame:
    """Return observations that intersect a geometry, which may be concave, multipart or have holes.

    Rows are deduplicated and include the coordinates and whether the point lies exactly on a ring.
    """
    return (
        SearchShape(spark, shape)
        .select_points(tables.observations(spark, data_dir))
        .distinct()
    )


def filter_shape_contains(
    spark: SparkSession, data_dir: str, shape: str = NOTCHED_BOX
) -> DataFrame:
    """Return roads contained in a geometry. Roads that lie entirely on its boundary are excluded."""
    roads = tables.shapes(spark, data_dir, "roads", "road_id", "road_class")
    return roads.filter(SearchShape(spark, shape).as_first("contains")).drop("geometry")


def filter_within_box(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX
) -> DataFrame:
    """Return parcels that lie entirely within a box."""
    parcels = tables.shapes(spark, data_dir, "parcels", "parcel_id", "land_use")
    return parcels.filter(SearchShape(spark, box).as_second("within")).drop("geometry")


def filter_overlaps_box(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX
) -> DataFrame:
    """Return boundaries that overlap a box: their interiors intersect, but neither contains the other."""
    return (
        _read_boundaries(spark, data_dir)
        .filter(SearchShape(spark, box).as_second("overlaps"))
        .drop("geometry")
    )


def filter_touches_box(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX
) -> DataFrame:
    """Return places, roads and parcels that intersect the boundary of a box but not its interior."""
    layers = tables.read_layers(spark, data_dir, "places", "roads", "parcels")
    return layers.filter(SearchShape(spark, box).as_second("touches")).drop("geometry")


def filter_crosses_shapes(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX, line: str = SEARCH_LINE
) -> DataFrame:
    """Return roads that cross a box (partly inside, partly outside) or a line.

    Returns one row per search geometry (``probe``) and road. A road that overlaps the line does not cross it.
    """
    search_box = SearchShape(spark, box)
    search_line = SearchShape(spark, line)
    roads = tables.shapes(spark, data_dir, "roads", "road_id", "road_class")
    candidates = roads.filter(search_box.meets_extent() | search_line.meets_extent())
    predicates = {
        "box": search_box.as_second("crosses"),
        "line": search_line.as_second("crosses"),
    }
    return explode_by_conditions(
        candidates, "probe", predicates, ["road_id", "road_class"]
    )


def filter_several_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boundaries that intersect both the search box and the search line but do not contain the search point.

    Spatial predicates are ordinary Column expressions, so they can be combined with AND, OR and NOT.
    """
    box, line, point = (
        SearchShape(spark, shape) for shape in (SEARCH_BOX, SEARCH_LINE, SEARCH_POINT)
    )
    predicate = (
        box.as_second("intersects")
        & line.as_second("intersects")
        & ~point.as_second("contains")
    )
    return _read_boundaries(spark, data_dir).filter(predicate).drop("geometry")


def filter_spatial_with_subquery(
    spark: SparkSession, data_dir: str, box: str = SEARCH_BOX
) -> DataFrame:
    """Return observations in a box whose sensor has ever reported a dust reading above 40 at any location."""
    high_dust_sensors = (
        tables.read(spark, data_dir, "observations")
        .filter("kind = 'dust' AND reading > 40")
        .select("sensor_id")
        .distinct()
    )
    points_in_box = SearchShape(spark, box).select_points(
        tables.observations(spark, data_dir, "sensor_id", "kind")
    )
    return (
        lookup_join(points_in_box, stage(high_dust_sensors), ["sensor_id"], "left_semi")
        .select("obs_id", "sensor_id", "kind")
        .distinct()
    )


def _read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.shapes(
        spark, data_dir, "boundaries", "boundary_id", "name", "admin_level"
    )


FILTER_SPATIAL_WITH_SUBQUERY_SQL = f"""
    SELECT obs_id, sensor_id, kind FROM {tables.positions_sql("observations")}
    WHERE x BETWEEN 30 AND 31 AND y BETWEEN 50 AND 51
      AND sensor_id IN (SELECT sensor_id FROM observations WHERE kind = 'dust' AND reading > 40)"""
