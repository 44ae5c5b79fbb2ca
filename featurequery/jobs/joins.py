"""Spatial joins between layers and self-joins within a layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import sql
from featurequery.jobs import tables
from featurequery.operators.copies import DuplicateGroups
from featurequery.operators.distance_join import (
    DISTANCE_TOLERANCE,
    join_nearby_lines,
    snap_to_lines,
)
from featurequery.operators.nearest import nearest_join
from featurequery.operators.point_join import aggregate_per_point, join_points
from featurequery.operators.spatial_join import self_join, spatial_join
from featurequery.operators.visits import find_zone_visits
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage, stage_columns


def join_datasets_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join boundaries to the parcels they intersect, using SQL over a GeoJSON and a WKT source."""
    tables.create_view(spark, data_dir, "boundaries", "boundary_shapes")
    tables.create_view(spark, data_dir, "parcels", "parcel_shapes")
    sql.create_join_view(
        spark, "boundary_parcels", "boundary_shapes", "parcel_shapes", "intersects"
    )
    return spark.sql(
        "SELECT a.boundary_id, b.parcel_id, a.name, a.admin_level, b.land_use, b.assessed_value FROM boundary_parcels"
    )


def join_boundaries_contain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations to every boundary that contains them, at any admin level.

    A point exactly on an edge matches neither adjacent boundary.
    """
    boundaries = tables.shapes(
        spark, data_dir, "boundaries", "boundary_id", "admin_level"
    )
    pairs = join_points(
        tables.observations(spark, data_dir).distinct(), boundaries, interior_only=True
    )
    return pairs.select("boundary_id", "obs_id", "admin_level")


def join_parcels_within_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join parcels to the level-3 boundaries that fully contain them. Parcels straddling a border do not match."""
    parcels = tables.shapes(spark, data_dir, "parcels", "parcel_id", "land_use")
    pairs = spatial_join(parcels, tables.read_districts(spark, data_dir), "within")
    return pairs.select("a.parcel_id", "b.boundary_id", "a.land_use")


def join_roads_crossing_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join roads to the level-3 boundaries they cross, meaning the road lies partly inside and partly outside."""
    roads = tables.shapes(spark, data_dir, "roads", "road_id", "road_class")
    pairs = spatial_join(roads, tables.read_districts(spark, data_dir), "crosses")
    return pairs.select("a.road_id", "b.boundary_id", "a.road_class")


def join_touching_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an adjacency list per admin level: pairs of boundaries that touch without overlapping, lower id first.

    ``shared_length`` is the length of the shared border, or 0 if they touch only at points.
    """
    boundaries = tables.shapes(
        spark,
        data_dir,
        "boundaries",
        "boundary_id",
        "admin_level",
        where="admin_level IS NOT NULL",
    )
    return self_join(
        boundaries, "boundary_id", "touches", same="admin_level"
    ).selectExpr(
        "a.boundary_id AS left_id",
        "b.boundary_id AS right_id",
        "a.admin_level",
        "length AS shared_length",
    )


def join_overlapping_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting land claims: overlapping parcel pairs where neither contains the other, lower id first."""
    pairs = self_join(
        tables.shapes(spark, data_dir, "parcels", "parcel_id", "land_use"),
        "parcel_id",
        "overlaps",
    )
    return pairs.selectExpr(
        "a.parcel_id AS left_id",
        "b.parcel_id AS right_id",
        "a.land_use = b.land_use AS same_use",
    )


def join_crossing_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of roads that cross, lower id first. Each pair indicates a bridge or an unmapped junction.

    Touching at an endpoint or overlapping along a segment does not count as crossing.
    """
    pairs = self_join(
        tables.shapes(spark, data_dir, "roads", "road_id"), "road_id", "crosses"
    )
    return pairs.selectExpr("a.road_id AS left_id", "b.road_id AS right_id")


def join_places_near_highways(
    spark: SparkSession, data_dir: str, reach: float = 0.01
) -> DataFrame:
    """Join each place to every highway within distance ``reach``, with the minimum distance between them."""
    pairs = join_nearby_lines(
        tables.places(spark, data_dir), tables.read_highways(spark, data_dir), reach
    )
    return pairs.select("place_id", "road_id", "distance")


def parcel_road_access(
    spark: SparkSession, data_dir: str, reach: float = 0.001, cell_size: float = 0.01
) -> DataFrame:
    """Count the roads within ``reach`` of each parcel and find the nearest one and its distance, using SQL.

    A count of zero means no road access. Ties are broken by lowest road id. Roads are exploded into segments, so the
    cost per parcel does not depend on road length. Segment-to-edge distances are computed in the JVM. Only a segment
    within the parcel's bounding box can lie inside the parcel without intersecting an edge, so only those segments
    also have their start point ``(x, y)`` measured against the full parcel geometry.

    For parcels with many edges, each grid cell keeps only the edges within ``reach`` of it, and segments are joined
    in every shared cell. This avoids a Cartesian product of the parcel's edges and the surrounding roads.
    """
    # With a plain ``explode``, Spark would evaluate each array twice more for its null and empty checks.
    # Join on the cells' numeric indices, which sort much faster than a struct.
    statement = """
        WITH parcel_cells AS (
            SELECT * EXCEPT (cells), explode_outer(cells) AS cell
            FROM (SELECT *, size(edges) > 16 AS detailed, ST_Cells(surroundings, :size) AS cells
                  FROM (SELECT parcel_id, geometry.xmin, geometry.ymin, geometry.xmax, geometry.ymax,
                               ST_Edges(geometry) AS edges, ST_Expand(geometry, :margin) AS surroundings
                        FROM parcel_shapes))),
        p AS (
            SELECT * EXCEPT (edges), IF(NOT detailed, edges, filter(edges, e ->
                cell.x >= floor((least(e.x1, e.x2) - :margin) / :size)
                AND cell.x <= floor((greatest(e.x1, e.x2) + :margin) / :size)
                AND cell.y >= floor((least(e.y1, e.y2) - :margin) / :size)
                AND cell.y <= floor((greatest(e.y1, e.y2) + :margin) / :size))) AS edges
            FROM parcel_cells),
        road_segments AS (
            SELECT road_id, explode_outer(segments) AS segment
            FROM (SELECT road_id, ST_Segments(geometry) AS segments FROM road_shapes)),
        s AS (
            SELECT road_id, segment, ends, explode_outer(cells) AS cell
            FROM (SELECT *, ST_Ends(segment) AS ends, ST_Cells(segment, :size) AS cells FROM road_segments)),
        candidates AS (
            SELECT * EXCEPT (edges), posexplode_outer(edges) AS (edge_number, edge)
            FROM (SELECT parcel_id, road_id, ends, edges,
                         segment.xmin AS west, segment.ymin AS south, segment.xmax AS east, segment.ymax AS north,
                         xmin <= west AND east <= xmax AND ymin <= south AND north <= ymax AS enclosed
                  FROM p JOIN s ON p.cell.x = s.cell.x AND p.cell.y = s.cell.y
                  WHERE IF(detailed, ST_SharedCell(surroundings, segment, :size) IS NOT NULL,
                           p.cell = ST_SharedCell(surroundings, segment, :size)))),
        to_edges AS (
            SELECT parcel_id, road_id, IF(enclosed, ends.x1, NULL) AS x, IF(enclosed, ends.y1, NULL) AS y,
                   ST_EdgeDistance(edge, ends) AS gap, enclosed
            FROM candidates
            WHERE enclosed AND coalesce(edge_number, 0) = 0 OR :reach >= greatest(
                least(edge.x1, edge.x2) - east, west - greatest(edge.x1, edge.x2),
                least(edge.y1, edge.y2) - north, south - greatest(edge.y1, edge.y2))),
        to_outline AS (
            SELECT parcel_id, road_id, x, y, min(gap) AS gap, bool_or(enclosed) AND NOT min(gap) <=> 0 AS unsettled
            FROM to_edges GROUP BY parcel_id, road_id, x, y),
        to_surface AS (
            SELECT parcel_id, road_id, gap FROM to_outline WHERE NOT unsettled AND gap <= :reach
            UNION ALL
            SELECT parcel_id, road_id, least(gap, ST_Distance(geometry, ST_Point(x, y)))
            FROM to_outline JOIN parcel_shapes USING (parcel_id) WHERE unsettled
            DISTRIBUTE BY parcel_id),
        near AS (
            SELECT parcel_id, road_id, min(gap) AS distance, min(min(gap)) OVER (PARTITION BY parcel_id) AS least
            FROM to_surface GROUP BY parcel_id, road_id),
        access AS (
            SELECT parcel_id, count(*) AS n_roads, min(distance) AS distance,
                   min(road_id) FILTER (WHERE distance <= least + :rounding) AS road_id
            FROM near WHERE distance <= :reach GROUP BY parcel_id)
        SELECT parcel_id, land_use, coalesce(n_roads, 0) AS n_roads, road_id, distance
        FROM parcel_shapes LEFT JOIN access USING (parcel_id)"""
    parcels = stage_columns(
        tables.shapes(spark, data_dir, "parcels", "parcel_id", "land_use")
    )
    roads = tables.shapes(spark, data_dir, "roads", "road_id")
    params = {
        "reach": reach + DISTANCE_TOLERANCE,
        "margin": reach + 2 * DISTANCE_TOLERANCE,
        "rounding": DISTANCE_TOLERANCE,
        "size": cell_size,
    }
    return sql.query(spark, statement, params, parcel_shapes=parcels, road_shapes=roads)


def snap_observations_to_roads(
    spark: SparkSession, data_dir: str, reach: float = 0.001
) -> DataFrame:
    """Snap each observation to the nearest road within ``reach``, if any. Ties at junctions go to the lowest id."""
    roads = tables.shapes(spark, data_dir, "roads", "road_id", "road_class")
    snapped = snap_to_lines(
        tables.observations(spark, data_dir).distinct(),
        "obs_id",
        roads,
        "road_id",
        reach,
    )
    return snapped.select("obs_id", "road_id", "road_class", "distance")


def join_nearest_clinics(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Rank the ``k`` nearest clinics for each observation, with no distance limit. Ties go to the lowest id."""
    clinics = tables.places(spark, data_dir, where="category = 'clinic'")
    return nearest_join(
        tables.observations(spark, data_dir).distinct(),
        "obs_id",
        clinics,
        "place_id",
        k,
    )


def find_uncovered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that lie outside every level-3 boundary or have no coordinates.

    These indicate faulty sensors or gaps in boundary coverage.
    """
    points = tables.observations(spark, data_dir)
    districts = DuplicateGroups(
        tables.read_districts(spark, data_dir), "boundary_id"
    ).originals()
    uncovered = aggregate_per_point(points, districts, n_areas="count(*)").filter(
        "n_areas = 0"
    )
    return uncovered.selectExpr(
        "obs_id", "IF(x IS NULL, 'no_geometry', 'outside') AS reason", "x", "y"
    )


def reverse_geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each place's boundary id at every admin level, plus the name of its level-3 boundary.

    Places on a border or in an overlap get the lowest matching id. Unmatched places are kept, with nulls.
    """
    boundaries = _read_distinct_boundaries(spark, data_dir, "1, 2, 3").drop("n_copies")
    min_id_exprs = {
        f"level{level}_id": f"min(IF(admin_level = {level}, boundary_id, NULL))"
        for level in (1, 2, 3)
    }
    geocoded = aggregate_per_point(
        tables.places(spark, data_dir), boundaries, **min_id_exprs
    )
    boundary_names = tables.read(spark, data_dir, "boundaries").selectExpr(
        "boundary_id AS level3_id", "name AS level3_name"
    )
    return lookup_join(geocoded, stage(boundary_names), ["level3_id"], "left").select(
        "place_id", *min_id_exprs, "level3_name"
    )


def sensor_zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's track into zone visits.

    Returns one row per run of consecutive observations in a zone. ``left_at`` is the next observation's time, if any.
    """
    tracks = (
        tables.observations(spark, data_dir, "sensor_id", "observed_at")
        .dropna()
        .distinct()
    )
    return find_zone_visits(tracks, tables.shapes(spark, data_dir, "zones", "zone_id"))


def build_boundary_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the administrative hierarchy from spatial containment, since the source does not provide it.

    Each level-2 or level-3 boundary gets the lowest id and the count of the boundaries one level up that contain it.
    """
    columns = ("boundary_id", "admin_level")
    children = tables.shapes(
        spark, data_dir, "boundaries", *columns, where="admin_level IN (2, 3)"
    )
    parents = _read_distinct_boundaries(spark, data_dir, "1, 2")
    parent_matches = (
        spatial_join(
            children, parents, "within", where="a.admin_level - 1 = b.admin_level"
        )
        .groupBy("a.boundary_id")
        .agg(
            F.min("b.boundary_id").alias("parent_id"),
            F.sum("b.n_copies").cast("int").alias("n_candidates"),
        )
    )
    all_children = (
        tables.read(spark, data_dir, "boundaries")
        .filter("admin_level IN (2, 3)")
        .select(*columns)
    )
    return all_children.join(parent_matches, "boundary_id", "left").fillna(
        0, ["n_candidates"]
    )


def _read_distinct_boundaries(
    spark: SparkSession, data_dir: str, admin_levels: str
) -> DataFrame:
    """Read boundaries at the given admin levels, deduplicated by geometry and level, keeping the lowest id."""
    boundaries = tables.shapes(
        spark,
        data_dir,
        "boundaries",
        "boundary_id",
        "admin_level",
        where=f"admin_level IN ({admin_levels})",
    )
    return DuplicateGroups(boundaries, "boundary_id", ["admin_level"]).originals(
        "admin_level", "n_copies"
    )
