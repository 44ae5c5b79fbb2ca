"""Aggregations by boundary, zone, grid cell and tile for maps and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import geometry, measures
from featurequery.jobs import tables
from featurequery.operators.copies import DuplicateGroups
from featurequery.operators.point_join import join_points
from featurequery.operators.spatial_join import SLIVER_TOLERANCE, overlay
from featurequery.operators.tiles import build_density_grids, count_points_per_tile

_IS_NON_EMPTY = geometry.is_non_empty("geometry")
_AREA = measures.area("geometry")


def join_zones_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intersecting observations and their distinct sensors for each zone.

    Every zone gets a row, with zero counts if it has no matches or its geometry is unusable.
    """
    points = tables.observations(spark, data_dir, "sensor_id").distinct()
    matches = join_points(points, tables.shapes(spark, data_dir, "zones", "zone_id"))
    counts = matches.groupBy("zone_id").agg(
        F.count("*").alias("n_obs"), F.count_distinct("sensor_id").alias("n_sensors")
    )
    zones = tables.read(spark, data_dir, "zones").select("zone_id", "name")
    return zones.join(counts, "zone_id", "left").fillna(0, ["n_obs", "n_sensors"])


def summarize_observations_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute choropleth metrics per non-empty boundary: observation count, sensor count, mean noise and density.

    An observation on a shared border counts toward both boundaries. Density is per square degree.
    """
    boundaries = _read_deduplicated_boundaries(spark, data_dir)
    points = tables.observations(
        spark, data_dir, "sensor_id", "IF(kind = 'noise', reading, NULL) AS noise"
    ).distinct()
    metrics = (
        join_points(points, boundaries.originals())
        .groupBy("boundary_id")
        .agg(
            F.count("*").alias("n_obs"),
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.avg("noise").alias("mean_noise"),
        )
    )
    density = F.try_divide("n_obs", F.expr(_AREA)).alias("density")
    summary = boundaries.spread(metrics).fillna(0, ["n_obs", "n_sensors"])
    return summary.select(
        "boundary_id", "admin_level", "n_obs", "n_sensors", "mean_noise", density
    )


def approx_sensors_per_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors per level-1 or level-2 boundary with a fixed-size sketch (about 2% relative error)."""
    boundaries = _read_deduplicated_boundaries(
        spark, data_dir, where="admin_level IN (1, 2)"
    )
    points = tables.observations(
        spark, data_dir, "sensor_id", where="sensor_id IS NOT NULL"
    )
    estimate = F.approx_count_distinct("sensor_id", rsd=0.02).alias("approx_sensors")
    counts = (
        join_points(points, boundaries.originals()).groupBy("boundary_id").agg(estimate)
    )
    return boundaries.spread(counts, "inner").select(
        "boundary_id", "admin_level", "approx_sensors"
    )


def road_length_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total road length and highway length, clipped to each level-3 boundary.

    A segment along a shared border counts toward both boundaries.
    """
    boundaries = _read_deduplicated_boundaries(spark, data_dir, where="admin_level = 3")
    intersections = overlay(
        tables.shapes(spark, data_dir, "roads", "road_class"), boundaries.originals()
    )
    lengths = intersections.groupBy("b.boundary_id").agg(
        F.sum("length").alias("road_length"),
        F.expr("sum(length) FILTER (WHERE a.road_class = 'highway') AS highway_length"),
    )
    return boundaries.spread(lengths).select(*lengths.columns).fillna(0.0)


def land_use_area_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each land use per level-3 boundary, and its share of the boundary's area.

    Parcels that span a border are split. A null land use is reported as "unknown".
    """
    boundaries = _read_deduplicated_boundaries(spark, data_dir, where="admin_level = 3")
    boundaries_with_area = boundaries.originals().withColumn("own_area", F.expr(_AREA))
    totals = (
        overlay(
            tables.shapes(spark, data_dir, "parcels", "land_use").fillna("unknown"),
            boundaries_with_area,
        )
        .groupBy("b.boundary_id", "b.own_area", "a.land_use")
        .agg(F.sum("area").alias("area"))
        .filter(F.col("area") > SLIVER_TOLERANCE)
    )
    share = F.try_divide("area", "own_area").alias("share")
    return boundaries.spread(totals, "inner").select(
        "boundary_id", "land_use", "area", share
    )


def approx_parcel_area_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of parcel area per land use.

    The estimates come from a quantile sketch with a rank error of at most 0.05 percentage points.
    """
    percentiles = [10, 50, 90, 99]
    parcels = (
        tables.shapes(spark, data_dir, "parcels", "land_use")
        .filter(_IS_NON_EMPTY)
        .fillna("unknown")
    )
    estimates = F.percentile_approx(
        F.expr(_AREA), [percentile / 100 for percentile in percentiles], 2000
    )
    summary = parcels.groupBy("land_use").agg(
        F.count("*").alias("n_parcels"), estimates.alias("areas")
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(percentiles), "areas")
    ).alias("percent", "area")
    return summary.select("*", exploded_percentiles).select(
        "land_use", "percent", "n_parcels", "area"
    )


def observation_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap pyramid of observation and sensor counts per cell, at 1, 8 and 64 cells per degree."""
    grids = build_density_grids(
        tables.observations(spark, data_dir, "sensor_id").distinct(),
        "sensor_id",
        [1, 8, 64],
    )
    return grids.withColumnsRenamed({"n_points": "n_obs", "n_sources": "n_sensors"})


def balanced_spatial_tiles(
    spark: SparkSession, data_dir: str, most_tiles: int = 64
) -> DataFrame:
    """Partition observations into rectangular tiles with balanced counts, even under heavy spatial skew.

    Returns one row per tile with its exact count. A tile includes its western and southern edges.
    """
    tile_counts = count_points_per_tile(
        tables.observations(spark, data_dir).distinct(), most_tiles
    )
    return tile_counts.withColumnRenamed("n_points", "n_obs")


def population_density_on_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-empty boundary's spherical area, perimeter and population per square kilometre, using SQL.

    Square degrees shrink towards the poles, so only spherical measures are comparable across regions.
    """
    statement = """
        SELECT boundary_id, name, admin_level, area_km2, perimeter_km, try_divide(population, area_km2) AS density
        FROM (SELECT *, ST_AreaSphere(geometry) AS area_km2, ST_LengthSphere(geometry) AS perimeter_km
              FROM boundary_shapes WHERE NOT ST_IsEmpty(geometry))"""
    return tables.query_boundaries(spark, data_dir, statement)


def _read_deduplicated_boundaries(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DuplicateGroups:
    """Read non-empty boundaries, grouping duplicates with different IDs so metrics are computed once per group."""
    boundaries = tables.shapes(
        spark, data_dir, "boundaries", "boundary_id", "admin_level", where=where
    )
    return DuplicateGroups(boundaries.filter(_IS_NON_EMPTY), "boundary_id")


OBSERVATION_DENSITY_GRID_SQL = f"""
    SELECT cells_per_degree,
           floor(x * cells_per_degree)::BIGINT AS cell_x, floor(y * cells_per_degree)::BIGINT AS cell_y,
           count(*) AS n_obs, count(DISTINCT sensor_id) AS n_sensors
    FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {tables.positions_sql("observations")})
    GROUP BY ALL"""
