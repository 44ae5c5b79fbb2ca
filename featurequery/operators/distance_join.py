"""Point-to-line and point-to-point distance joins, run as per-segment grid joins entirely in generated JVM code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurequery.functions import measures
from featurequery.functions.sqltext import double
from featurequery.operators import grid
from featurequery.operators.segments import ENDPOINT_COLUMNS, paths, segments
from featurequery.plans.columns import first_per_key

# Distances within this tolerance are treated as equal to allow for floating-point rounding.
DISTANCE_TOLERANCE = 1e-12


def join_nearby_lines(points: DataFrame, lines: DataFrame, radius: float) -> DataFrame:
    """Return distinct point-line pairs within ``radius``, with their minimum ``distance`` and without ``geometry``."""
    pairs = _join_nearby_segments(points, segments(paths(lines)), radius)
    return pairs.groupBy(*(name for name in pairs.columns if name != "distance")).agg(
        F.min("distance").alias("distance")
    )


def snap_to_lines(
    points: DataFrame, point_id: str, lines: DataFrame, line_id: str, radius: float
) -> DataFrame:
    """Inner-join each point to its nearest line within ``radius``, adding ``distance``. Ties go to the lowest id."""
    # Deduplicate identical segments by keeping the lowest id, which wins ties, so duplicate lines add no candidates.
    pairs = _join_nearby_segments(
        points,
        first_per_key(segments(paths(lines)), ENDPOINT_COLUMNS, [line_id]),
        radius,
    )
    min_distance = F.min("distance").over(Window.partitionBy(point_id))
    nearest = (
        pairs.withColumn("_least", min_distance)
        .filter(F.col("distance") <= F.col("_least") + DISTANCE_TOLERANCE)
        .drop("_least")
    )
    return first_per_key(nearest, [point_id], [line_id, "distance"])


def join_nearby_points(
    points: DataFrame, other_points: DataFrame, radius: float
) -> DataFrame:
    """Return point pairs within ``radius``, with their ``distance`` and the coordinates from ``points``."""
    segments_df = (
        other_points.dropna(subset=["x", "y"])
        .withColumns({name: F.col(name[0]) for name in ENDPOINT_COLUMNS})
        .drop("x", "y")
    )
    return _join_nearby_segments(points, segments_df, radius)


def _join_nearby_segments(
    points: DataFrame, segments_df: DataFrame, radius: float
) -> DataFrame:
    margin = double(1.000001 * (radius + DISTANCE_TOLERANCE))
    buffered_extent = f"""named_struct('xmin', least(x1, x2) - {margin}, 'ymin', least(y1, y2) - {margin},
                                    'xmax', greatest(x1, x2) + {margin}, 'ymax', greatest(y1, y2) + {margin})"""
    with_cell_size = segments_df.selectExpr(
        "*", f"{buffered_extent} AS _extent"
    ).selectExpr("*", f"{grid.cell_size('_extent')} AS _size")
    index = grid.GridIndex(
        grid.explode_to_cells(with_cell_size, "_extent").drop("_extent")
    )
    candidates = grid.join_point_cells(points, index)
    with_distance = candidates.withColumn(
        "distance", F.expr(measures.segment_distance("x", "y", *ENDPOINT_COLUMNS))
    )
    return with_distance.filter(F.col("distance") <= radius + DISTANCE_TOLERANCE).drop(
        *grid.CELL, *ENDPOINT_COLUMNS
    )
