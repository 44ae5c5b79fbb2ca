"""K-means clustering of points."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from featurequery.functions import measures
from featurequery.functions.sqltext import double, doubles
from featurequery.plans.staging import stage

Position = tuple[float, float]


def k_means(points: DataFrame, per_side: int, tolerance: float = 0.005) -> DataFrame:
    """Cluster points with k = ``per_side`` squared, adding ``cluster``, ``centre_x`` and ``centre_y`` columns.

    Lloyd's algorithm is initialized with the cell means of a uniform grid, so the result is never worse than that
    grid. It stops when updating the centres would reduce the squared error by a fraction of at most ``tolerance``.
    """
    staged = stage(
        points.dropna(subset=["x", "y"]),
        x="array(min(x), max(x))",
        y="array(min(y), max(y))",
    )
    centres = [(0.0, 0.0)]
    if staged.count:
        x_bucket, y_bucket = (
            _strip(axis, *staged.metrics[axis], per_side) for axis in "xy"
        )
        cells = _summarize_clusters(
            staged.rows, f"{x_bucket} * {per_side} + {y_bucket}"
        )
        centres = _refine_centres(
            staged.rows, [(cell.x, cell.y) for cell in cells], per_side**2, tolerance
        )
    xs, ys = map(doubles, zip(*centres))
    assigned = staged.rows.selectExpr("*", f"{_nearest_centre_sql(centres)} AS cluster")
    return assigned.selectExpr(
        "*", f"{xs}[cluster] AS centre_x", f"{ys}[cluster] AS centre_y"
    )


def _refine_centres(
    points: DataFrame, centres: list[Position], k: int, tolerance: float
) -> list[Position]:
    """Run Lloyd's algorithm, splitting the clusters with the highest squared error while there are fewer than ``k``."""
    while True:
        clusters = _summarize_clusters(points, _nearest_centre_sql(centres))
        active, means = [centres[cluster.number] for cluster in clusters], [
            (c.x, c.y) for c in clusters
        ]
        gain = sum(
            cluster.n * math.dist(centre, mean) ** 2
            for cluster, centre, mean in zip(clusters, active, means)
        )
        splittable = sorted(
            (c for c in clusters if c.first != c.last),
            key=lambda cluster: -cluster.scatter,
        )
        new_centres = [
            _farthest_member(cluster) for cluster in splittable[: k - len(clusters)]
        ]
        if not (
            new_centres
            or gain > tolerance * (gain + sum(cluster.scatter for cluster in clusters))
        ):
            return active
        centres = means + new_centres


def _summarize_clusters(points: DataFrame, cluster_expr: str) -> list[Row]:
    """Collect each cluster's size, mean, sum of squared errors and two extreme points on its higher-variance axis."""
    extreme_template = "IF(var_pop(x) > var_pop(y), array({0}(x), {0}_by(y, x)), array({0}_by(x, y), {0}(y)))"
    summary = points.groupBy(F.expr(cluster_expr).alias("number")).agg(
        F.count("*").alias("n"),
        # Clamp the mean so that identical points average to exactly their position despite rounding.
        *(
            F.expr(f"least(greatest(avg({axis}), min({axis})), max({axis})) AS {axis}")
            for axis in "xy"
        ),
        F.expr("count(*) * (var_pop(x) + var_pop(y)) AS scatter"),
        F.expr(extreme_template.format("min")).alias("first"),
        F.expr(extreme_template.format("max")).alias("last"),
    )
    return sorted(summary.collect())


def _farthest_member(cluster: Row) -> Position:
    return tuple(
        max(
            cluster.first,
            cluster.last,
            key=lambda member: math.dist(member, (cluster.x, cluster.y)),
        )
    )


def _strip(axis: str, low: float, high: float, n_buckets: int) -> str:
    return f"least(width_bucket({axis}, {double(low)}, {double(high)}, {n_buckets}), {n_buckets})"


def _nearest_centre_sql(centres: list[Position]) -> str:
    distances = f"array({', '.join(measures.squared_distance('x', 'y', double(x), double(y)) for x, y in centres)})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"
