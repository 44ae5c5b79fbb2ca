"""Road network analysis. Roads are connected only where their endpoints match exactly."""

from pyspark.sql import DataFrame, SparkSession

from featurequery.jobs import tables
from featurequery.operators import graph
from featurequery.operators.distance_join import join_nearby_points
from featurequery.plans.staging import checkpoint


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with the lowest road id and the size of its connected component.

    Small components are isolated from the main network and unreachable by routing.
    """
    return graph.find_line_components(
        tables.shapes(spark, data_dir, "roads", "road_id"), "road_id"
    )


def road_distance_to_hospital(
    spark: SparkSession, data_dir: str, reach: float = 0.001
) -> DataFrame:
    """Compute the shortest-path distance from each junction to a hospital, or null if none is reachable.

    Any junction within ``reach`` of a hospital counts as a destination.
    """
    edges = checkpoint(graph.links(tables.shapes(spark, data_dir, "roads")))
    hospitals = (
        tables.places(spark, data_dir, where="category = 'hospital'")
        .select("x", "y")
        .distinct()
    )
    return graph.shortest_distances(
        edges,
        join_nearby_points(graph.extract_nodes(edges).distinct(), hospitals, reach),
    )
