"""Clustering, classification and interpolation jobs over the feature layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import geometry, measures
from featurequery.jobs import tables
from featurequery.operators.centres import k_means
from featurequery.operators.clustering import find_density_clusters
from featurequery.operators.estimation import classify, interpolate
from featurequery.plans.columns import with_columns_once
from featurequery.plans.staging import checkpoint

# Rows whose id is a multiple of this value are held out of training for model evaluation.
_HOLDOUT_MODULUS = 5


def cluster_places_by_density(
    spark: SparkSession, data_dir: str, reach: float = 0.002, min_points: int = 5
) -> DataFrame:
    """Cluster places with DBSCAN to identify built-up areas.

    Each place with coordinates is labelled core, border or noise. A cluster's id is its lowest core point id.
    """
    return find_density_clusters(
        tables.places(spark, data_dir), "place_id", reach, min_points
    )


def kmeans_service_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 16 service centres with k-means and assign each place with coordinates to the nearest one."""
    return k_means(tables.places(spark, data_dir), per_side=4).drop("x", "y")


def predict_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each non-empty parcel's land use from its shape, floors and assessed value with a decision tree.

    ``role`` indicates whether the parcel is in the training set, in the test set or unlabelled.
    """
    parcels = tables.shapes(
        spark, data_dir, "parcels", "parcel_id", "land_use", "floors", "assessed_value"
    )
    model_input = with_columns_once(
        parcels.filter(geometry.is_non_empty("geometry")),
        area=measures.area("geometry"),
        perimeter=measures.length("geometry"),
        corners=geometry.position_count("geometry"),
    ).selectExpr(
        "* EXCEPT (geometry)",
        "try_divide(area, perimeter * perimeter) AS compactness",
        "try_divide(assessed_value, area) AS value_per_area",
        f"""CASE WHEN land_use IS NULL THEN 'unlabelled' WHEN parcel_id % {_HOLDOUT_MODULUS} = 0 THEN 'test'
                 ELSE 'train' END AS role""",
    )
    feature_columns = [
        "area",
        "perimeter",
        "corners",
        "compactness",
        "floors",
        "assessed_value",
        "value_per_area",
    ]
    predictions = classify(
        model_input, "parcel_id", feature_columns, "land_use", training="role = 'train'"
    )
    return predictions.select("parcel_id", "role", "land_use", "predicted")


def interpolate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperature readings from the hour of day and nearby readings.

    Held-out readings are also predicted so that model error can be measured.
    """
    predicate = "kind = 'temperature' AND observed_at IS NOT NULL AND x IS NOT NULL"
    role_expr = f"CASE WHEN reading IS NULL THEN 'missing' WHEN obs_id % {_HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    observations = tables.observations(
        spark, data_dir, "observed_at", "reading", where=predicate
    ).distinct()
    observations = checkpoint(observations.withColumn("role", F.expr(role_expr)))
    predictions = interpolate(
        observations.filter("role = 'train'"),
        observations.filter("role != 'train'"),
        "reading",
        "observed_at",
    )
    return predictions.select("obs_id", "role", "reading", "predicted")
