"""Quarantine rejected records so that jobs never drop data silently."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurequery.sources.versions import VersionedFolder

_log = logging.getLogger(__name__)


def write_quarantine(rejected_df: DataFrame, folder: str, description: str) -> int:
    """Replace the quarantined rows under a job's folder, log a warning if there are any, and return their count."""
    observation = Observation()
    with VersionedFolder(
        rejected_df.sparkSession, f"{folder}/quarantine"
    ).writing() as version_path:
        rejected_df.hint("rebalance").observe(
            observation, F.count("*").alias("n")
        ).write.parquet(version_path)
    if count := observation.get["n"]:
        _log.warning("%d %s; see %s", count, description, version_path)
    return count


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows quarantined by the latest run that wrote to the folder."""
    return spark.read.parquet(VersionedFolder(spark, f"{folder}/quarantine").current())
