"""Parquet storage for features, optimized for data skipping in spatial searches.

Rows are partitioned by collection and Z-ordered within each partition. Nearby features therefore share
files and row groups, whose statistics let Spark skip those outside the search extent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import geometry
from featurequery.functions.sqltext import string
from featurequery.plans.staging import stage
from featurequery.sources.versions import VersionedFolder

# Small row groups allow fine-grained data skipping.
_ROW_GROUP_BYTES = 8 << 20


def write_store(features: DataFrame, folder: str, files: int | None = None) -> None:
    """Overwrite the store. Requires ``collection`` and ``geometry`` columns; rows without coordinates sort first.

    If ``files`` is omitted, Spark's shuffle settings determine the number of output files.
    """
    z_order_expr = geometry.z_order(
        "(geometry.xmin / 2 + geometry.xmax / 2)",
        "(geometry.ymin / 2 + geometry.ymax / 2)",
    )
    staged = stage(
        features.selectExpr(
            "*",
            f"{_collection_folder_name('collection')} AS shelf",
            f"{z_order_expr} AS _place",
            "xxhash64(*) AS _tie",
        )
    )
    sort_cols = ["shelf", "_place", "_tie"]
    sorted_df = staged.rows.repartitionByRange(
        *([files] if files else []), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    writer = sorted_df.drop("_place", "_tie").write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    with VersionedFolder(features.sparkSession, folder).writing() as version_path:
        # A partitioned write of an empty DataFrame produces no files, leaving no schema to read.
        (writer.partitionBy("shelf") if staged.count else writer).parquet(version_path)


def read_store(
    spark: SparkSession, folder: str, collection: str | None = None
) -> DataFrame:
    """Read all stored features, or only those of one collection using partition pruning."""
    features_df = spark.read.parquet(VersionedFolder(spark, folder).current())
    if collection is not None:
        features_df = features_df.filter(
            f"shelf = {_collection_folder_name(string(collection))}"
        ).filter(F.col("collection") == collection)
    return features_df.drop("shelf")


def _collection_folder_name(collection: str) -> str:
    """Build SQL for a folder name that is safe on any file system, whatever the input's case, length or characters."""
    return f"concat(left(regexp_replace({collection}, '[^A-Za-z0-9]+', '-'), 40), '_', left(md5({collection}), 8))"
