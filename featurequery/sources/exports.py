"""Export a layer as GeoJSON lines, linked pages or Parquet tables. Each export replaces the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery import kernels
from featurequery.functions import datetimes, geojson, geometry, wkb
from featurequery.functions.sqltext import quote_identifier
from featurequery.plans.columns import with_columns_once
from featurequery.plans.ordering import number_rows
from featurequery.plans.staging import stage
from featurequery.sources import pages
from featurequery.sources.catalog import DEFAULT_PAGE_SIZE, CollectionSchema
from featurequery.sources.features import read_feature_files
from featurequery.sources.versions import VersionedFolder


def export_lines(layer: DataFrame, folder: str) -> None:
    """Write one GeoJSON Feature per line, with all columns except ``geometry`` as its properties."""
    with VersionedFolder(layer.sparkSession, folder).writing() as version_path:
        layer.selectExpr(_feature_json_sql(layer)).write.text(version_path)


def read_exported_lines(
    spark: SparkSession, folder: str, schema: CollectionSchema
) -> DataFrame:
    return read_feature_files(spark, VersionedFolder(spark, folder).current(), schema)


def export_pages(
    layer: DataFrame,
    order_by: str,
    folder: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    file_bytes: int = 128 << 20,
) -> None:
    """Write sorted rows as paginated FeatureCollections, one per line, each with its ``page_no``.

    Consecutive pages are packed into files of about ``file_bytes``, one per ``volume=N`` partition. Each page
    links to the next by partition directory and zero-based line number, e.g. ``../volume=3#line=17``.
    """
    features = stage(
        layer.selectExpr(
            f"{order_by} AS _order", f"{_feature_json_sql(layer)} AS feature"
        )
    )
    numbered = number_rows(features, ["_order"], "n")
    last_page = (features.count - 1) // page_size
    pages_per_file = max(file_bytes * (last_page + 1) // max(features.n_bytes, 1), 1)
    paginated = numbered.groupBy(F.expr(f"n DIV {page_size}").alias("page_no")).agg(
        F.expr("sort_array(collect_list(struct(n, feature))).feature AS features")
    )
    href = f"concat('../volume=', (page_no + 1) DIV {pages_per_file}, '#line=', (page_no + 1) % {pages_per_file})"
    link = f"to_json(named_struct('href', {href}, 'rel', 'next', 'title', 'Next page'))"
    document = f"""concat('{{"type":"FeatureCollection","page_no":', page_no,
                          ',"features":[', array_join(features, ','),
                          '],"links":[', IF(page_no < {last_page}, {link}, ''), ']}}')"""
    with_volume = paginated.withColumn(
        "volume", F.expr(f"page_no DIV {pages_per_file}")
    )
    ordered_pages = with_volume.repartition("volume").sortWithinPartitions(
        "volume", "page_no"
    )
    with VersionedFolder(layer.sparkSession, folder).writing() as version_path:
        ordered_pages.selectExpr("volume", document).write.partitionBy("volume").text(
            version_path
        )


def read_exported_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported pages, keyed by ``page_no`` and decoded with :func:`featurequery.sources.pages.decode`."""
    lines = spark.read.text(
        VersionedFolder(spark, folder).current(), recursiveFileLookup=True
    )
    page_no = r"""bigint(regexp_extract(left(value, 80), r'"page_no":(\d+)'))"""
    return pages.decode(lines.selectExpr(f"{page_no} AS page_no", "value AS body"))


def export_wkb(layer: DataFrame, folder: str) -> None:
    """Write a Parquet table for other spatial tools, with ``geometry`` as WKB and all other columns unchanged."""
    kernels.register(layer.sparkSession)
    with VersionedFolder(layer.sparkSession, folder).writing() as version_path:
        layer.withColumn("geometry", F.expr(wkb.write("geometry"))).write.parquet(
            version_path
        )


def read_exported_wkb(spark: SparkSession, folder: str) -> DataFrame:
    """Read a WKB export, returning the raw bytes as ``wkb`` alongside the decoded ``geometry``."""
    kernels.register(spark)
    raw_df = spark.read.parquet(
        VersionedFolder(spark, folder).current()
    ).withColumnRenamed("geometry", "wkb")
    return with_columns_once(raw_df, geometry=wkb.read("wkb"))


def export_partitioned(
    df: DataFrame, partition_columns: Sequence[str], folder: str
) -> DataFrame:
    """Write a Parquet table partitioned by ``partition_columns`` and return a DataFrame that reads it back."""
    with VersionedFolder(df.sparkSession, folder).writing() as version_path:
        df.hint("rebalance", *partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def _feature_json_sql(layer: DataFrame) -> str:
    columns = {
        quote_identifier(name): spark_type
        for name, spark_type in layer.dtypes
        if name != "geometry"
    }
    values = ", ".join(
        (
            f"{datetimes.format_timestamp(column)} AS {column}"
            if spark_type == "timestamp"
            else column
        )
        for column, spark_type in columns.items()
    )
    properties_sql = f"to_json(struct({values}), map('ignoreNullFields', 'false'))"
    geometry_sql = (
        f"IF({geometry.is_non_empty('geometry')}, {geojson.write('geometry')}, 'null')"
    )
    return f"""concat('{{"type":"Feature","properties":', {properties_sql}, ',"geometry":', {geometry_sql}, '}}')"""
