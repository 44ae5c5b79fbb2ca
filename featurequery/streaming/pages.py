"""Ingest result pages as they arrive, without following pagination links."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from featurequery.functions import jsontext
from featurequery.functions.geometry import GEOMETRY_DDL
from featurequery.plans.staging import checkpoint
from featurequery.sources import pages
from featurequery.sources.keyed_table import KeyedTable
from featurequery.streaming.sinks import StreamingResult, for_each_batch

_RESPONSE_DDL = "scan_id BIGINT, href STRING, response_id BIGINT, fetched_at TIMESTAMP"
_RESPONSE_COLUMNS = ("scan_id", "href", "response_id", "fetched_at")


def ingest_pages(responses: DataFrame, folder: str) -> StreamingResult:
    """Ingest the features of each page's earliest response, with ``geometry`` and ``properties`` (a JSON string).

    The table has one row per page, so an earlier response that arrives late atomically replaces all of the
    page's features. If that response is malformed, the page is left with no features.
    """
    spark = responses.sparkSession
    schema = f"{_RESPONSE_DDL}, features ARRAY<STRUCT<properties: STRING, geometry: {GEOMETRY_DDL}>>"
    table = KeyedTable(spark, f"{folder}/table", schema, pages.PAGE_KEY, pages.earliest)
    quarantine_table = read_quarantined_pages(spark, folder)
    untag_expr = f"transform(features, f -> struct({jsontext.untag_scalars('f.properties')} AS properties, f.geometry)) AS features"

    def upsert_batch(batch_df: DataFrame) -> None:
        decoded_df = pages.decode(batch_df).selectExpr(
            *_RESPONSE_COLUMNS,
            untag_expr,
            "IF(reason IS NULL, NULL, body) AS body",
            "reason",
        )
        decoded_df = checkpoint(decoded_df)
        quarantine_table.merge(decoded_df.filter("reason IS NOT NULL").drop("features"))
        table.merge(decoded_df.drop("body", "reason"))

    writer = for_each_batch(
        pages.filter_successful_responses(responses), folder, upsert_batch
    )
    return StreamingResult(
        spark, writer, lambda: pages.explode_features(table.read(), *_RESPONSE_COLUMNS)
    )


def read_quarantined_pages(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of quarantined responses, deduplicated by response ID, with ``body`` and ``reason``."""
    schema = f"{_RESPONSE_DDL}, body STRING, reason STRING"
    keys = ["response_id"]
    return KeyedTable(
        spark,
        f"{folder}/quarantine",
        schema,
        keys,
        partial(DataFrame.dropDuplicates, subset=keys),
    )
