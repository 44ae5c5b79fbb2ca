"""Load collections from the logs of paginated scans.

``scans`` has one row per attempt to read a collection, and ``responses`` has one row per page response.
Every load reports how its scans ended, so an interrupted scan is never treated as complete.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.functions import geometry
from featurequery.operators.spatial_filter import SearchShape
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage, stage_columns
from featurequery.sources import catalog, chains, features, pages
from featurequery.sources.catalog import DATASET_KEY, DEFAULT_PROJECT
from featurequery.sources.features import LoadResult
from featurequery.sources.pages import PAGE_KEY


class ScanResult:
    """The result of following each scan's pagination links from ``start_href`` through the logged pages.

    With ``keep_features``, only the earliest response per URL is decoded, and its features are staged for
    :meth:`features`. If ``near`` is given, only features whose extent intersects that shape's extent are staged.
    """

    def __init__(
        self,
        scans: DataFrame,
        responses: DataFrame,
        keep_features: bool = False,
        near: SearchShape | None = None,
    ):
        self._scans = scans.select("scan_id", "start_href")
        self._responses = responses
        successful_df = pages.filter_successful_responses(responses)
        decoded_df = pages.decode(
            pages.drop_superseded_responses(successful_df)
            if keep_features
            else successful_df
        )
        decoded_df = decoded_df.selectExpr(
            "* EXCEPT (body)", "array_size(features) AS n_features"
        )
        if near:
            prefilter_expr = f"IF({geometry.extents_intersect('feature.geometry', near.extent)}, feature, NULL)"
            decoded_df = decoded_df.withColumn(
                "features", F.expr(f"transform(features, feature -> {prefilter_expr})")
            )
        if keep_features:
            # Responses may be logged twice. A surrogate key, made stable by staging, distinguishes the duplicates.
            decoded_df = self._decoded = stage_columns(
                decoded_df.withColumn("_copy", F.monotonically_increasing_id())
            )
        self._pages = checkpoint(pages.earliest(decoded_df.drop("features")))
        self._walked = stage(chains.follow_page_links(self._scans, self._pages))

    @property
    def pages_read(self) -> DataFrame:
        """The ``scan_id``, ``page_no``, ``href``, ``next_href`` and ``n_features`` of each page that was read."""
        return self._walked.rows.select(
            "scan_id", "page_no", "href", "next_href", "n_features"
        )

    @property
    def endings(self) -> DataFrame:
        """The read counts and final outcome of each scan; see :func:`featurequery.sources.chains.endings`."""
        return chains.endings(self._scans, self._pages, self.pages_read)

    def features(self) -> DataFrame:
        """Return ``scan_id``, ``page_no``, ``position``, tagged ``properties`` and ``geometry`` per feature read."""
        visited_df = lookup_join(
            self._decoded.select("_copy", "features"), self._walked, ["_copy"]
        )
        return pages.explode_features(visited_df, "scan_id", "page_no").filter(
            "properties IS NOT NULL"
        )

    def audit(self) -> DataFrame:
        """Return ``state`` and ``n_responses`` for each logged or expected URL, with its page number if it was read."""
        join_keys = list(PAGE_KEY)
        counts_df = self._responses.groupBy(*join_keys).agg(
            F.count_distinct("response_id").alias("n_responses")
        )
        incomplete_df = checkpoint(self.endings.filter("outcome != 'complete'"))
        loops_df = incomplete_df.filter("outcome = 'loop'").selectExpr(
            "scan_id", "int(n_pages - 1) AS page_no", "true AS closes_loop"
        )
        visited_df = self.pages_read.join(
            loops_df, ["scan_id", "page_no"], "left"
        ).selectExpr(
            *join_keys,
            "'read' AS state",
            "page_no",
            "n_features",
            "closes_loop IS TRUE AS closes_loop",
        )
        failed_df = incomplete_df.filter("outcome != 'loop'").selectExpr(
            *join_keys, "outcome AS state"
        )
        return counts_df.join(
            visited_df.unionByName(failed_df, allowMissingColumns=True),
            join_keys,
            "full",
        ).selectExpr(
            *join_keys,
            "coalesce(state, 'unreached') AS state",
            "coalesce(n_responses, 0) AS n_responses",
            "page_no",
            "n_features",
            "closes_loop",
        )


def load_collection(
    documents: DataFrame,
    scans: DataFrame,
    responses: DataFrame,
    dataset: str,
    project: str = DEFAULT_PROJECT,
    collection: str | None = None,
    cql2_filter: Mapping | None = None,
    shape: SearchShape | None = None,
) -> LoadResult:
    """Load the features from all scans of one collection as typed rows, and report incomplete scans.

    The output columns are ``scan_id``, ``page_no``, ``position``, the declared fields by name, and the geometry.
    If a CQL2 filter on those fields or a shape is given, only matching or intersecting features are loaded, and
    they keep their original positions. Raises :class:`~featurequery.sources.catalog.DatasetError` if the dataset's
    schema cannot be resolved, and :class:`~featurequery.functions.cql2.FilterError` if the filter is invalid.
    """
    collection = dataset if collection is None else collection
    schema = catalog.get_collection_schema(documents, project, dataset, collection)
    collection_scans = stage(
        catalog.with_defaults(scans)
        .filter((F.col("project_id") == project) & (F.col("dataset_id") == dataset))
        .filter(F.col("collection_id") == collection)
        .select("scan_id", "start_href")
    )
    collection_responses_df = lookup_join(
        responses, collection_scans, ["scan_id"], "left_semi"
    )
    scan_result = ScanResult(
        collection_scans.rows, collection_responses_df, keep_features=True, near=shape
    )
    features_df = (
        scan_result.features().filter(shape.as_second("intersects"))
        if shape
        else scan_result.features()
    )
    typed_df = features.to_typed_rows(
        features_df, schema, ["scan_id", "page_no", "position"], cql2_filter
    )
    return LoadResult(typed_df, scan_result.endings.filter("outcome != 'complete'"))


def profile_column_completeness(
    documents: DataFrame, scans: DataFrame, responses: DataFrame
) -> LoadResult:
    """Return ``spark_type``, total ``n_rows`` and castable ``n_values`` per scan and declared ``field``.

    Each scan is checked against its own collection's schema, all in one pass. Scans are rejected if their
    dataset is unknown or its catalog document is malformed.
    """
    datasets = stage(catalog.read_catalog(documents))
    enriched_df = lookup_join(
        catalog.with_defaults(scans), datasets, DATASET_KEY, "left"
    )
    reason_expr = (
        "IF(readable IS NULL, 'unknown dataset', 'unreadable document') AS reason"
    )
    rejected_df = enriched_df.filter("readable IS NOT TRUE").selectExpr(
        *scans.columns, reason_expr
    )

    scan_result = ScanResult(
        enriched_df.filter("readable"), responses, keep_features=True
    )
    fields_expr = "inline(flatten(filter(collections, listed -> listed.name = collection_id).fields))"
    fields_df = enriched_df.selectExpr("scan_id", fields_expr).filter(
        "spark_type != 'dropped'"
    )
    row_counts_df = scan_result.pages_read.groupBy("scan_id").agg(
        F.sum("n_features").alias("n_rows")
    )
    castable_counts_df = features.count_castable_values(
        scan_result.features(), "scan_id"
    )
    joined_df = fields_df.join(row_counts_df, "scan_id", "left").join(
        castable_counts_df, ["scan_id", "name"], "left"
    )
    profile_df = joined_df.selectExpr(
        "scan_id",
        "name AS field",
        "spark_type",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_fitting[spark_type], 0) AS n_values",
    )
    return LoadResult(profile_df, rejected_df)
