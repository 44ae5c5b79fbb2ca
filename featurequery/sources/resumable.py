"""A paginated load that can resume after any interruption without losing or duplicating features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.functions import jsontext
from featurequery.functions.geometry import GEOMETRY_DDL
from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage
from featurequery.sources.pages import PAGE_KEY
from featurequery.sources.scans import ScanResult
from featurequery.sources.versions import VersionedFolder, read_folders

_PROGRESS_DDL = "scan_id BIGINT, page_no INT, href STRING, next_href STRING, run INT"
_FEATURES_DDL = f"scan_id BIGINT, page_no INT, position INT, properties STRING, geometry {GEOMETRY_DDL}"


class ResumableLoad:
    """An incremental load with all state in one folder. Each run atomically commits its features and page list."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._runs = VersionedFolder(spark, folder)

    def progress(self) -> DataFrame:
        """Return every stored page, including empty ones, with its ``next_href`` and the ``run`` that stored it."""
        return read_folders(
            self._spark,
            [f"{path}/pages" for path in self._runs.newest_first()],
            _PROGRESS_DDL,
        )

    def features(self) -> DataFrame:
        """Return the stored features, keyed by scan, page and position, with ``properties`` as a JSON string."""
        return read_folders(
            self._spark,
            [f"{path}/features" for path in self._runs.newest_first()],
            _FEATURES_DDL,
        )

    def run(self, scans: DataFrame, responses: DataFrame) -> None:
        """Advance each unfinished scan as far as the available responses allow, without decoding stored pages again."""
        n_previous_runs = len(list(self._runs.newest_first()))
        progress_df = self.progress()
        offsets_df = progress_df.groupBy("scan_id").agg(
            F.count("*").alias("n_stored"),
            F.max_by("next_href", "page_no").alias("href"),
        )
        resume_points_df = scans.join(offsets_df, "scan_id", "left").selectExpr(
            "scan_id",
            "IF(n_stored IS NULL, start_href, href) AS start_href",
            "coalesce(n_stored, 0) AS n_stored",
        )
        pending_scans = stage(resume_points_df.filter("start_href IS NOT NULL"))
        if n_previous_runs:
            responses = lookup_join(responses, pending_scans, ["scan_id"], "left_semi")
            responses = lookup_join(
                responses, stage(progress_df.select(*PAGE_KEY)), PAGE_KEY, "left_anti"
            )
        scan_result = ScanResult(pending_scans.rows, responses, keep_features=True)
        if n_previous_runs and scan_result.pages_read.isEmpty():
            return

        def offset_page_numbers(df: DataFrame, *columns: str) -> DataFrame:
            joined_df = lookup_join(df, pending_scans, ["scan_id"])
            return joined_df.selectExpr(
                "scan_id", "int(n_stored + page_no) AS page_no", *columns
            )

        features_df = offset_page_numbers(
            scan_result.features(),
            "position",
            f"{jsontext.untag_scalars('properties')} AS properties",
            "geometry",
        )
        pages_df = offset_page_numbers(
            scan_result.pages_read, "href", "next_href", f"{n_previous_runs + 1} AS run"
        )
        with self._runs.writing() as run_path:
            features_df.write.parquet(f"{run_path}/features")
            pages_df.write.parquet(f"{run_path}/pages")
