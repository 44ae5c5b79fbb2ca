"""Deduplicate shapes so that a join processes each group of duplicates only once."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import checkpoint, stage


class DuplicateGroups:
    """A layer's rows grouped by geometry and the ``same`` columns. The lowest id marks each group's canonical row.

    Only digests are shuffled to find the groups. ``rows`` holds every row with its canonical id (``original``)
    and group size (``n_copies``).
    """

    def __init__(self, shapes: DataFrame, id_column: str, same: Sequence[str] = ()):
        hashed = checkpoint(shapes.withColumn("_digest", F.expr(fingerprint(*same))))
        groups = hashed.groupBy("_digest").agg(
            F.min(id_column).alias("_lowest"), F.count("*").alias("_count")
        )
        self._id_column = id_column
        self._copied = stage(groups.filter("_count > 1"))
        self.rows = lookup_join(hashed, self._copied, ["_digest"], "left").selectExpr(
            "* EXCEPT (_digest, _lowest, _count)",
            f"coalesce(_lowest, {id_column}) AS original",
            "coalesce(_count, 1) AS n_copies",
        )

    def originals(self, *columns: str) -> DataFrame:
        """Return each canonical row's id, the given columns (which may include ``n_copies``) and ``geometry``."""
        return self.rows.filter(f"{self._id_column} = original").select(
            self._id_column, *columns, "geometry"
        )

    def spread(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join every row to the results computed for its canonical row."""
        return lookup_join(
            self.rows,
            stage(results.withColumnRenamed(self._id_column, "original")),
            ["original"],
            how,
        )

    def passed_on(self, results: DataFrame) -> DataFrame:
        """Return canonical rows' results under their duplicates' ids. Results of unique shapes are never shuffled."""
        duplicated_ids = replace(
            self._copied,
            rows=self._copied.rows.select(F.col("_lowest").alias(self._id_column)),
        )
        propagated = self.spread(
            lookup_join(results, duplicated_ids, [self._id_column], "left_semi"),
            "inner",
        )
        return propagated.filter(f"{self._id_column} IS DISTINCT FROM original").select(
            *results.columns
        )


def fingerprint(*columns: str) -> str:
    """Build SQL for a deduplication key: the SHA-256 digest of the geometry and ``columns``."""
    return f"unhex(sha2(to_json(struct({', '.join(['geometry.members', *columns])})), 256))"
