"""A Parquet table that supports batch upserts and exposes one current row per key."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurequery.plans.joins import lookup_join
from featurequery.plans.staging import stage
from featurequery.sources.versions import (
    VersionedFolder,
    parse_version_number,
    read_folders,
)

# A delta folder's name may also include the oldest version compacted into it.
_WHOLE = "-whole"
_CHANGES = "-changes"
_SINCE = "-since-"


class KeyedTable:
    """An upsert table that uses ``deduplicate`` to reduce rows of its schema to one current row per key.

    ``deduplicate`` must be insensitive to row order and duplicates. Merges are then idempotent and
    order-independent, so an interrupted merge can simply be retried.

    Tables up to ``rewrite_bytes`` are fully rewritten on each merge. Larger tables keep their base snapshot
    until pending deltas reach a quarter of its size. Until then, older deltas are compacted once newer ones
    match them in total size, which limits both the folder count and write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
        rewrite_bytes: int = 256 << 20,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = keys
        self._resolve = deduplicate
        self._versions = VersionedFolder(spark, folder)
        self._rewrite_bytes = rewrite_bytes

    def read(self) -> DataFrame:
        """Return the current rows (empty before the first merge), deduplicating only keys with pending deltas."""
        folders = self._live_folders()
        base_df = read_folders(self._spark, folders[-1:], self._schema)
        if len(folders) <= 1:
            return base_df
        delta_df = read_folders(self._spark, folders[:-1], self._schema)
        key_col = F.struct(*self._keys).alias("_key")
        keyed_df = base_df.select("*", key_col)
        delta_keys = stage(delta_df.select(key_col).distinct())
        changed_df, unchanged_df = (
            lookup_join(keyed_df, delta_keys, ["_key"], how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.drop("_key").unionByName(
            self._resolve(changed_df.drop("_key").unionByName(delta_df))
        )

    def merge(self, batch_df: DataFrame) -> None:
        folders_to_compact, suffix = self._to_absorb(self._live_folders())
        if folders_to_compact:
            batch_df = read_folders(
                batch_df.sparkSession, folders_to_compact, self._schema
            ).unionByName(batch_df)
        with self._versions.writing(suffix) as folder:
            self._resolve(batch_df).write.parquet(folder)

    def _live_folders(self) -> list[str]:
        """Return the pending delta folders, newest first, followed by their base snapshot."""
        folders = []
        for folder in self._versions.newest_first(
            lambda version: not folders or version < _parse_oldest_version(folders[-1])
        ):
            folders.append(folder)
            if folder.endswith(_WHOLE):
                break
        return folders

    def _to_absorb(self, folders: list[str]) -> tuple[list[str], str]:
        """Return the folders to compact with the next batch, and the suffix for the output folder."""
        *delta_sizes, base_size = [
            self._versions.bytes_in(folder) for folder in folders
        ] or [0]
        if base_size <= max(self._rewrite_bytes, 4 * sum(delta_sizes)):
            return folders, _WHOLE
        cumulative_sizes = list(accumulate(delta_sizes, initial=0))
        count = max(
            (
                i + 1
                for i, size in enumerate(delta_sizes)
                if size <= cumulative_sizes[i]
            ),
            default=0,
        )
        return folders[:count], _CHANGES + (
            f"{_SINCE}{_parse_oldest_version(folders[count - 1])}" if count else ""
        )


def _parse_oldest_version(folder: str) -> int:
    return int(
        folder.rpartition("/")[2].partition(_SINCE)[2] or parse_version_number(folder)
    )
