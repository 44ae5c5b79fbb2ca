"""Versioned outputs that are overwritten or appended to atomically, without deleting data.

Each write goes to a new numbered subfolder and becomes visible only once its commit marker exists. If a job
fails midway, readers still see the previous state. Superseded subfolders remain until their owner removes them.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMITTED = "_COMMITTED"


class VersionedFolder:
    """A folder of versioned outputs on any file system that Spark can write to. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self._folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def newest_first(
        self, version_filter: Callable[[int], bool] = lambda version: True
    ) -> Iterator[str]:
        """Yield committed version folders, newest first, lazily applying ``version_filter`` to each version number."""
        for folder in reversed(self._attempts()):
            if version_filter(parse_version_number(folder)) and self._files.exists(
                self._path(folder, _COMMITTED)
            ):
                yield folder

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        for folder in self.newest_first():
            return folder
        raise FileNotFoundError(f"Nothing has been written to {self._folder} yet.")

    @contextmanager
    def writing(self, suffix: str = "") -> Iterator[str]:
        """Yield a new version path ending in ``suffix``, and commit it if the block succeeds."""
        existing_folders = self._attempts()
        next_version = (
            parse_version_number(existing_folders[-1]) + 1 if existing_folders else 1
        )
        folder = f"{self._folder}/v{next_version:09d}{suffix}"
        yield folder
        self._files.create(self._path(folder, _COMMITTED), False).close()

    def bytes_in(self, folder: str) -> int:
        return self._files.getContentSummary(self._path(folder)).getLength()

    def _attempts(self) -> list[str]:
        if not self._files.exists(self._path(self._folder)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(self._folder))
        )
        return sorted(
            f"{self._folder}/{name}" for name in names if re.match(r"v\d{9}", name)
        )


def parse_version_number(version_path: str) -> int:
    return int(version_path.rpartition("/v")[2][:9])


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet data from the given folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else spark.createDataFrame([], schema).limit(0)
    )
