"""Versioned output directories with atomic commits.

Nothing is ever overwritten or deleted. Each run writes a new numbered subdirectory and then a commit
marker, so readers see either the previous version or the complete new one. Partial output from an
interrupted run is never read.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Commit markers are stored next to the version directories, so one listing finds all committed versions.
_COMMIT_MARKER_PATTERN = re.compile(r"_(v(\d{10})-[0-9a-f]{8})\.finished")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's files and subdirectories, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid a Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return (
        f",{listing[1:-1]}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
        if len(paths)
        else []
    )


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of numbered versions on any Hadoop file system. Assumes a single writer at a time."""

    spark: SparkSession
    folder: str

    def paths(self, first: int = 0, last: int | None = None) -> list[str]:
        """Return the paths of committed versions from `first` to `last` inclusive, newest first."""
        committed = self.finished().items()
        return [
            path
            for version, path in committed
            if first <= version and (last is None or version <= last)
        ]

    def has(self, version: int) -> bool:
        return bool(self.paths(version, version))

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self.finished(), default=-1)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for path in self.paths():
            return path
        raise FileNotFoundError(f"{self.folder} holds no finished output")

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an exception."""
        if version is None:
            version = self.last_number() + 1
        dir_name = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{dir_name}"
        fs, marker_path = _get_filesystem_and_path(
            self.spark, f"{self.folder}/_{dir_name}.finished"
        )
        fs.create(marker_path, False).close()

    def finished(self) -> dict[int, str]:
        """Map each committed version number to its path, newest first."""
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                sorted(list_directory(self.spark, self.folder), reverse=True),
            ),
        )
        return {int(marker[2]): f"{self.folder}/{marker[1]}" for marker in markers}


def read_parquet_parts(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if `paths` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
