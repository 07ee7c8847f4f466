"""Tables whose files are replaced behind their readers.

A replacement is written to a folder of its own. One small file then names the folder as the next
version, so a reader sees either the old rows or the new ones, and a job that stops midway leaves the
old ones in place. Folders of earlier versions stay until the storage expires them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from .tables import read_written

VERSION_SCHEMA = "version bigint, folder string"


class VersionedTable:
    """A table at ``path`` that is read through its newest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> tuple[int, str | None]:
        """Number and folder of the newest version; 0 and None before the first."""
        versions = read_written(self.spark, f"{self.path}/versions", VERSION_SCHEMA)
        newest = None if versions is None else versions.agg(F.max(F.struct("version", "folder"))).first()[0]
        return (newest.version, newest.folder) if newest else (0, None)

    def publish(self, folder: str) -> None:
        """Make the files in ``folder`` the table."""
        version = self.current()[0] + 1
        (self.spark.createDataFrame([(version, folder)], VERSION_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions"))

    def replace(self, rows: DataFrame, *partitions: str) -> DataFrame:
        """Replace the table by ``rows``, which may come from it, and return it read back."""
        folder = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partitions).parquet(folder)
        self.publish(folder)
        return self.read()

    def read(self) -> DataFrame | None:
        """The table's rows, or None before its first version."""
        folder = self.current()[1]
        return None if folder is None else self.spark.read.parquet(folder)
