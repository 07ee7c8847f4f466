"""Versioned copy cursors, stored apart from the registry.

A cursor is the highest log id of an installation already considered for copying. Parquet
has no in-place update, and overwriting a table that the same plan reads would delete its
input, so every change appends a new version folder (``version=N``). Readers take the
highest version; older versions stay readable. A version also names the run of the activity
copy whose rows it adds, per installation, and the first version whose runs still count: together
they say which runs make up the consolidated log. A version holds one row per registered
installation, so collecting it to the driver is bounded by the size of the registry.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..sources.tables import read_written

STATE_SCHEMA = T.StructType([
    T.StructField("installation_id", T.IntegerType()),
    T.StructField("max_ual", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("since", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("version", T.LongType()),
])


class CursorStore:
    """Append-only versions of ``(installation_id, max_ual)`` under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Remembered after the first read (one writer): the newest version and its cursor and ``since`` by installation.
        self._version: int | None = None
        self._newest: dict[int, tuple[int | None, int]] | None = None

    def _all(self) -> DataFrame | None:
        return read_written(self.spark, self.path, STATE_SCHEMA)

    def latest_version(self) -> int | None:
        if self._version is not None:
            return self._version
        df = self._all()
        if df is None:
            return None
        row = df.agg(F.max("version").alias("v")).first()
        self._version = None if row is None or row["v"] is None else int(row["v"])
        return self._version

    def read(self, version: int | None = None) -> DataFrame | None:
        """Cursors of one version (the newest by default): ``installation_id, max_ual``."""
        df = self._all()
        if df is None:
            return None
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return df.where(F.col("version") == v).select("installation_id", "max_ual")

    def cursors(self) -> dict[int, int | None]:
        """The newest cursors as a dict (bounded by the number of installations)."""
        return {k: cursor for k, (cursor, _) in self._state().items()}

    def _state(self) -> dict[int, tuple[int | None, int]]:
        if self._newest is None:
            version = self.latest_version()
            if version is None:
                return {}
            rows = self._all().where(F.col("version") == version).collect()
            self._newest = {r["installation_id"]: (r["max_ual"], r["since"]) for r in rows}
        return self._newest

    def publish(self, cursors: dict[int, int | None], run: str | None = None,
                copied: Collection[int] = (), restart: bool = False) -> int:
        """Write ``cursors`` as the next version and return its number. ``run`` holds new rows of
        the installations in ``copied``; with ``restart`` it replaces all their earlier runs."""
        current = self.latest_version()
        version = 0 if current is None else current + 1
        since = {k: first for k, (_, first) in self._state().items()}
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(int(k), None if v is None else int(v), run if k in copied else None,
                 version if restart and k in copied else since.get(k, 0), now, version)
                for k, v in sorted(cursors.items())]
        (self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
         .write.mode("append").partitionBy("version").parquet(self.path))
        self._version, self._newest = version, {r[0]: (r[1], r[3]) for r in rows}
        return version

    def runs(self) -> DataFrame | None:
        """``installation_id, run`` of the runs that make up the consolidated log."""
        state = self._all()
        if state is None:
            return None
        start = state.groupBy("installation_id").agg(F.max("since").alias("_start"))
        return (state.where(F.col("run").isNotNull()).join(start, "installation_id")
                .where(F.col("version") >= F.col("_start")).select("installation_id", "run"))

    def seed(self, installations: DataFrame) -> int:
        """First version, taken from the registry's stored cursors (nulls kept)."""
        rows = (installations.where(F.col("id").isNotNull())
                .select(F.col("id").alias("k"), "max_ual").collect())
        return self.publish({r["k"]: r["max_ual"] for r in rows})

    def ensure(self, installations: DataFrame) -> None:
        """Start from the registry's cursors, and take in those of installations that were
        registered, or given a cursor, since. A cursor already stored is never changed."""
        if self.latest_version() is None:
            self.seed(installations)
            return
        stored = self.cursors()
        rows = (installations.where(F.col("id").isNotNull() & F.col("max_ual").isNotNull())
                .select(F.col("id").alias("k"), "max_ual").collect())
        added = {r["k"]: r["max_ual"] for r in rows if stored.get(r["k"]) is None}
        if added:
            self.publish({**stored, **added})
