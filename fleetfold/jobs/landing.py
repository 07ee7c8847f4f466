"""Land the tables of all registered installations, one version per installation and table.

The registry says which installations to read and whether their entries are complete. Each attempt
writes to a folder of its own, partitioned by installation, and the landing state names the folder that
holds an installation's newest good rows. Landing again therefore replaces rows, and a table that
can't be read keeps what landed from it before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..plans.fleet import validate_registry
from ..sources.tables import TABLE_NAMES, FleetTables, read_written
from .isolation import run_together

K = "installation_id"

#: The tables of one installation's database.
SOURCE_TABLES = tuple(name for name in TABLE_NAMES if name != "installations")

STATE_SCHEMA = "landing bigint, table_name string, installation_id int, status string, rows bigint, folder string, error string"

# Tables that land at the same time.
_PARALLEL = 6

# Rows of a table for some installations, with ``installation_id``.
Source = Callable[[str, list[int]], DataFrame]


def landed_source(t: FleetTables) -> Source:
    """Installations whose rows already lie side by side in files."""
    return lambda table, ids: t.only(ids).table(table)


class Landing:
    """Landed tables and their state under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def state(self) -> DataFrame:
        """One row for each attempt to land an installation's table."""
        written = read_written(self.spark, f"{self.path}/state", STATE_SCHEMA)
        return self.spark.createDataFrame([], STATE_SCHEMA) if written is None else written

    def _land_table(self, source: Source, table: str, ids: list[int]) -> list[tuple]:
        """``table, installation, status, rows, folder, error`` after landing ``table``."""
        folders: dict[int, str] = {}

        def attempt(some: list[int]) -> None:
            folder = f"{self.path}/{table}/{uuid.uuid4().hex[:12]}"
            source(table, some).write.partitionBy(K).parquet(folder)
            folders.update(dict.fromkeys(some, folder))

        errors = run_together(attempt, ids)
        rows: dict[int, int] = {}
        for folder in set(folders.values()):
            written = read_written(self.spark, folder)
            if written is not None and K in written.columns:
                rows |= {r[K]: r["count"] for r in written.groupBy(K).count().collect()}
        return [(table, k, "failed", None, None, errors[k]) if k in errors
                else (table, k, "ok", rows.get(k, 0), folders[k], None) for k in ids]

    def run(self, registry: DataFrame, source: Source, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
        """Land ``tables`` of every enabled installation in ``registry``.

        Returns ``installation_id, table_name, status, rows``: 'ok' with the rows landed, 'failed' for
        a table that can't be read, 'rejected' for an entry whose problems are in ``rejects``.
        """
        entries = validate_registry(registry).where("enabled").collect()
        latest = self.state().agg(F.max("landing")).first()[0] or 0
        rejects = [(latest + 1, e[K], e.label, e.problems) for e in entries if not e.valid]
        if rejects:
            (self.spark.createDataFrame(rejects, f"landing bigint, {K} int, label string, problems array<string>")
             .coalesce(1).write.mode("append").parquet(f"{self.path}/rejects"))
        valid = sorted({e[K] for e in entries if e.valid})
        report = [(e[K], table, "rejected", None) for e in entries if not e.valid for table in tables]
        with ThreadPoolExecutor(_PARALLEL) as pool:
            for done in pool.map(lambda table: self._land_table(source, table, valid), tables):
                report += [(k, table, status, rows) for table, k, status, rows, _, _ in done]
                # One file at a time: a table's installations change over together.
                (self.spark.createDataFrame([(latest + 1, *row) for row in done], STATE_SCHEMA)
                 .coalesce(1).write.mode("append").parquet(f"{self.path}/state"))
        return self.spark.createDataFrame(report, f"{K} int, table_name string, status string, rows bigint")

    def read(self, table: str) -> DataFrame | None:
        """The newest good rows of every installation's ``table``, or None if none ever landed."""
        good = (self.state().where((F.col("table_name") == table) & (F.col("status") == "ok")).groupBy(K)
                .agg(F.max(F.struct("landing", "folder", "rows")).alias("newest")).where("newest.rows > 0").collect())
        parts: dict[str, list[int]] = {}
        for r in good:
            parts.setdefault(r.newest.folder, []).append(r[K])
        found = None
        for folder, ids in sorted(parts.items()):
            rows = self.spark.read.parquet(folder).where(F.col(K).isin(ids))
            found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
        return found


# ---- SQL statement of the same result ----------------------------------------------------

# Rows landed of every table of each enabled installation; incomplete registry entries are rejected.
LAND_SOURCES_SQL = """
WITH entries AS (
  SELECT id AS installation_id,
         coalesce(trim(host, E' \\t\\r\\n') <> '' AND trim("user", E' \\t\\r\\n') <> '' AND trim(password, E' \\t\\r\\n') <> ''
                  AND TRY_CAST(CASE WHEN regexp_full_match(trim(port, E' \\t\\r\\n'), '[0-9]{1,5}')
                               THEN trim(port, E' \\t\\r\\n') END AS INTEGER) BETWEEN 1 AND 65535, false) AS valid
  FROM installations WHERE connect = '1'),
counts AS (
""" + "\n  UNION ALL\n".join(f"  SELECT '{name}' AS table_name, installation_id, count(*) AS n FROM {name} GROUP BY ALL"
                            for name in SOURCE_TABLES) + """),
names AS (SELECT unnest([""" + ", ".join(f"'{name}'" for name in SOURCE_TABLES) + """]) AS table_name)
SELECT e.installation_id, t.table_name, CASE WHEN e.valid THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN e.valid THEN coalesce(c.n, 0) END AS rows
FROM entries e CROSS JOIN names t LEFT JOIN counts c USING (installation_id, table_name)
"""
