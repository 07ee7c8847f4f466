"""Appending to, mending and compacting a consolidated log that was filled by runs of any kind.

Its rows are ``installation_id, run_id, id, user_id, date, action_id``. Stopped runs, repeated runs and
late corrections leave it with rows that are missing, repeated or out of date, so nothing here trusts
the saved cursors alone: rows are compared by installation and id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import copyable_date
from ..operators.dedupe import gather
from ..schemas import COPIED_COLUMNS
from ..session import new_run_dir
from ..sources.tables import FleetTables, read_written
from ..sources.versions import VersionedTable
from .activity_copy import ActivityCopy, Bounds, copyable_activity

K = "installation_id"
KEY = [K, "id"]
VALUES = ("user_id", "date", "action_id")
LOG_COLUMNS = [K, "run_id", "id", *VALUES]


class DestinationAppend(ActivityCopy):
    """Append new activity to a destination that may hold some of it already.

    Rows are appended before the cursors move, and rows that the destination holds are left out. So a
    run that was stopped at any point, even with half of its files visible, is completed by the next.
    ``existing`` holds the destination's rows from before this job's first run, ``saved`` its cursors.
    """

    job_name = "append_to_destination"

    def __init__(self, tables: FleetTables, dest: str, existing: DataFrame, saved: DataFrame):
        super().__init__(tables, dest)
        self.existing = existing.select(*LOG_COLUMNS)
        self.saved_cursors = saved.select(F.col(K).alias("id"), "max_ual")
        self.appended_path = f"{self.dest}/consolidated_log"

    def destination(self) -> DataFrame:
        """All rows at the destination."""
        appended = read_written(self.spark, self.appended_path)
        return self.existing if appended is None else self.existing.unionByName(appended)

    def missing(self, bounds: list[Bounds]) -> DataFrame:
        """Rows within ``bounds`` that belong at the destination and aren't there, under any run."""
        live = [b.installation_id for b in bounds if b.hi is not None and b.hi > b.lo]
        present = self.destination().select(*KEY)
        if live:  # only ids above the cursors can be among the new rows
            present = present.where(F.col(K).isin(live) & (F.col("id") > min(b.lo for b in bounds)))
        return self.rows_to_copy(bounds).join(present, KEY, "left_anti")

    def append(self, bounds: list[Bounds]) -> int:
        """Append the missing rows under the next run number, and return that."""
        run = (self.destination().agg(F.max("run_id")).first()[0] or 0) + 1
        rows = self.missing(bounds).withColumn("run_id", F.lit(run).cast("bigint"))
        rows.select(*LOG_COLUMNS).write.mode("append").parquet(self.appended_path)
        return run

    def run(self) -> tuple[DataFrame, DataFrame]:
        """One run; returns the rows it appended, and the rows per installation."""
        plan = self.plan()
        run = self.append(plan.bounds)
        appended = self.spark.read.parquet(self.appended_path).where(F.col("run_id") == run).select(*COPIED_COLUMNS)
        audit = self.audit(plan, appended)
        self.record(audit)
        self.publish(plan.bounds)
        return appended, audit


def compared_log(log: DataFrame, copies: DataFrame, cursors: DataFrame, only_saved: bool) -> DataFrame:
    """Source rows and copies side by side, one row per installation and id, in one shuffle.

    ``n`` is the number of copies, ``run_id`` their highest run, ``known`` whether there is a source row,
    ``changed`` whether a copy differs from it. The values are those of the source row, or else of the
    last copy. ``max_ual`` is the saved cursor; with ``only_saved`` ids above it are left out.
    """
    saved = F.broadcast(cursors.where(F.col("max_ual").isNotNull()).select(K, "max_ual"))
    both = (log.select(*KEY, *VALUES, F.lit(None).cast("bigint").alias("run_id"), F.lit(0).alias("copy"))
            .unionByName(copies.select(*KEY, *VALUES, "run_id", F.lit(1).alias("copy"))).join(saved, K, "left"))
    if only_saved:
        both = both.where(F.col("id") <= F.col("max_ual"))
    both = gather(both, KEY, log.count() + copies.count())
    source, copy = F.col("copy") == 0, F.col("copy") == 1
    sides = [f(F.when(side, F.col(c))).alias(f"_{name}_{c}") for c in VALUES
             for name, f, side in (("source", F.max, source), ("low", F.min, copy), ("high", F.max, copy), ("n", F.count, copy))]
    last = [F.max_by(F.when(copy, F.col(c)), F.col("run_id")).alias(f"_last_{c}") for c in VALUES]
    sums = both.groupBy(*KEY, "max_ual").agg(F.sum("copy").alias("n"), F.max("run_id").alias("run_id"),
                                             F.bool_or(source).alias("known"), *sides, *last)

    def differs(c: str):
        same = (F.col(f"_n_{c}") == F.col("n")) & (F.col(f"_low_{c}") == F.col(f"_source_{c}")) & (
            F.col(f"_high_{c}") == F.col(f"_source_{c}"))
        return ~F.when(F.col(f"_source_{c}").isNull(), F.col(f"_n_{c}") == 0).otherwise(F.coalesce(same, F.lit(False)))

    changed = F.col("known") & (F.col("n") > 0) & (differs("user_id") | differs("date") | differs("action_id"))
    values = [F.when(F.col("known"), F.col(f"_source_{c}")).otherwise(F.col(f"_last_{c}")).alias(c) for c in VALUES]
    return sums.select(*KEY, "max_ual", "n", "run_id", "known", changed.alias("changed"), *values)


def _overdue() -> F.Column:
    """Never copied, though the cursor has passed it and its date qualifies."""
    return (F.col("n") == 0) & (F.col("id") <= F.col("max_ual")) & copyable_date("date")


def reconcile_log(t: FleetTables, copies: DataFrame, cursors: DataFrame, dest: str) -> DataFrame:
    """Every problem of the consolidated log up to the saved cursors: ``installation_id, id, problem,
    copies``. A row can be 'missing', 'repeated', 'changed' or 'unknown' to the source; it can have
    several problems. Rows at odds are few; they are kept in ``<dest>/suspects`` before the rest is checked."""
    suspect = _overdue() | (F.col("n") > 1) | F.col("changed") | ~F.col("known")
    compared_log(t.log, copies, cursors, True).where(suspect).write.parquet(f"{dest}/suspects")
    suspects = t.spark.read.parquet(f"{dest}/suspects")
    missing = copyable_activity(suspects.where("n = 0"), t).withColumn("problem", F.lit("missing"))
    kinds = F.array_compact(F.array(F.when(F.col("n") > 1, "repeated"), F.when(F.col("changed"), "changed"),
                                    F.when(~F.col("known"), "unknown")))
    present = suspects.where("n > 0").withColumn("problem", F.explode(kinds))
    return missing.unionByName(present).select(*KEY, "problem", F.col("n").cast("bigint").alias("copies"))


def repair_log(t: FleetTables, copies: DataFrame, cursors: DataFrame, table: VersionedTable) -> DataFrame:
    """Replace the consolidated log in ``table`` by a mended one, with one row per installation and id.

    Missing rows come in under a new run, repeated ones are merged under their last run, corrections are
    taken over, and rows that the source has lost stay. The old log is read until the new one is complete.
    """
    folder = new_run_dir(t.spark, "repair-log")
    compared_log(t.log, copies, cursors, False).where(_overdue() | (F.col("n") > 0)).write.parquet(f"{folder}/compared")
    compared = t.spark.read.parquet(f"{folder}/compared")
    run = (compared.agg(F.max("run_id")).first()[0] or 0) + 1
    missing = copyable_activity(compared.where("n = 0"), t).withColumn("run_id", F.lit(run).cast("bigint"))
    mended = compared.where("n > 0").unionByName(missing).select(*LOG_COLUMNS)
    return table.replace(mended, K).select(*LOG_COLUMNS)


#: Rows of the log in one file, about 128 MB.
ROWS_PER_FILE = 8_000_000


def compact_log(table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the log in ``table`` into as few files per installation as ``rows_per_file`` allows.

    Each file holds a range of ids, in order, so that a reader of new ids skips the others. No row changes,
    and readers see the old files until the new ones are complete.
    """
    rows = table.read()
    sizes = F.broadcast(rows.groupBy(K).agg(
        F.min("id").alias("_low"), (F.max("id") - F.min("id") + 1).alias("_span"),
        F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files")))
    place = F.floor((F.col("id") - F.col("_low")).cast("double") / F.col("_span") * F.col("_files"))
    packed = (rows.join(sizes, K).withColumn("_file", place).repartition(K, "_file")
              .sortWithinPartitions(K, "_file", "id").select(*rows.columns))
    return table.replace(packed, K).select(*rows.columns)


# ---- SQL statements of the same results --------------------------------------------------

_QUALIFIES = """
l.date >= TIMESTAMP '2020-01-01 00:00:00'
  AND EXISTS (SELECT 1 FROM users_actions a WHERE a.installation_id = l.installation_id
              AND a.id = l.action_id AND a.to_display = 1)
  AND EXISTS (SELECT 1 FROM users u WHERE u.installation_id = l.installation_id
              AND u.id = l.user_id AND u.organization_id <> 15)
"""

# Qualifying rows above the saved cursors that the destination lacks.
APPEND_TO_DESTINATION_SQL = f"""
SELECT DISTINCT l.id, l.user_id, l.date, l.action_id, l.installation_id
FROM users_actions_log l
JOIN installations i ON i.id = l.installation_id AND i.connect = '1'
JOIN copy_cursors c ON c.installation_id = l.installation_id AND l.id > c.max_ual
WHERE {_QUALIFIES}
  AND NOT EXISTS (SELECT 1 FROM consolidated_log d WHERE d.installation_id = l.installation_id AND d.id = l.id)
"""

# Rows of the consolidated log at odds with the sources, up to the saved cursors.
RECONCILE_CONSOLIDATED_LOG_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM users_actions_log),
copies AS (SELECT d.* FROM consolidated_log d JOIN copy_cursors c ON c.installation_id = d.installation_id AND d.id <= c.max_ual),
counted AS (SELECT installation_id, id, count(*) AS copies FROM copies GROUP BY ALL)
SELECT l.installation_id, l.id, 'missing' AS problem, CAST(0 AS BIGINT) AS copies
FROM l JOIN copy_cursors c ON c.installation_id = l.installation_id AND l.id <= c.max_ual
WHERE {_QUALIFIES} AND NOT EXISTS (SELECT 1 FROM counted d WHERE d.installation_id = l.installation_id AND d.id = l.id)
UNION ALL SELECT installation_id, id, 'repeated', copies FROM counted WHERE copies > 1
UNION ALL SELECT installation_id, id, 'unknown', copies FROM counted ANTI JOIN l USING (installation_id, id)
UNION ALL SELECT installation_id, id, 'changed', copies FROM counted WHERE (installation_id, id) IN (
  SELECT (d.installation_id, d.id) FROM copies d JOIN l USING (installation_id, id)
  WHERE d.user_id IS DISTINCT FROM l.user_id OR d.date IS DISTINCT FROM l.date OR d.action_id IS DISTINCT FROM l.action_id)
"""

# The mended log: sources where known, else the last copy, and the rows that copy runs missed.
REPAIR_CONSOLIDATED_LOG_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM users_actions_log),
last AS (SELECT DISTINCT installation_id, id, run_id, user_id, date, action_id FROM consolidated_log
         QUALIFY run_id = max(run_id) OVER (PARTITION BY installation_id, id))
SELECT installation_id, last.run_id, id,
       CASE WHEN l.id IS NULL THEN last.user_id ELSE l.user_id END AS user_id,
       CASE WHEN l.id IS NULL THEN last.date ELSE l.date END AS date,
       CASE WHEN l.id IS NULL THEN last.action_id ELSE l.action_id END AS action_id
FROM last LEFT JOIN l USING (installation_id, id)
UNION ALL
SELECT l.installation_id, (SELECT coalesce(max(run_id), 0) + 1 FROM consolidated_log), l.id, l.user_id, l.date, l.action_id
FROM l JOIN copy_cursors c ON c.installation_id = l.installation_id AND l.id <= c.max_ual
WHERE {_QUALIFIES} AND NOT EXISTS (SELECT 1 FROM last d WHERE d.installation_id = l.installation_id AND d.id = l.id)
"""
