"""Maintenance jobs: cursor advance, the deduplicated log, registry rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..operators.dedupe import distinct_by_span
from ..sources.tables import FleetTables
from .activity_copy import ActivityCopy

K = "installation_id"


def advance_cursors(t: FleetTables, dest: str) -> DataFrame:
    """Publish a new cursor version: each enabled installation with a cursor moves to the
    greater of its cursor and its highest log id (all rows count); others keep theirs.
    Returns ``id, name, max_ual`` of the new version; the old one stays readable."""
    job = ActivityCopy(t, dest)
    plan = job.plan()
    job.publish(plan.bounds)
    state = job.store.read().withColumnRenamed("installation_id", "id")
    return t.installations.select("id", "name").join(state, "id", "left")


def write_deduplicated_log(t: FleetTables, dest: str) -> tuple[DataFrame, DataFrame]:
    """Write the log without landing repeats to ``<dest>/users_actions_log_clean``
    (partitioned by installation) and the rows removed per installation to
    ``<dest>/users_actions_log_removed``; returns both, read back."""
    clean = distinct_by_span(t.log.select(K, "id", "user_id", "date", "action_id"), t.log_rows)
    clean.write.mode("overwrite").partitionBy(K).parquet(f"{dest}/users_actions_log_clean")
    written = t.spark.read.parquet(f"{dest}/users_actions_log_clean").select(K, "id", "user_id", "date", "action_id")
    rows_in = t.log.groupBy(K).agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = written.groupBy(K).agg(F.count(F.lit(1)).alias("rows_out"))
    (rows_in.join(rows_out, K).withColumn("removed", F.col("rows_in") - F.col("rows_out"))
     .write.mode("overwrite").parquet(f"{dest}/users_actions_log_removed"))
    return written, t.spark.read.parquet(f"{dest}/users_actions_log_removed")


def write_rejects(checked: DataFrame, dest: str) -> DataFrame:
    """Write the invalid entries of a validated registry, with their problems, to
    ``<dest>/registry_rejects``; returns all entries."""
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{dest}/registry_rejects")
    return checked


# ---- SQL statements of the same results --------------------------------------------------

# Cursors after one copy run: enabled installations with a cursor move up to their
# highest log id (never down); all others keep their stored value.
CURSOR_ADVANCE_SQL = """
SELECT i.id, i.name,
       CASE WHEN i.connect = '1' AND i.max_ual IS NOT NULL AND h.hi IS NOT NULL
            THEN greatest(i.max_ual, h.hi) ELSE i.max_ual END AS max_ual
FROM installations i
LEFT JOIN (SELECT installation_id, max(id) AS hi FROM users_actions_log GROUP BY 1) h
       ON h.installation_id = i.id
"""
