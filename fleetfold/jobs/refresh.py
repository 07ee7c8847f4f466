"""The scheduled refresh: run the selected consolidation jobs in a fixed order and write an
audit of rows written per job and installation.

Order: single-source refreshes (action catalog, installations), then users,
organizations and the activity copy, then the fan-out query. Every job reads the landed
tables, which no job modifies, so each sees the inputs as they were at the start. An installation
that can't be read is recorded as failed and left out, and the remaining jobs still run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..sources.tables import FleetTables
from . import snapshots
from .activity_copy import AUDIT_SCHEMA, ActivityCopy
from .fanout import fan_out
from .isolation import run_together

JOB_ORDER = ("refresh_action_catalog", "refresh_installations", "consolidate_users",
             "consolidate_organizations", "activity_delta", "fan_out_query")

# Tables that a job reads of every installation.
INPUTS = {"consolidate_users": ("users",), "consolidate_organizations": ("organizations", "lookups"),
          "activity_delta": ("users_actions_log", "users_actions", "users")}

DEFAULT_JOBS = ("activity_delta", "consolidate_users", "consolidate_organizations")


def _broken(t: FleetTables, job: str, ids: list[int]) -> dict[int, str]:
    """Errors of the installations whose rows ``job`` can't read."""
    def read_all(some: list[int]) -> None:
        for name in INPUTS[job]:
            t.only(some).table(name).write.format("noop").mode("overwrite").save()
    return run_together(read_all, ids)


def full_refresh(t: FleetTables, dest: str, jobs: tuple[str, ...] = DEFAULT_JOBS,
                 catalog_source: int = 1, fan_out_sql: str | None = None,
                 at: dt.datetime | None = None) -> DataFrame:
    """Run ``jobs`` in the fixed order into ``dest``; returns the audit
    ``job, installation_id, rows, status`` (also written to ``<dest>/audit/full_refresh``).

    A job that fails for all installations together runs again on the enabled ones whose rows can be read.
    Their status is 'failed', and their errors are in ``<dest>/audit/full_refresh_errors``.
    """
    unknown = set(jobs) - set(JOB_ORDER)
    if unknown:
        raise ValueError(f"unknown jobs {sorted(unknown)}")
    spark = t.spark
    enabled = [r["installation_id"] for r in snapshots.enabled_installations(t).collect()]
    errors: list[tuple[str, int, str]] = []

    def per_installation(job: str, written: DataFrame) -> DataFrame:
        counts = {r["installation_id"]: r["n"] for r in
                  written.groupBy("installation_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        return spark.createDataFrame([(job, k, int(counts.get(k, 0)), "ok") for k in enabled],
                                     AUDIT_SCHEMA)

    def run(job: str, tables: FleetTables) -> DataFrame:
        if job == "refresh_action_catalog":
            return per_installation(job, snapshots.refresh_action_catalog(tables, dest, catalog_source))
        if job == "refresh_installations":
            written = snapshots.refresh_installations(tables, dest).count()
            return spark.createDataFrame([(job, None, written, "ok")], AUDIT_SCHEMA)
        if job == "fan_out_query":
            return per_installation(job, fan_out(tables, fan_out_sql, dest, at).answers)
        if job == "activity_delta":
            return ActivityCopy(tables, dest).run()[1]
        return getattr(snapshots, job)(tables, dest)[1]

    def failed(job: str, found: dict[int, str]) -> list[tuple]:
        errors.extend((job, k, error) for k, error in found.items())
        return [(job, k, 0, "failed") for k in found]

    rows: list[tuple] = []
    for job in (j for j in JOB_ORDER if j in jobs and (j != "fan_out_query" or fan_out_sql)):
        try:
            rows += run(job, t).collect()  # registry-sized
        except Exception as error:  # one job's failure does not stop the others
            broken = _broken(t, job, enabled) if job in INPUTS else {}
            healthy = [k for k in enabled if k not in broken]
            try:
                if job not in INPUTS or not healthy:
                    raise error
                rows += run(job, t.only(healthy)).collect()
                rows += failed(job, broken)
            except Exception as again:
                rows += failed(job, {k: broken.get(k, str(again)) for k in enabled})
    if errors:
        (spark.createDataFrame(errors, "job string, installation_id int, error string").coalesce(1)
         .write.mode("append").parquet(f"{dest}/audit/full_refresh_errors"))
    audit = spark.createDataFrame(rows, AUDIT_SCHEMA)
    audit.coalesce(1).write.mode("append").parquet(f"{dest}/audit/full_refresh")
    return audit


# ---- SQL statements of the same results --------------------------------------------------

_DELTA = """
SELECT DISTINCT l.id, l.installation_id
FROM users_actions_log l JOIN installations i ON i.id = l.installation_id
WHERE i.connect = '1' AND i.max_ual IS NOT NULL AND l.id > i.max_ual
  AND l.date >= TIMESTAMP '2020-01-01 00:00:00'
  AND EXISTS (SELECT 1 FROM users_actions a WHERE a.installation_id = l.installation_id
              AND a.id = l.action_id AND a.to_display = 1)
  AND EXISTS (SELECT 1 FROM users u WHERE u.installation_id = l.installation_id
              AND u.id = l.user_id AND u.organization_id <> 15)
"""

# The audit of a default refresh: activity copy, users and organizations per installation.
FULL_REFRESH_SQL = f"""
WITH e AS (SELECT id, max_ual FROM installations WHERE connect = '1'),
d AS ({_DELTA})
SELECT 'consolidate_users' AS job, e.id AS installation_id,
       CAST((SELECT count(*) FROM users u WHERE u.installation_id = e.id) AS BIGINT) AS rows,
       'ok' AS status
FROM e
UNION ALL
SELECT 'consolidate_organizations', e.id,
       CAST((SELECT count(*) FROM organizations o JOIN lookups c
             ON c.installation_id = o.installation_id AND c.lookup = 'countries'
             AND c.id = o.country_id WHERE o.installation_id = e.id) AS BIGINT), 'ok'
FROM e
UNION ALL
SELECT 'activity_delta', e.id,
       CAST((SELECT count(*) FROM d WHERE d.installation_id = e.id) AS BIGINT),
       CASE WHEN e.max_ual IS NULL THEN 'skipped_no_cursor' ELSE 'ok' END
FROM e
"""
