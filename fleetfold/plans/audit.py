"""Audits of the consolidation itself: how many log rows each activity-copy filter keeps,
and how activity is spread over the fleet (the skew the copy and reports must absorb)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import copyable_date, is_enabled, month_start, outside_vendor
from ..sources.tables import FleetTables
from .activity import dated_log

K = "installation_id"


def copy_filter_audit(t: FleetTables) -> DataFrame:
    """Per registered installation, distinct log rows kept by each copy filter in turn:
    above the stored cursor, dated 2020 or later, naming a displayable action, by a user
    outside the vendor organization (the last count is what a copy run would take).

    The log is first counted per ``(installation, user, action, above, dated)``, so the
    lookups join that small aggregate rather than the log.
    """
    registry = F.broadcast(t.installations.select(
        F.col("id").alias(K), is_enabled("connect").alias("enabled"), "max_ual"))
    log = t.distinct(t.log.select(K, "id", "user_id", "date", "action_id")).join(registry, K)
    above = F.coalesce(F.col("id") > F.col("max_ual"), F.lit(False))
    dated = F.coalesce(copyable_date("date"), F.lit(False))
    per_combo = log.groupBy(K, "user_id", "action_id", above.alias("above"),
                            dated.alias("dated")).agg(F.count(F.lit(1)).alias("n"))
    shown = t.actions.where(F.col("to_display") == 1).select(
        F.col(K).alias("_ak"), F.col("id").alias("_aid"), F.lit(True).alias("shown"))
    staff_ok = t.users.where(outside_vendor("organization_id")).select(
        F.col(K).alias("_uk"), F.col("id").alias("_uid"), F.lit(True).alias("user_ok"))
    flagged = (per_combo
               .join(shown, (F.col(K) == F.col("_ak")) & (F.col("action_id") == F.col("_aid")), "left")
               .join(staff_ok, (F.col(K) == F.col("_uk")) & (F.col("user_id") == F.col("_uid")), "left"))
    step1 = F.col("above")
    step2 = step1 & F.col("dated")
    step3 = step2 & F.coalesce("shown", F.lit(False))
    step4 = step3 & F.coalesce("user_ok", F.lit(False))
    counts = flagged.groupBy(K).agg(
        F.sum("n").alias("log_rows"),
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for c, name in
          ((step1, "above_cursor"), (step2, "dated_2020_on"), (step3, "displayable_action"),
           (step4, "copyable"))])
    fleet = t.installations.select(F.col("id").alias(K), is_enabled("connect").alias("enabled"),
                                   "max_ual")
    zero = F.lit(0).cast("bigint")
    out = fleet.join(counts, K, "left")
    return out.select(K, "enabled", "max_ual",
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in
                        ("log_rows", "above_cursor", "dated_2020_on", "displayable_action",
                         "copyable")])


def installation_activity_share(t: FleetTables) -> DataFrame:
    """Each installation's distinct dated actions per month and its share of the fleet's."""
    monthly = (dated_log(t).groupBy(K, month_start("date").alias("month"))
               .agg(F.count(F.lit(1)).alias("actions")))
    fleet = F.sum("actions").over(Window.partitionBy("month"))
    return (monthly.withColumn("fleet_actions", fleet)
            .withColumn("share", F.col("actions") / F.col("fleet_actions")))


COPY_FILTER_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT l.installation_id, l.id, l.user_id, l.date, l.action_id
           FROM users_actions_log l),
f AS (
  SELECT l.installation_id,
         coalesce(l.id > i.max_ual, false) AS s1,
         coalesce(l.date >= TIMESTAMP '2020-01-01 00:00:00', false) AS dated,
         EXISTS (SELECT 1 FROM users_actions a WHERE a.installation_id = l.installation_id
                 AND a.id = l.action_id AND a.to_display = 1) AS shown,
         EXISTS (SELECT 1 FROM users u WHERE u.installation_id = l.installation_id
                 AND u.id = l.user_id AND u.organization_id <> 15) AS user_ok
  FROM l JOIN installations i ON i.id = l.installation_id)
SELECT i.id AS installation_id, coalesce(i.connect = '1', false) AS enabled, i.max_ual,
       CAST(coalesce((SELECT count(*) FROM f WHERE f.installation_id = i.id), 0) AS BIGINT) AS log_rows,
       CAST(coalesce((SELECT count(*) FROM f WHERE f.installation_id = i.id AND s1), 0) AS BIGINT) AS above_cursor,
       CAST(coalesce((SELECT count(*) FROM f WHERE f.installation_id = i.id AND s1 AND dated), 0) AS BIGINT) AS dated_2020_on,
       CAST(coalesce((SELECT count(*) FROM f WHERE f.installation_id = i.id AND s1 AND dated AND shown), 0) AS BIGINT) AS displayable_action,
       CAST(coalesce((SELECT count(*) FROM f WHERE f.installation_id = i.id AND s1 AND dated AND shown AND user_ok), 0) AS BIGINT) AS copyable
FROM installations i
"""

INSTALLATION_ACTIVITY_SHARE_SQL = """
WITH m AS (SELECT installation_id, CAST(date_trunc('month', date) AS DATE) AS month,
                  count(*) AS actions
           FROM (SELECT DISTINCT installation_id, id, date FROM users_actions_log
                 WHERE date IS NOT NULL) GROUP BY 1, 2)
SELECT installation_id, month, actions,
       CAST(sum(actions) OVER (PARTITION BY month) AS BIGINT) AS fleet_actions,
       actions / sum(actions) OVER (PARTITION BY month) AS share
FROM m
"""
