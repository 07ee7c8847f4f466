"""Days whose action count departs sharply from the installation's previous four weeks.

Daily counts are small (one row per installation and calendar day), so the rolling
28-day median and median absolute deviation are computed with a window over days per
installation, from the sorted list of the previous 28 counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..sources.tables import FleetTables
from .activity import dated_log

K = "installation_id"

# Days in the baseline, and how many deviations from it make a day anomalous.
BASELINE_DAYS = 28
MAD_FACTOR = 5


def daily_counts_filled(t: FleetTables) -> DataFrame:
    """Distinct dated rows per installation and day, with 0 for empty days between the
    installation's first and last dated day."""
    counts = (dated_log(t).groupBy(K, F.to_date("date").alias("day"))
              .agg(F.count(F.lit(1)).alias("actions")))
    spans = counts.groupBy(K).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = spans.select(K, F.explode(F.sequence("_first", "_last")).alias("day"))
    return (days.join(counts, [K, "day"], "left")
            .select(K, "day", F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions")))


def _median_of_sorted(arr: F.Column, n: int) -> F.Column:
    """Median of a sorted array of ``n`` numbers (mean of the two middle ones when even)."""
    if n % 2:
        return F.element_at(arr, n // 2 + 1).cast("double")
    return (F.element_at(arr, n // 2) + F.element_at(arr, n // 2 + 1)) / 2.0


def daily_activity_anomalies(t: FleetTables, days: int = BASELINE_DAYS,
                             factor: float = MAD_FACTOR) -> DataFrame:
    daily = daily_counts_filled(t)
    order = Window.partitionBy(K).orderBy("day")
    previous = order.rowsBetween(-days, -1)
    framed = (daily.withColumn("_n", F.row_number().over(order) - 1)
              .withColumn("_prev", F.array_sort(F.collect_list("actions").over(previous)))
              .where(F.col("_n") >= days))
    baseline = _median_of_sorted(F.col("_prev"), days)
    with_base = framed.withColumn("baseline", baseline)
    deviations = F.array_sort(F.transform("_prev", lambda x: F.abs(x - F.col("baseline"))))
    with_mad = with_base.withColumn("mad", _median_of_sorted(deviations, days))
    gap = F.abs(F.col("actions") - F.col("baseline"))
    anomaly = F.when(F.col("mad") > 0, gap > F.col("mad") * factor).otherwise(
        F.col("actions") != F.col("baseline"))
    return with_mad.select(K, "day", "actions", "baseline", "mad", anomaly.alias("anomaly"))


DAILY_ACTIVITY_ANOMALIES_SQL = """
WITH c AS (SELECT installation_id, CAST(date AS DATE) AS day, count(*) AS actions
           FROM (SELECT DISTINCT installation_id, id, date FROM users_actions_log
                 WHERE date IS NOT NULL) GROUP BY 1, 2),
s AS (SELECT installation_id, min(day) AS f, max(day) AS l FROM c GROUP BY 1),
d AS (SELECT s.installation_id, CAST(g.day AS DATE) AS day
      FROM s, LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS day) g),
z AS (SELECT d.installation_id, d.day, CAST(coalesce(c.actions, 0) AS BIGINT) AS actions
      FROM d LEFT JOIN c ON c.installation_id = d.installation_id AND c.day = d.day),
w AS (SELECT *, row_number() OVER o - 1 AS n,
             list_sort(list(actions) OVER (o ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS p
      FROM z WINDOW o AS (PARTITION BY installation_id ORDER BY day)),
b AS (SELECT *, (p[14] + p[15]) / 2.0 AS baseline FROM w WHERE n >= 28),
m AS (SELECT *, list_sort(list_transform(p, lambda x: abs(x - baseline))) AS dv FROM b)
SELECT installation_id, day, actions, baseline, (dv[14] + dv[15]) / 2.0 AS mad,
       CASE WHEN (dv[14] + dv[15]) / 2.0 > 0
            THEN abs(actions - baseline) > 5 * (dv[14] + dv[15]) / 2.0
            ELSE actions <> baseline END AS anomaly
FROM m
"""
