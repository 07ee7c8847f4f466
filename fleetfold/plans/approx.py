"""Approximate reports that stay cheap over the whole fleet history, and a reproducible
audit sample.

* Distinct users per month use a theta sketch per group: exact while a group has fewer
  distinct users than the sketch's nominal size, and within a fraction of a percent
  beyond it. Partial sketches merge across tasks, so no group is shuffled row by row.
* Quantiles of actions per user use Spark's approximate percentile with a fine accuracy.
* Heavy-hitter actions use a frequent-items sketch (``approx_top_k``) of bounded size per
  installation, merged across tasks.
* The audit sample keeps a row when a seeded hash of its key falls in the sample's share
  of the hash range: the same seed gives the same sample on any cluster layout, and copies
  of a row share their key, so the sample is drawn before removing repeats.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import month_start
from ..sources.tables import FleetTables
from .activity import dated_log

K = "installation_id"

# log2 of the theta sketch's nominal entries: exact below 16384 distinct users per group.
THETA_LG_ENTRIES = 14


def approx_distinct_users_monthly(t: FleetTables, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct users and exact distinct actions per installation and month."""
    return dated_log(t).groupBy(K, month_start("date").alias("month")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_entries)).cast("bigint")
        .alias("est_active_users"),
        F.count(F.lit(1)).alias("actions"))


# Accuracy of the approximate percentile: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_activity_quantiles(t: FleetTables, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of distinct actions per user, per installation."""
    per_user = (t.distinct(t.log.where(F.col("user_id").isNotNull()))
                .groupBy(K, "user_id").agg(F.count(F.lit(1)).alias("c")))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy(K).agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
            .select(K, "users", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Items the frequent-items sketch tracks for each one that can hold the share asked for.
TRACKED_PER_ITEM = 150
# Share of an installation's rows above which an action is reported (between the share
# that must be reported and the share that must not).
HEAVY_HITTER_SHARE = 0.0175


def approx_top_actions(t: FleetTables, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Actions holding at least ``share`` of an installation's distinct log rows."""
    log = t.distinct(t.log.where(F.col("action_id").isNotNull())).select(K, "action_id")
    most = math.ceil(1 / share) + 1  # no more actions than this can hold the share
    sketch = F.expr(f"approx_top_k(action_id, {most}, {TRACKED_PER_ITEM * most})")
    per_inst = log.groupBy(K).agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    items = per_inst.select(K, "n", F.explode("top").alias("it"))
    return (items.select(K, F.col("it.item").cast("bigint").alias("action_id"),
                         F.col("it.count").cast("bigint").alias("est_uses"), "n")
            .where(F.col("est_uses") >= F.col("n") * share).drop("n"))


# Share of the log the audit sample keeps, and its default seed.
SAMPLE_SHARE = 0.01
SAMPLE_SEED = 20200101
_HASH_SLOTS = 1_000_000


def sampled_activity_audit(t: FleetTables, seed: int = SAMPLE_SEED,
                           share: float = SAMPLE_SHARE) -> DataFrame:
    """A reproducible sample of distinct log rows, each kept with probability ``share``."""
    slot = F.pmod(F.xxhash64(F.col(K), F.col("id"), F.lit(seed)), F.lit(_HASH_SLOTS))
    sampled = t.log.where(slot < F.lit(int(share * _HASH_SLOTS)))
    return t.distinct(sampled).select(K, "id", "user_id", "date", "action_id")


APPROX_DISTINCT_USERS_MONTHLY_SQL = """
SELECT installation_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT user_id) AS est_active_users, count(*) AS actions
FROM (SELECT DISTINCT installation_id, id, user_id, date FROM users_actions_log
      WHERE date IS NOT NULL)
GROUP BY 1, 2
"""
