"""Successive loads of the fleet's users: which are good, and what changed from one to the next.

A load of an installation is good when every row it brought is marked ``ok``. Loads are few, rows
are many: the loads are judged in one pass and the rows are joined to the good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..sources.tables import FleetTables

K = "installation_id"
LOAD = [K, "load_id"]

#: What an account's version is made of; any change starts a new one.
VERSIONED = ("organization_id", "name", "role", "active", "is_adminisrator")


def good_loads(snapshots: DataFrame) -> DataFrame:
    """``installation_id, load_id, started_at`` of every load without a row that isn't 'ok'."""
    ok = F.coalesce(F.col("load_status") == "ok", F.lit(False))
    return (snapshots.groupBy(*LOAD).agg(F.bool_and(ok).alias("_good"), F.min("load_started_at").alias("started_at"))
            .where("_good").drop("_good"))


def user_account_history(t: FleetTables) -> DataFrame:
    """Every version of every account, with the loads and times between which it held.

    A version is an unbroken run of an installation's good loads in which the account has the same
    organization, name, role and rights. Absence from a good load ends it.
    """
    rows = t.table("user_snapshots")
    in_order = Window.partitionBy(K).orderBy("load_id")
    loads = good_loads(rows).select(
        K, "load_id", F.row_number().over(in_order).alias("_n"), "started_at",
        F.lead("load_id").over(in_order).alias("_next"), F.lead("started_at").over(in_order).alias("_until"))
    values = F.struct(*VERSIONED)
    account = Window.partitionBy(K, "id").orderBy("_n")
    previous = F.lag(F.struct("_n", values.alias("values"))).over(account)
    goes_on = F.coalesce((previous["_n"] == F.col("_n") - 1) & previous["values"].eqNullSafe(values), F.lit(False))
    versions = (rows.select(*LOAD, "id", *VERSIONED).join(loads, LOAD)
                .withColumn("_new", (~goes_on).cast("int")).withColumn("_version", F.sum("_new").over(account)))
    ends = [F.max_by(c, "_n").alias(alias) for c, alias in (("_next", "to_load"), ("_until", "valid_to"))]
    return (versions.groupBy(K, "id", "_version")
            .agg(*(F.first(c).alias(c) for c in VERSIONED), F.min("load_id").alias("from_load"),
                 F.min_by("started_at", "_n").alias("valid_from"), *ends)
            .select(K, F.col("id").alias("user_id"), *VERSIONED, "from_load", "to_load", "valid_from", "valid_to"))


def activity_with_past_accounts(t: FleetTables) -> DataFrame:
    """Every logged action with the organization and role that its account had at the time.

    They come from the latest good load up to the action that holds the account, or else from the first
    one after it. Each account's loads are gathered in time order, one short list per account, so an
    action finds its load without a join on time, whoever made most of the actions.
    """
    rows = t.table("user_snapshots")
    loads = good_loads(rows).where(F.col("started_at").isNotNull())
    state = F.struct("started_at", "load_id", "organization_id", "role")
    accounts = (rows.select(*LOAD, "id", "organization_id", "role").join(loads, LOAD)
                .groupBy(F.col(K).alias("_k"), F.col("id").alias("_user"))
                .agg(F.sort_array(F.collect_list(state)).alias("_states")))
    log = t.distinct(t.log.select(K, "id", "user_id", "date", "action_id"))
    earlier = F.filter("_states", lambda s: s["started_at"] <= F.col("date"))
    then = F.when(F.col("date").isNotNull(), F.coalesce(F.get(earlier, F.size(earlier) - 1), F.get("_states", F.lit(0))))
    return (log.join(accounts, (F.col(K) == F.col("_k")) & (F.col("user_id") == F.col("_user")), "left")
            .withColumn("_then", then)
            .select(K, "id", "user_id", "date", "action_id", "_then.load_id", "_then.organization_id", "_then.role"))


# ---- SQL statements of the same results --------------------------------------------------

_GOOD_LOADS = """
SELECT installation_id, load_id, min(load_started_at) AS started_at
FROM user_snapshots GROUP BY installation_id, load_id HAVING bool_and(coalesce(load_status = 'ok', false))
"""

# Unbroken runs of good loads in which an account stays the same.
USER_ACCOUNT_HISTORY_SQL = f"""
WITH loads AS (
  SELECT *, row_number() OVER w AS n, lead(load_id) OVER w AS next_load, lead(started_at) OVER w AS next_at
  FROM ({_GOOD_LOADS}) WINDOW w AS (PARTITION BY installation_id ORDER BY load_id)),
marked AS (
  SELECT u.installation_id, u.id, u.organization_id, u.name, u.role, u.active, u.is_adminisrator, l.*  EXCLUDE (installation_id),
         n - row_number() OVER (PARTITION BY u.installation_id, u.id, u.organization_id, u.name, u.role, u.active,
                                u.is_adminisrator ORDER BY n) AS run
  FROM user_snapshots u JOIN loads l USING (installation_id, load_id))
SELECT installation_id, id AS user_id, organization_id, name, role, active, is_adminisrator,
       min(load_id) AS from_load, arg_max(coalesce(next_load, -1), n) AS to_load,
       arg_min(coalesce(started_at, TIMESTAMP '0001-01-01'), n) AS valid_from,
       arg_max(coalesce(next_at, TIMESTAMP '0001-01-01'), n) AS valid_to
FROM marked GROUP BY installation_id, id, organization_id, name, role, active, is_adminisrator, run
"""
USER_ACCOUNT_HISTORY_SQL = f"""
SELECT * REPLACE (nullif(to_load, -1) AS to_load, nullif(valid_from, TIMESTAMP '0001-01-01') AS valid_from,
                  nullif(valid_to, TIMESTAMP '0001-01-01') AS valid_to)
FROM ({USER_ACCOUNT_HISTORY_SQL})
"""

# Every action with its account's state in the last good load before it, or the first one after it.
ACTIVITY_WITH_PAST_ACCOUNTS_SQL = f"""
WITH states AS (
  SELECT u.installation_id, u.id AS user_id, l.started_at, l.load_id, u.organization_id, u.role
  FROM user_snapshots u JOIN ({_GOOD_LOADS}) l USING (installation_id, load_id) WHERE l.started_at IS NOT NULL),
ranked AS (
  SELECT l.installation_id, l.id, l.user_id, l.date, l.action_id, s.load_id, s.organization_id, s.role,
         row_number() OVER (PARTITION BY l.installation_id, l.id ORDER BY s.started_at <= l.date DESC,
           CASE WHEN s.started_at <= l.date THEN s.started_at END DESC, CASE WHEN s.started_at <= l.date THEN s.load_id END DESC,
           s.started_at, s.load_id) AS place
  FROM (SELECT DISTINCT * FROM users_actions_log) l
  LEFT JOIN states s ON s.installation_id = l.installation_id AND s.user_id = l.user_id AND l.date IS NOT NULL)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
"""
