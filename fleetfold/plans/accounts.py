"""Account reports: last activity, dormant and inactive admin accounts, top users,
organization membership and name collisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import name_key, ntz_literal, seconds_between
from ..operators.joins import attach_name
from ..operators.topk import top_k
from ..sources.tables import FleetTables

K = "installation_id"


def latest_log_date(t: FleetTables) -> dt.datetime | None:
    """The latest non-null date in the whole log (one scalar, read from column statistics
    or a single partial-aggregate pass)."""
    return t.log.agg(F.max("date").alias("t")).first()["t"]


def _user_activity(t: FleetTables) -> DataFrame:
    """Per ``(installation_id, user_id)``: distinct rows and latest non-null date."""
    return (t.distinct(t.log.where(F.col("user_id").isNotNull()))
            .groupBy(K, "user_id")
            .agg(F.count(F.lit(1)).alias("actions"), F.max("date").alias("last_activity")))


def _with_activity(t: FleetTables) -> DataFrame:
    users = t.users.withColumnRenamed("id", "user_id")
    return users.join(_user_activity(t), [K, "user_id"], "left")


def user_last_activity(t: FleetTables) -> DataFrame:
    """Every user with their action count, latest activity and whole days since it, counted
    to the latest date of the whole log."""
    latest = latest_log_date(t)
    ref = ntz_literal(latest) if latest is not None else F.lit(None).cast("timestamp_ntz")
    days = F.floor(seconds_between("last_activity", ref) / 86400).cast("int")
    return _with_activity(t).select(
        K, "user_id", F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"),
        "last_activity", F.when(F.col("last_activity").isNotNull(), days).alias("days_inactive"))


def _idle_since(t: FleetTables, days: int) -> DataFrame:
    latest = latest_log_date(t)
    # Repeated rows change no maximum, so they need no removal here.
    last = (t.log.where(F.col("user_id").isNotNull()).groupBy(K, "user_id")
            .agg(F.max("date").alias("last_activity")))
    users = t.users.withColumnRenamed("id", "user_id").join(last, [K, "user_id"], "left")
    if latest is None:
        return users
    cutoff = ntz_literal(latest - dt.timedelta(days=days))
    return users.where(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff))


# Accounts idle this long are dormant; administrators idle this long are reviewed.
DORMANT_AFTER_DAYS = 180
ADMIN_REVIEW_AFTER_DAYS = 90


def dormant_accounts(t: FleetTables, days: int = DORMANT_AFTER_DAYS) -> DataFrame:
    """Users still marked active who never acted or not within ``days`` of the log's end."""
    return (_idle_since(t, days).where(F.col("active") == 1)
            .select(K, "user_id", F.col("name").alias("username"), "last_activity"))


def inactive_admin_accounts(t: FleetTables, days: int = ADMIN_REVIEW_AFTER_DAYS) -> DataFrame:
    """Active administrators without activity within ``days`` of the log's end."""
    return (_idle_since(t, days)
            .where((F.col("active") == 1) & (F.col("is_adminisrator") == 1))
            .select(K, "user_id", F.col("name").alias("username"), "organization_id",
                    "last_activity"))


TOP_N = 10


def top_users_per_installation(t: FleetTables, n: int = TOP_N) -> DataFrame:
    """The ``n`` most active users of each installation (ties: smaller user id first)."""
    counts = (t.distinct(t.log.where(F.col("user_id").isNotNull()))
              .groupBy(K, "user_id").agg(F.count(F.lit(1)).alias("actions")))
    ranked = top_k(counts, [K], [F.desc("actions"), F.asc("user_id")], n, "user_id")
    named = attach_name(ranked, t.users, "user_id", "username")
    return named.select(K, F.col("rank").cast("int"), "user_id", "username", "actions")


def top_actions_per_installation(t: FleetTables, n: int = TOP_N) -> DataFrame:
    """The ``n`` most used actions of each installation (ties: smaller action id first)."""
    counts = (t.distinct(t.log.where(F.col("action_id").isNotNull()))
              .groupBy(K, "action_id").agg(F.count(F.lit(1)).alias("uses")))
    ranked = top_k(counts, [K], [F.desc("uses"), F.asc("action_id")], n, "action_id")
    named = attach_name(ranked, t.actions, "action_id", "action")
    return named.select(K, F.col("rank").cast("int"), "action_id", "action", "uses")


def users_per_organization(t: FleetTables) -> DataFrame:
    """Users, active users and administrators per installation and organization."""
    counts = t.users.groupBy(K, "organization_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("active") == 1, True)).alias("active_users"),
        F.count(F.when(F.col("is_adminisrator") == 1, True)).alias("admins"))
    named = attach_name(counts, t.organizations, "organization_id", "organization")
    return named.select(K, "organization_id", "organization", "users", "active_users", "admins")


def duplicate_usernames(t: FleetTables) -> DataFrame:
    """User names that collide inside one installation once case and spacing are ignored."""
    keyed = t.users.select(K, "id", name_key("name").alias("name_key")).where(
        F.col("name_key").isNotNull())
    groups = keyed.groupBy(K, "name_key").agg(F.count(F.lit(1)).alias("users"),
                                              F.sort_array(F.collect_list("id")).alias("user_ids"))
    return groups.where(F.col("users") >= 2)


def cross_installation_users(t: FleetTables) -> DataFrame:
    """User names found in two or more installations."""
    keyed = t.users.select(K, name_key("name").alias("name_key")).where(
        F.col("name_key").isNotNull())
    return (keyed.groupBy("name_key")
            .agg(F.count_distinct(K).alias("installations"), F.count(F.lit(1)).alias("users"))
            .where(F.col("installations") >= 2))


def organization_name_matches(t: FleetTables) -> DataFrame:
    """Organization names shared by several installations, and whether their ids differ."""
    keyed = t.organizations.select(K, "id", name_key("name").alias("name_key")).where(
        F.col("name_key").isNotNull())
    return (keyed.groupBy("name_key")
            .agg(F.count_distinct(K).alias("installations"),
                 F.count(F.lit(1)).alias("organizations"),
                 (F.min("id") != F.max("id")).alias("ids_differ"))
            .where(F.col("installations") >= 2))


# ---- SQL statements of the same results --------------------------------------------------

_LAST = """(SELECT installation_id, user_id, count(*) AS actions, max(date) AS last_activity
            FROM (SELECT DISTINCT installation_id, id, user_id, date FROM users_actions_log
                  WHERE user_id IS NOT NULL) GROUP BY 1, 2)"""
_T = "(SELECT max(date) FROM users_actions_log)"

USER_LAST_ACTIVITY_SQL = f"""
SELECT u.installation_id, u.id AS user_id, CAST(coalesce(a.actions, 0) AS BIGINT) AS actions,
       a.last_activity,
       CAST(floor(epoch({_T} - a.last_activity) / 86400) AS INTEGER) AS days_inactive
FROM users u LEFT JOIN {_LAST} a ON a.installation_id = u.installation_id AND a.user_id = u.id
"""

DORMANT_ACCOUNTS_SQL = f"""
SELECT u.installation_id, u.id AS user_id, u.name AS username, a.last_activity
FROM users u LEFT JOIN {_LAST} a ON a.installation_id = u.installation_id AND a.user_id = u.id
WHERE u.active = 1 AND (a.last_activity IS NULL
                        OR a.last_activity < {_T} - INTERVAL 180 DAY)
"""

INACTIVE_ADMIN_ACCOUNTS_SQL = f"""
SELECT u.installation_id, u.id AS user_id, u.name AS username, u.organization_id,
       a.last_activity
FROM users u LEFT JOIN {_LAST} a ON a.installation_id = u.installation_id AND a.user_id = u.id
WHERE u.active = 1 AND u.is_adminisrator = 1
  AND (a.last_activity IS NULL OR a.last_activity < {_T} - INTERVAL 90 DAY)
"""

TOP_USERS_PER_INSTALLATION_SQL = """
WITH c AS (SELECT installation_id, user_id, count(*) AS actions
           FROM (SELECT DISTINCT installation_id, id, user_id FROM users_actions_log
                 WHERE user_id IS NOT NULL) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY installation_id
                                   ORDER BY actions DESC, user_id) AS rank FROM c)
SELECT r.installation_id, CAST(r.rank AS INTEGER) AS rank, r.user_id, u.name AS username,
       r.actions
FROM r LEFT JOIN users u ON u.installation_id = r.installation_id AND u.id = r.user_id
WHERE r.rank <= 10
"""

TOP_ACTIONS_PER_INSTALLATION_SQL = """
WITH c AS (SELECT installation_id, action_id, count(*) AS uses
           FROM (SELECT DISTINCT installation_id, id, action_id FROM users_actions_log
                 WHERE action_id IS NOT NULL) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY installation_id
                                   ORDER BY uses DESC, action_id) AS rank FROM c)
SELECT r.installation_id, CAST(r.rank AS INTEGER) AS rank, r.action_id, a.name AS action, r.uses
FROM r LEFT JOIN users_actions a ON a.installation_id = r.installation_id AND a.id = r.action_id
WHERE r.rank <= 10
"""

USERS_PER_ORGANIZATION_SQL = """
SELECT u.installation_id, u.organization_id, o.name AS organization, count(*) AS users,
       count(CASE WHEN u.active = 1 THEN 1 END) AS active_users,
       count(CASE WHEN u.is_adminisrator = 1 THEN 1 END) AS admins
FROM users u
LEFT JOIN organizations o ON o.installation_id = u.installation_id AND o.id = u.organization_id
GROUP BY 1, 2, 3
"""

_NAME_KEY = "nullif(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"

DUPLICATE_USERNAMES_SQL = f"""
SELECT installation_id, {_NAME_KEY.format(c='name')} AS name_key, count(*) AS users,
       list_sort(list(id)) AS user_ids
FROM users WHERE {_NAME_KEY.format(c='name')} IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""

CROSS_INSTALLATION_USERS_SQL = f"""
SELECT {_NAME_KEY.format(c='name')} AS name_key, count(DISTINCT installation_id) AS installations,
       count(*) AS users
FROM users WHERE {_NAME_KEY.format(c='name')} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT installation_id) >= 2
"""

ORGANIZATION_NAME_MATCHES_SQL = f"""
SELECT {_NAME_KEY.format(c='name')} AS name_key, count(DISTINCT installation_id) AS installations,
       count(*) AS organizations, count(DISTINCT id) > 1 AS ids_differ
FROM organizations WHERE {_NAME_KEY.format(c='name')} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT installation_id) >= 2
"""
