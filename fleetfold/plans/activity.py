"""Activity reports over the log: usage per period, module, organization, country and role.

Every report counts each action once: landing repeats are removed on ``(installation_id,
id)`` first. Reports that attribute actions to users pre-aggregate the log per
``(installation_id, user_id, period)`` before joining the user side, so the join sees one
row per user and period. An automation account that produces a large share of an
installation's rows then costs one row per period instead of a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.columns import month_start, normalized_label
from ..operators.joins import attach_name, attach_spread
from ..sources.tables import FleetTables

K = "installation_id"


def dated_log(t: FleetTables) -> DataFrame:
    """Distinct log rows with a non-null date."""
    return t.distinct(t.log.where(F.col("date").isNotNull()))


def _per_user_period(log: DataFrame, period: Column, name: str) -> DataFrame:
    """Rows per ``(installation_id, user_id, period)``: the pre-aggregate of the log."""
    return log.groupBy(K, "user_id", period.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def _rollup(per_user: DataFrame, keys: list[str], rows_name: str, users_name: str) -> DataFrame:
    """Sum the per-user pre-aggregate to ``keys``; each user appears once per key."""
    return per_user.groupBy(*keys).agg(F.sum("n").alias(rows_name),
                                       F.count("user_id").alias(users_name))


def activity_enriched(t: FleetTables) -> DataFrame:
    """Each distinct log row with its action, module, category, user, organization and
    country names, all resolved inside the row's installation (missing links give nulls)."""
    actions = t.actions.select(K, "id", F.col("name").alias("action"), "appmod_id", "category_id")
    actions = attach_name(actions, t.lookup("application_modules"), "appmod_id", "module")
    actions = attach_name(actions, t.lookup("users_actions_categories"), "category_id", "category")
    action_dim = actions.select(F.col(K).alias("_ak"), F.col("id").alias("_aid"),
                                "action", "module", "category")
    orgs = attach_name(t.organizations.select(K, "id", "name", "country_id"),
                       t.lookup("countries"), "country_id", "country")
    users = t.users.select(K, "id", F.col("name").alias("username"), "organization_id")
    org_side = orgs.select(F.col(K).alias("_ok"), F.col("id").alias("_oid"),
                           F.col("name").alias("organization"), "country")
    user_dim = (users.join(org_side,
                           (F.col(K) == F.col("_ok")) & (F.col("organization_id") == F.col("_oid")),
                           "left")
                .select(K, F.col("id").alias("user_id"), "username", "organization_id", "organization", "country"))
    # Users first, so that the rows are moved without their actions' names.
    out = (attach_spread(t.distinct(t.log), user_dim, t.log, t.log_rows)
           .join(action_dim, (F.col(K) == F.col("_ak")) & (F.col("action_id") == F.col("_aid")), "left"))
    return out.select(K, "id", "user_id", "date", "action_id", "action", "module", "category",
                      "username", "organization_id", "organization", "country")


def daily_active_users(t: FleetTables) -> DataFrame:
    """Per installation and calendar day: distinct users and actions."""
    per_user = _per_user_period(dated_log(t), F.to_date("date"), "day")
    return _rollup(per_user, [K, "day"], "actions", "active_users").select(
        K, "day", "active_users", "actions")


def monthly_active_users(t: FleetTables) -> DataFrame:
    """Per installation and calendar month: distinct users and actions."""
    per_user = _per_user_period(dated_log(t), month_start("date"), "month")
    return _rollup(per_user, [K, "month"], "actions", "active_users").select(
        K, "month", "active_users", "actions")


def action_usage_monthly(t: FleetTables) -> DataFrame:
    """Uses and distinct users of each action per installation and month, hidden actions
    included, with the action's name."""
    log = dated_log(t).where(F.col("action_id").isNotNull())
    per_user = log.groupBy(K, "action_id", month_start("date").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    usage = _rollup(per_user, [K, "action_id", "month"], "uses", "users")
    named = attach_name(usage, t.actions, "action_id", "action")
    return named.select(K, "action_id", "month", "action", "uses", "users")


def module_usage_monthly(t: FleetTables) -> DataFrame:
    """Uses and distinct users of each application module per installation and month,
    through the module of each row's action; unknown modules form a null group."""
    per_action = dated_log(t).groupBy(K, "action_id", month_start("date").alias("month"),
                                      "user_id").agg(F.count(F.lit(1)).alias("n"))
    modules = t.actions.select(F.col(K).alias("_k"), F.col("id").alias("_aid"),
                               F.col("appmod_id").alias("module_id"))
    with_module = per_action.join(
        modules, (F.col(K) == F.col("_k")) & (F.col("action_id") == F.col("_aid")), "left")
    per_user = with_module.groupBy(K, "module_id", "month", "user_id").agg(F.sum("n").alias("n"))
    usage = _rollup(per_user, [K, "module_id", "month"], "uses", "users")
    named = attach_name(usage, t.lookup("application_modules"), "module_id", "module")
    return named.select(K, "module_id", "month", "module", "uses", "users")


def _user_organizations(t: FleetTables) -> DataFrame:
    return t.users.select(F.col(K).alias("_uk"), F.col("id").alias("_uid"), "organization_id")


def organization_activity(t: FleetTables) -> DataFrame:
    """Actions and active users per installation, user organization and month."""
    per_user = _per_user_period(dated_log(t), month_start("date"), "month")
    with_org = per_user.join(_user_organizations(t),
                             (F.col(K) == F.col("_uk")) & (F.col("user_id") == F.col("_uid")),
                             "left")
    activity = _rollup(with_org, [K, "organization_id", "month"], "actions", "active_users")
    named = attach_name(activity, t.organizations, "organization_id", "organization")
    return named.select(K, "organization_id", "month", "organization", "actions", "active_users")


def country_activity(t: FleetTables) -> DataFrame:
    """Actions, active users and installations per country name and month, across the
    fleet. Names group exactly as written; unresolved links form a null group."""
    per_user = _per_user_period(dated_log(t), month_start("date"), "month")
    orgs = attach_name(t.organizations.select(K, "id", "country_id"), t.lookup("countries"),
                       "country_id", "country")
    org_side = orgs.select(F.col(K).alias("_ok"), F.col("id").alias("_oid"), "country")
    user_country = (t.users.select(K, "id", "organization_id")
                    .join(org_side,
                          (F.col(K) == F.col("_ok")) & (F.col("organization_id") == F.col("_oid")),
                          "left")
                    .select(F.col(K).alias("_uk"), F.col("id").alias("_uid"), "country"))
    with_country = per_user.join(user_country,
                                 (F.col(K) == F.col("_uk")) & (F.col("user_id") == F.col("_uid")),
                                 "left")
    return with_country.groupBy("country", "month").agg(
        F.sum("n").alias("actions"), F.count("user_id").alias("active_users"),
        F.count_distinct(K).alias("installations"))


def activity_by_role(t: FleetTables) -> DataFrame:
    """Actions (null dates included) and active users per installation and user role, roles
    compared after trimming white space and lower-casing."""
    per_user = t.distinct(t.log).groupBy(K, "user_id").agg(F.count(F.lit(1)).alias("n"))
    roles = t.users.select(F.col(K).alias("_uk"), F.col("id").alias("_uid"),
                           normalized_label("role").alias("role"))
    with_role = per_user.join(roles, (F.col(K) == F.col("_uk")) & (F.col("user_id") == F.col("_uid")),
                              "left")
    return _rollup(with_role, [K, "role"], "actions", "active_users").select(
        K, "role", "actions", "active_users")


def yearly_activity(t: FleetTables) -> DataFrame:
    """Actions, active users and first-time users per installation and calendar year."""
    per_user = _per_user_period(dated_log(t), F.year("date"), "year")
    first_year = (per_user.where(F.col("user_id").isNotNull())
                  .groupBy(K, "user_id").agg(F.min("year").alias("_first")))
    flagged = per_user.join(first_year, [K, "user_id"], "left")
    return flagged.groupBy(K, "year").agg(
        F.sum("n").alias("actions"), F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("_first") == F.col("year"), True)).alias("new_users"),
    ).select(K, F.col("year").cast("int").alias("year"), "actions", "active_users", "new_users")


def hourly_weekday_profile(t: FleetTables) -> DataFrame:
    """Actions and active users per installation, weekday (1 = Monday .. 7 = Sunday) and
    hour of day, dates taken as written."""
    log = dated_log(t)
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    per_user = log.groupBy(K, weekday.alias("weekday"), F.hour("date").cast("int").alias("hour"),
                           "user_id").agg(F.count(F.lit(1)).alias("n"))
    return _rollup(per_user, [K, "weekday", "hour"], "actions", "active_users").select(
        K, "weekday", "hour", "actions", "active_users")


def new_user_cohort_retention(t: FleetTables) -> DataFrame:
    """Of the users first active in a month, how many are active k months later."""
    # Repeated rows change no distinct set, so they need no removal here.
    log = t.log.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
    months = log.select(K, "user_id", month_start("date").alias("month")).distinct()
    cohorts = months.groupBy(K, "user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy(K, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(cohorts, [K, "user_id"])
              .withColumn("months_since",
                          F.months_between("month", "cohort_month").cast("int"))
              .groupBy(K, "cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, [K, "cohort_month"]).select(
        K, "cohort_month", "months_since", "cohort_size", "active_users")


def feature_adoption(t: FleetTables) -> DataFrame:
    """Users who first use each application module per month, and the running total."""
    from pyspark.sql import Window
    # Repeated rows change no minimum, so they need no removal here.
    log = t.log.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
    first_use = log.groupBy(K, "user_id", "action_id").agg(F.min("date").alias("first"))
    modules = t.actions.where(F.col("appmod_id").isNotNull()).select(
        F.col(K).alias("_k"), F.col("id").alias("_aid"), F.col("appmod_id").alias("module_id"))
    with_module = first_use.join(
        modules, (F.col(K) == F.col("_k")) & (F.col("action_id") == F.col("_aid")), "inner")
    adoption = (with_module.groupBy(K, "user_id", "module_id").agg(F.min("first").alias("first"))
                .groupBy(K, "module_id", month_start("first").alias("month"))
                .agg(F.count(F.lit(1)).alias("new_adopters")))
    running = (Window.partitionBy(K, "module_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return adoption.withColumn("adopters_to_date", F.sum("new_adopters").over(running)).select(
        K, "module_id", "month", "new_adopters", "adopters_to_date")


# ---- SQL statements of the same results --------------------------------------------------

_DISTINCT_DATED = """(SELECT DISTINCT installation_id, id, user_id, date, action_id
                      FROM users_actions_log WHERE date IS NOT NULL)"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT installation_id, CAST(date AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(*) AS actions
FROM {_DISTINCT_DATED} l GROUP BY 1, 2
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT installation_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT user_id) AS active_users, count(*) AS actions
FROM {_DISTINCT_DATED} l GROUP BY 1, 2
"""

ACTION_USAGE_MONTHLY_SQL = f"""
SELECT l.installation_id, l.action_id, CAST(date_trunc('month', l.date) AS DATE) AS month,
       a.name AS action, count(*) AS uses, count(DISTINCT l.user_id) AS users
FROM {_DISTINCT_DATED} l
LEFT JOIN users_actions a ON a.installation_id = l.installation_id AND a.id = l.action_id
WHERE l.action_id IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

MODULE_USAGE_MONTHLY_SQL = f"""
SELECT l.installation_id, a.appmod_id AS module_id,
       CAST(date_trunc('month', l.date) AS DATE) AS month, m.name AS module,
       count(*) AS uses, count(DISTINCT l.user_id) AS users
FROM {_DISTINCT_DATED} l
LEFT JOIN users_actions a ON a.installation_id = l.installation_id AND a.id = l.action_id
LEFT JOIN lookups m ON m.installation_id = l.installation_id
     AND m.lookup = 'application_modules' AND m.id = a.appmod_id
GROUP BY 1, 2, 3, 4
"""

ORGANIZATION_ACTIVITY_SQL = f"""
SELECT l.installation_id, u.organization_id,
       CAST(date_trunc('month', l.date) AS DATE) AS month, o.name AS organization,
       count(*) AS actions, count(DISTINCT l.user_id) AS active_users
FROM {_DISTINCT_DATED} l
LEFT JOIN users u ON u.installation_id = l.installation_id AND u.id = l.user_id
LEFT JOIN organizations o ON o.installation_id = l.installation_id AND o.id = u.organization_id
GROUP BY 1, 2, 3, 4
"""

COUNTRY_ACTIVITY_SQL = f"""
SELECT c.name AS country, CAST(date_trunc('month', l.date) AS DATE) AS month,
       count(*) AS actions,
       count(DISTINCT CASE WHEN l.user_id IS NOT NULL THEN (l.installation_id, l.user_id) END)
           AS active_users,
       count(DISTINCT l.installation_id) AS installations
FROM {_DISTINCT_DATED} l
LEFT JOIN users u ON u.installation_id = l.installation_id AND u.id = l.user_id
LEFT JOIN organizations o ON o.installation_id = l.installation_id AND o.id = u.organization_id
LEFT JOIN lookups c ON c.installation_id = l.installation_id AND c.lookup = 'countries'
     AND c.id = o.country_id
GROUP BY 1, 2
"""

ACTIVITY_BY_ROLE_SQL = """
SELECT l.installation_id,
       lower(regexp_replace(u.role, '^\\s+|\\s+$', '', 'g')) AS role,
       count(*) AS actions, count(DISTINCT l.user_id) AS active_users
FROM (SELECT DISTINCT installation_id, id, user_id FROM users_actions_log) l
LEFT JOIN users u ON u.installation_id = l.installation_id AND u.id = l.user_id
GROUP BY 1, 2
"""

YEARLY_ACTIVITY_SQL = f"""
WITH l AS {_DISTINCT_DATED},
firsts AS (SELECT installation_id, user_id, min(year(date)) AS first_year
           FROM l WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT l.installation_id, CAST(year(l.date) AS INTEGER) AS year, count(*) AS actions,
       count(DISTINCT l.user_id) AS active_users,
       count(DISTINCT CASE WHEN f.first_year = year(l.date) THEN l.user_id END) AS new_users
FROM l LEFT JOIN firsts f ON f.installation_id = l.installation_id AND f.user_id = l.user_id
GROUP BY 1, 2
"""

HOURLY_WEEKDAY_PROFILE_SQL = f"""
SELECT installation_id, CAST(isodow(date) AS INTEGER) AS weekday,
       CAST(hour(date) AS INTEGER) AS hour, count(*) AS actions,
       count(DISTINCT user_id) AS active_users
FROM {_DISTINCT_DATED} l GROUP BY 1, 2, 3
"""

NEW_USER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT installation_id, user_id,
                  CAST(date_trunc('month', date) AS DATE) AS month
           FROM {_DISTINCT_DATED} l WHERE user_id IS NOT NULL),
c AS (SELECT installation_id, user_id, min(month) AS cohort_month FROM m GROUP BY 1, 2),
s AS (SELECT installation_id, cohort_month, count(*) AS cohort_size FROM c GROUP BY 1, 2)
SELECT c.installation_id, c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_users
FROM m JOIN c ON c.installation_id = m.installation_id AND c.user_id = m.user_id
JOIN s ON s.installation_id = c.installation_id AND s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3, 4
"""

FEATURE_ADOPTION_SQL = f"""
WITH firsts AS (
  SELECT l.installation_id, l.user_id, a.appmod_id AS module_id,
         CAST(date_trunc('month', min(l.date)) AS DATE) AS month
  FROM {_DISTINCT_DATED} l
  JOIN users_actions a ON a.installation_id = l.installation_id AND a.id = l.action_id
  WHERE l.user_id IS NOT NULL AND a.appmod_id IS NOT NULL
  GROUP BY 1, 2, 3),
n AS (SELECT installation_id, module_id, month, count(*) AS new_adopters FROM firsts GROUP BY 1, 2, 3)
SELECT installation_id, module_id, month, new_adopters,
       CAST(sum(new_adopters) OVER (PARTITION BY installation_id, module_id ORDER BY month)
            AS BIGINT) AS adopters_to_date
FROM n
"""

ACTIVITY_ENRICHED_SQL = """
SELECT l.installation_id, l.id, l.user_id, l.date, l.action_id, a.name AS action,
       m.name AS module, c.name AS category, u.name AS username, u.organization_id,
       o.name AS organization, k.name AS country
FROM (SELECT DISTINCT installation_id, id, user_id, date, action_id FROM users_actions_log) l
LEFT JOIN users_actions a ON a.installation_id = l.installation_id AND a.id = l.action_id
LEFT JOIN lookups m ON m.installation_id = l.installation_id AND m.lookup = 'application_modules'
     AND m.id = a.appmod_id
LEFT JOIN lookups c ON c.installation_id = l.installation_id
     AND c.lookup = 'users_actions_categories' AND c.id = a.category_id
LEFT JOIN users u ON u.installation_id = l.installation_id AND u.id = l.user_id
LEFT JOIN organizations o ON o.installation_id = l.installation_id AND o.id = u.organization_id
LEFT JOIN lookups k ON k.installation_id = l.installation_id AND k.lookup = 'countries'
     AND k.id = o.country_id
"""
