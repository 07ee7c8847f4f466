"""Research content reports: content per organization, totals per installation, growth of
the germplasm collection, groups the summary cannot attribute, and setting spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import month_start, normalized_label
from ..sources.tables import FleetTables

K = "installation_id"


def _children_per_group(df: DataFrame, name: str) -> DataFrame:
    return (df.where(F.col("research_group_id").isNotNull())
            .groupBy(K, F.col("research_group_id").alias("id"))
            .agg(F.count(F.lit(1)).alias(name)))


def research_group_content_by_organization(t: FleetTables) -> DataFrame:
    """Groups and the germplasms, variables and field entities they hold, per installation
    and organization. Children are counted per group first; unknown groups count nowhere."""
    groups = t.research_groups.select(K, "id", "organization_id")
    joined = groups
    for df, name in ((t.germplasms, "germplasms"), (t.variables, "variables"),
                     (t.field_entities, "field_entities")):
        joined = joined.join(_children_per_group(df, name), [K, "id"], "left")
    return joined.groupBy(K, "organization_id").agg(
        F.count(F.lit(1)).alias("research_groups"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("germplasms", "variables", "field_entities")])


def installation_content_totals(t: FleetTables) -> DataFrame:
    """Row counts of every table per registered installation, 0 where there are none; the
    log counts distinct ``(installation_id, id)``."""
    fleet = t.installations.select(F.col("id").alias(K))
    parts = [
        (t.users, "users"), (t.organizations, "organizations"), (t.actions, "actions"),
        (t.research_groups, "research_groups"), (t.germplasms, "germplasms"),
        (t.variables, "variables"), (t.field_entities, "field_entities"),
    ]
    out = fleet
    for df, name in parts:
        out = out.join(df.groupBy(K).agg(F.count(F.lit(1)).alias(name)), K, "left")
    log_rows = t.distinct(t.log.select(K, "id")).groupBy(K).agg(F.count(F.lit(1)).alias("log_rows"))
    out = out.join(log_rows, K, "left")
    names = [n for _, n in parts] + ["log_rows"]
    return out.select(K, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def germplasm_growth_monthly(t: FleetTables) -> DataFrame:
    """New germplasms per installation and month, with the running total."""
    monthly = (t.germplasms.where(F.col("created_at").isNotNull())
               .groupBy(K, month_start("created_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_germplasms")))
    running = Window.partitionBy(K).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("total_to_date", F.sum("new_germplasms").over(running))


def research_groups_without_owner(t: FleetTables) -> DataFrame:
    """Groups without a base object, or whose owner is missing or unknown."""
    objects = t.base_objects.select(K, "id", "user_id", F.lit(True).alias("_has_object"))
    users = t.users.select(K, F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    joined = (t.research_groups.select(K, "id", "organization_id")
              .join(objects, [K, "id"], "left")
              .join(users, [K, "user_id"], "left"))
    reason = (F.when(F.col("_has_object").isNull(), "no_base_object")
              .when(F.col("user_id").isNull(), "no_owner")
              .when(F.col("_known").isNull(), "unknown_owner"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(K, F.col("id").alias("research_group_id"), "organization_id", "reason",
                    "user_id"))


def configuration_key_variants(t: FleetTables) -> DataFrame:
    """Spellings of the inheritance setting and whether the group summary counts each."""
    rows = t.system_configuration.where(
        normalized_label("configuration_key").startswith("inheritance"))
    return rows.groupBy(K, "configuration_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count("subkey").alias("with_subkey"),
    ).withColumn("counted", F.lower("configuration_key") == "inheritance")


# ---- SQL statements of the same results --------------------------------------------------

RESEARCH_GROUP_CONTENT_BY_ORGANIZATION_SQL = """
SELECT r.installation_id, r.organization_id, count(*) AS research_groups,
       CAST(coalesce(sum(g.n), 0) AS BIGINT) AS germplasms,
       CAST(coalesce(sum(v.n), 0) AS BIGINT) AS variables,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS field_entities
FROM research_groups r
LEFT JOIN (SELECT installation_id, research_group_id, count(*) n FROM germplasms GROUP BY 1, 2) g
       ON g.installation_id = r.installation_id AND g.research_group_id = r.id
LEFT JOIN (SELECT installation_id, research_group_id, count(*) n FROM variables GROUP BY 1, 2) v
       ON v.installation_id = r.installation_id AND v.research_group_id = r.id
LEFT JOIN (SELECT installation_id, research_group_id, count(*) n FROM field_entities GROUP BY 1, 2) f
       ON f.installation_id = r.installation_id AND f.research_group_id = r.id
GROUP BY 1, 2
"""

INSTALLATION_CONTENT_TOTALS_SQL = """
SELECT i.id AS installation_id,
  CAST((SELECT count(*) FROM users x WHERE x.installation_id = i.id) AS BIGINT) AS users,
  CAST((SELECT count(*) FROM organizations x WHERE x.installation_id = i.id) AS BIGINT) AS organizations,
  CAST((SELECT count(*) FROM users_actions x WHERE x.installation_id = i.id) AS BIGINT) AS actions,
  CAST((SELECT count(*) FROM research_groups x WHERE x.installation_id = i.id) AS BIGINT) AS research_groups,
  CAST((SELECT count(*) FROM germplasms x WHERE x.installation_id = i.id) AS BIGINT) AS germplasms,
  CAST((SELECT count(*) FROM variables x WHERE x.installation_id = i.id) AS BIGINT) AS variables,
  CAST((SELECT count(*) FROM field_entities x WHERE x.installation_id = i.id) AS BIGINT) AS field_entities,
  CAST((SELECT count(DISTINCT x.id) FROM users_actions_log x WHERE x.installation_id = i.id) AS BIGINT) AS log_rows
FROM installations i
"""

GERMPLASM_GROWTH_MONTHLY_SQL = """
WITH m AS (SELECT installation_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
                  count(*) AS new_germplasms
           FROM germplasms WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT installation_id, month, new_germplasms,
       CAST(sum(new_germplasms) OVER (PARTITION BY installation_id ORDER BY month) AS BIGINT)
           AS total_to_date
FROM m
"""

RESEARCH_GROUPS_WITHOUT_OWNER_SQL = """
SELECT r.installation_id, r.id AS research_group_id, r.organization_id,
       CASE WHEN b.id IS NULL THEN 'no_base_object'
            WHEN b.user_id IS NULL THEN 'no_owner' ELSE 'unknown_owner' END AS reason,
       b.user_id
FROM research_groups r
LEFT JOIN base_objects b ON b.installation_id = r.installation_id AND b.id = r.id
LEFT JOIN users u ON u.installation_id = r.installation_id AND u.id = b.user_id
WHERE b.id IS NULL OR b.user_id IS NULL OR u.id IS NULL
"""

CONFIGURATION_KEY_VARIANTS_SQL = """
SELECT installation_id, configuration_key, count(*) AS rows, count(subkey) AS with_subkey,
       lower(configuration_key) = 'inheritance' AS counted
FROM system_configuration
WHERE starts_with(lower(regexp_replace(configuration_key, '^\\s+|\\s+$', '', 'g')), 'inheritance')
GROUP BY 1, 2
"""
