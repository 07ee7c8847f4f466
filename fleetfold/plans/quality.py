"""Data quality checks on the landed tables: key violations, dangling references, late
rows, and the log with landing repeats removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ..operators.ordered import id_bucket, running_max
from ..functions.columns import seconds_between
from ..sources.tables import FleetTables

K = "installation_id"


def dedupe_activity_log(t: FleetTables) -> DataFrame:
    """One row per ``(installation_id, id)`` of the log; null fields kept."""
    return t.distinct(t.log).select(K, "id", "user_id", "date", "action_id")


def _violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row or with a null part, with the number of rows
    and of different whole rows among them. Equal rows are counted first, so a key's copies are
    never gathered."""
    equal = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    grouped = equal.groupBy(*key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    null_part = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    bad = grouped.where((F.col("copies") > 1) | null_part)
    inst = F.col(K) if K in key else F.lit(None).cast("int")
    return bad.select(F.lit(table).alias("table_name"), inst.alias(K),
                      F.col("id").cast("bigint").alias("id"), "copies", "distinct_rows")


KEYED_TABLES = ("users_actions_log", "users", "users_actions", "organizations", "research_groups")


def key_violations(t: FleetTables) -> DataFrame:
    """Repeated or partly null keys: ``(installation_id, id)`` for the installation tables,
    ``id`` for the registry."""
    parts = [_violations(t.table(name), name, [K, "id"]) for name in KEYED_TABLES]
    parts.append(_violations(t.installations, "installations", ["id"]))
    return reduce(DataFrame.unionByName, parts)


def _orphans(referring: DataFrame, ref: str, target: DataFrame, label: str) -> DataFrame:
    """Rows and distinct values of ``referring.ref`` with no ``target`` id in the same
    installation. Referring rows are counted per value first, so the anti join sees one
    row per referenced value."""
    per_value = (referring.where(F.col(ref).isNotNull())
                 .groupBy(K, F.col(ref).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    ids = target.select(F.col(K).alias("_k"), F.col("id").alias("_id")).distinct()
    missing = per_value.join(ids, (F.col(K) == F.col("_k")) & (F.col("_v") == F.col("_id")),
                             "left_anti")
    return missing.groupBy(K).agg(F.sum("_n").cast("bigint").alias("orphan_rows"),
                                  F.count(F.lit(1)).alias("orphan_values")).select(
        K, F.lit(label).alias("reference"), "orphan_rows", "orphan_values")


def _log_orphans(t: FleetTables, ref: str, target: DataFrame) -> DataFrame:
    """The same for the log: only its few dangling rows are rid of landing repeats."""
    ids = target.select(K, F.col("id").alias(ref))
    rows = t.log.select(K, "id", ref).where(F.col(ref).isNotNull())
    dangling = t.distinct(rows.join(ids, [K, ref], "left_anti"))
    return dangling.groupBy(K).agg(F.count(F.lit(1)).alias("orphan_rows"),
                                   F.count_distinct(ref).alias("orphan_values")).select(
        K, F.lit(f"users_actions_log.{ref}").alias("reference"), "orphan_rows", "orphan_values")


def orphan_references(t: FleetTables) -> DataFrame:
    """Dangling references per installation and reference (``table.column``)."""
    checks = [
        (t.users, "organization_id", t.organizations, "users.organization_id"),
        (t.research_groups, "organization_id", t.organizations, "research_groups.organization_id"),
        (t.base_objects, "user_id", t.users, "base_objects.user_id"),
        (t.organizations, "country_id", t.lookup("countries"), "organizations.country_id"),
        (t.actions, "action_type_id", t.lookup("users_actions_types"), "users_actions.action_type_id"),
        (t.actions, "category_id", t.lookup("users_actions_categories"), "users_actions.category_id"),
        (t.actions, "appmod_id", t.lookup("application_modules"), "users_actions.appmod_id"),
        (t.germplasms, "research_group_id", t.research_groups, "germplasms.research_group_id"),
        (t.variables, "research_group_id", t.research_groups, "variables.research_group_id"),
        (t.system_configuration, "research_group_id", t.research_groups,
         "system_configuration.research_group_id"),
        (t.field_entities, "research_group_id", t.research_groups, "field_entities.research_group_id"),
    ]
    log = [_log_orphans(t, "user_id", t.users), _log_orphans(t, "action_id", t.actions)]
    return reduce(DataFrame.unionByName, log + [_orphans(*c) for c in checks])


# Width of the id ranges the late-row scan works in; each range is scanned by one task.
LATE_ROW_ID_BUCKET = 1 << 20


def late_rows(t: FleetTables, bucket_width: int = LATE_ROW_ID_BUCKET) -> DataFrame:
    """Rows dated earlier than some lower-id row of the same installation.

    The latest date among lower ids is a running maximum along ids; it is computed per id
    range and carried across ranges, so no installation is scanned by a single task.
    """
    log = (t.distinct(t.log.where(F.col("date").isNotNull()))
           .select(K, "id", "date").withColumn("_b", id_bucket("id", bucket_width)))
    scanned = running_max(log, [K], ["id"], "date", "_b", "latest_earlier_date", inclusive=False)
    late = scanned.where(F.col("latest_earlier_date") > F.col("date"))
    return late.select(K, "id", "date", "latest_earlier_date",
                       (seconds_between("date", "latest_earlier_date") / 86400).alias("days_late"))


# ---- SQL statements of the same results --------------------------------------------------

DEDUPE_ACTIVITY_LOG_SQL = """
SELECT DISTINCT installation_id, id, user_id, date, action_id FROM users_actions_log
"""

_KV = """
SELECT '{t}' AS table_name, {k} AS installation_id, CAST(id AS BIGINT) AS id,
       count(*) AS copies, CAST(count(DISTINCT {row}) AS BIGINT) AS distinct_rows
FROM {t} GROUP BY {g}
HAVING count(*) > 1 OR {nulls}
"""


def _kv_sql(table: str, cols: list[str], key: list[str]) -> str:
    others = [c for c in cols if c not in key]
    row = "(" + ", ".join(f'"{c}"' for c in others) + ")"
    k = "installation_id" if "installation_id" in key else "CAST(NULL AS INTEGER)"
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return _KV.format(t=table, k=k, row=row, g=", ".join(key), nulls=nulls)


KEY_VIOLATIONS_SQL = " UNION ALL ".join([
    _kv_sql("users_actions_log", ["installation_id", "id", "user_id", "date", "action_id"],
            ["installation_id", "id"]),
    _kv_sql("users", ["installation_id", "id", "organization_id", "name", "role", "language_id",
                      "creation_date", "is_adminisrator", "active", "create_research_group",
                      "varieties"], ["installation_id", "id"]),
    _kv_sql("users_actions", ["installation_id", "id", "name", "path", "arguments",
                              "action_type_id", "category_id", "appmod_id", "to_display"],
            ["installation_id", "id"]),
    _kv_sql("organizations", ["installation_id", "id", "name", "country_id", "created_at"],
            ["installation_id", "id"]),
    _kv_sql("research_groups", ["installation_id", "id", "organization_id"],
            ["installation_id", "id"]),
    _kv_sql("installations", ["id", "name", "max_ual", "connect", "host", "port", "database",
                              "user", "password", "ssh_host", "ssh_port", "ssh_user",
                              "ssh_password"], ["id"]),
])

LATE_ROWS_SQL = """
WITH l AS (SELECT DISTINCT installation_id, id, date FROM users_actions_log WHERE date IS NOT NULL),
s AS (SELECT *, max(date) OVER (PARTITION BY installation_id ORDER BY id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM l)
SELECT installation_id, id, date, prev_max AS latest_earlier_date,
       epoch(prev_max - date) / 86400.0 AS days_late
FROM s WHERE prev_max > date
"""

_ORPHAN = """
SELECT r.installation_id, '{label}' AS reference, CAST(count(*) AS BIGINT) AS orphan_rows,
       count(DISTINCT r.{col}) AS orphan_values
FROM {src} r
WHERE r.{col} IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM {target} x WHERE x.installation_id = r.installation_id AND x.id = r.{col}{extra})
GROUP BY 1
"""

_DISTINCT_LOG = "(SELECT DISTINCT installation_id, id, user_id, action_id FROM users_actions_log)"


def _orphan_sql(src: str, col: str, target: str, label: str, lookup: str | None = None) -> str:
    extra = f" AND x.lookup = '{lookup}'" if lookup else ""
    return _ORPHAN.format(src=src, col=col, target=target, label=label, extra=extra)


ORPHAN_REFERENCES_SQL = " UNION ALL ".join([
    _orphan_sql(_DISTINCT_LOG, "user_id", "users", "users_actions_log.user_id"),
    _orphan_sql(_DISTINCT_LOG, "action_id", "users_actions", "users_actions_log.action_id"),
    _orphan_sql("users", "organization_id", "organizations", "users.organization_id"),
    _orphan_sql("research_groups", "organization_id", "organizations",
                "research_groups.organization_id"),
    _orphan_sql("base_objects", "user_id", "users", "base_objects.user_id"),
    _orphan_sql("organizations", "country_id", "lookups", "organizations.country_id", "countries"),
    _orphan_sql("users_actions", "action_type_id", "lookups", "users_actions.action_type_id",
                "users_actions_types"),
    _orphan_sql("users_actions", "category_id", "lookups", "users_actions.category_id",
                "users_actions_categories"),
    _orphan_sql("users_actions", "appmod_id", "lookups", "users_actions.appmod_id",
                "application_modules"),
    _orphan_sql("germplasms", "research_group_id", "research_groups", "germplasms.research_group_id"),
    _orphan_sql("variables", "research_group_id", "research_groups", "variables.research_group_id"),
    _orphan_sql("system_configuration", "research_group_id", "research_groups",
                "system_configuration.research_group_id"),
    _orphan_sql("field_entities", "research_group_id", "research_groups",
                "field_entities.research_group_id"),
])
