"""Consolidated snapshot tables: users and organizations of all enabled installations,
and the single-source action catalog and installations table.

Each snapshot is computed once and checkpointed to the shared folder (so the key check and
the write read the same rows, and a lost executor does not force a recomputation from the
sources), checked for a unique non-null key, and only then written with overwrite, which
replaces the previous snapshot whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import is_enabled
from ..operators.keys import check_key
from ..operators.ordered import dense_index
from ..plans import catalog
from ..plans.loads import good_loads
from ..sources.tables import FleetTables, read_written
from ..sources.versions import VersionedTable
from .activity_copy import AUDIT_SCHEMA
from .cursors import CursorStore

K = "installation_id"

# Width of the key ranges used to number snapshot rows; a range is numbered by one task.
INDEX_BUCKET_WIDTH = 1 << 16

# Longest name the destination action catalog accepts.
MAX_NAME_LENGTH = 255


def enabled_installations(t: FleetTables) -> DataFrame:
    """Ids of installations whose registry flag is exactly '1' (registry-sized)."""
    return t.installations.where(is_enabled("connect")).select(F.col("id").alias(K))


def only_enabled(df: DataFrame, t: FleetTables) -> DataFrame:
    ids = F.broadcast(enabled_installations(t).withColumnRenamed(K, "_k"))
    return df.join(ids, F.col(K) == F.col("_k"), "left_semi")


def _index_by(df: DataFrame, order: list[str], width: int = INDEX_BUCKET_WIDTH) -> DataFrame:
    """Dense ``index`` in ``order``; the buckets follow the first two order columns."""
    if len(order) == 1:
        bucket = F.floor(F.col(order[0]) / width)
    else:
        bucket = F.struct(F.col(order[0]), F.floor(F.col(order[1]) / width))
    indexed = dense_index(df, order, bucket)
    return indexed.select(F.col("index").cast("int"), *[c for c in df.columns])


def _write_checked(df: DataFrame, key: list[str], path: str, what: str) -> DataFrame:
    """Checkpoint, check the key, replace the table at ``path``; return it read back."""
    frozen = df.checkpoint()
    check_key(frozen, key, what)
    frozen.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _audit(spark: SparkSession, job: str, written: DataFrame, t: FleetTables,
           dest: str, loaded: DataFrame | None = None) -> DataFrame:
    """Rows written per enabled installation, appended to ``<dest>/audit/<job>``. ``loaded``:
    installations with a good load; the others are reported as such."""
    counts = written.groupBy(K).agg(F.count(F.lit(1)).alias("n"))
    out = enabled_installations(t).join(counts, K, "left")
    good = (enabled_installations(t) if loaded is None else loaded).withColumn("_good", F.lit("ok"))
    audit = out.join(good, K, "left").select(F.lit(job).alias("job"), K,
                                             F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"),
                                             F.coalesce("_good", F.lit("no_good_load")).alias("status"))
    audit = spark.createDataFrame(audit.collect(), AUDIT_SCHEMA)  # registry-sized
    audit.coalesce(1).write.mode("append").parquet(f"{dest}/audit/{job}")
    return audit


def consolidate_users(t: FleetTables, dest: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``<dest>/am_users`` with the users of every enabled installation under the
    reporting names, keyed by a dense ``index``; returns (table, rows per installation)."""
    users = only_enabled(catalog.user_directory(t), t)
    indexed = _index_by(users, [K, "user_id"])
    written = _write_checked(indexed, ["index"], f"{dest}/am_users", "am_users")
    return written, _audit(t.spark, "consolidate_users", written, t, dest)


def consolidate_organizations(t: FleetTables, dest: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``<dest>/am_organizations`` with every enabled installation's organizations
    that have a known country, keyed by a dense ``index``."""
    orgs = only_enabled(catalog.organization_directory(t), t)
    indexed = _index_by(orgs, [K, "organization_id"])
    written = _write_checked(indexed, ["index"], f"{dest}/am_organizations", "am_organizations")
    return written, _audit(t.spark, "consolidate_organizations", written, t, dest)


def consolidate_last_good_users(t: FleetTables, dest: str) -> tuple[DataFrame, DataFrame]:
    """Replace the user table at ``<dest>/users_of_last_good_loads`` with the users of each enabled
    installation's last good load; returns (table, rows per installation).

    ``stale`` marks rows older than the fleet's newest load. An installation without a good load has
    no rows and the status 'no_good_load'. The old table stays readable until the new one is complete.
    """
    snapshots = t.table("user_snapshots")
    last = only_enabled(good_loads(snapshots), t).groupBy(K).agg(F.max("load_id").alias("load_id"))
    newest = snapshots.agg(F.max("load_id")).first()[0]
    users = catalog.with_reporting_names(snapshots, "load_id")
    rows = users.join(last, [K, "load_id"], "left_semi").withColumn("stale", F.col("load_id") < newest)
    bucket = F.struct(F.col(K), F.floor(F.col("user_id") / INDEX_BUCKET_WIDTH))
    frozen = dense_index(rows, [K, "user_id"], bucket).select("index", *users.columns, "stale").checkpoint()
    check_key(frozen, ["index"], "users of the last good loads")
    written = VersionedTable(t.spark, f"{dest}/users_of_last_good_loads").replace(frozen)
    audit = _audit(t.spark, "consolidate_last_good_users", written, t, dest, last.select(K))
    return written, audit


def refresh_action_catalog(t: FleetTables, dest: str, source: int) -> DataFrame:
    """Replace ``<dest>/am_users_actions`` with the displayable actions of one installation.

    Names longer than the destination allows are not written but quarantined to
    ``<dest>/quarantine/am_users_actions``. ``index`` is the position by ascending id.
    """
    actions = catalog.action_catalog(t).where(F.col(K) == source)
    too_long = F.coalesce(F.length("name") > MAX_NAME_LENGTH, F.lit(False))
    actions.where(too_long).write.mode("overwrite").parquet(f"{dest}/quarantine/am_users_actions")
    kept = actions.where(~too_long).withColumn("id", F.col("id").try_cast("int"))
    indexed = _index_by(kept, ["id"])
    return _write_checked(indexed, ["id"], f"{dest}/am_users_actions", "am_users_actions")


def refresh_installations(t: FleetTables, dest: str) -> DataFrame:
    """Replace ``<dest>/installations`` with the fleet table (without cursors), keyed on id.

    The copy cursors live in the versioned cursor state, which is seeded from the fleet
    table when it does not exist yet and is otherwise left untouched.
    """
    check_key(t.installations, ["id"], "installations")
    CursorStore(t.spark, f"{dest}/state/cursors").ensure(t.installations)
    fleet = t.installations.drop("max_ual")
    indexed = _index_by(fleet, ["id"])
    return _write_checked(indexed, ["id"], f"{dest}/installations", "installations")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    return read_written(spark, path)


# ---- SQL statements of the same results --------------------------------------------------

# The consolidated user table of all enabled installations.
CONSOLIDATE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY u.installation_id, u.id) - 1 AS INTEGER) AS index,
       u.organization_id, u.id AS user_id, u.name AS username, u.role AS user_role,
       u.language_id AS language, u.creation_date, u.is_adminisrator AS admin, u.active,
       u.create_research_group AS create_RG, u.varieties, u.installation_id
FROM users u JOIN installations i ON i.id = u.installation_id AND i.connect = '1'
"""

# The users of each enabled installation's last good load.
CONSOLIDATE_LAST_GOOD_USERS_SQL = """
WITH good AS (
  SELECT installation_id, load_id FROM user_snapshots
  GROUP BY ALL HAVING bool_and(coalesce(load_status = 'ok', false))),
last AS (SELECT g.installation_id, max(load_id) AS load_id FROM good g
         JOIN installations i ON i.id = g.installation_id AND i.connect = '1' GROUP BY ALL)
SELECT row_number() OVER (ORDER BY u.installation_id, u.id) - 1 AS index, u.organization_id,
       u.id AS user_id, u.name AS username, u.role AS user_role, u.language_id AS language,
       u.creation_date, u.is_adminisrator AS admin, u.active, u.create_research_group AS create_RG,
       u.varieties, u.installation_id, u.load_id,
       (SELECT max(load_id) FROM user_snapshots) > u.load_id AS stale
FROM user_snapshots u JOIN last USING (installation_id, load_id)
"""

# The consolidated organization table: organizations with a known country.
CONSOLIDATE_ORGANIZATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o.installation_id, o.id) - 1 AS INTEGER) AS index,
       o.id AS organization_id, o.name AS organization, c.name AS country, o.installation_id
FROM organizations o
JOIN lookups c ON c.installation_id = o.installation_id AND c.lookup = 'countries'
     AND c.id = o.country_id
JOIN installations i ON i.id = o.installation_id AND i.connect = '1'
"""

# The action catalog rebuilt from installation 1; names over 255 characters quarantined.
REFRESH_ACTION_CATALOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.id) - 1 AS INTEGER) AS index,
       CAST(a.id AS INTEGER) AS id, a.name, a.path, a.arguments, a.action_type_id,
       t.name AS action_type, a.category_id, c.name AS category, a.appmod_id, m.name AS appmod,
       a.installation_id
FROM users_actions a
LEFT JOIN lookups t ON t.installation_id = a.installation_id
     AND t.lookup = 'users_actions_types' AND t.id = a.action_type_id
LEFT JOIN lookups c ON c.installation_id = a.installation_id
     AND c.lookup = 'users_actions_categories' AND c.id = a.category_id
LEFT JOIN lookups m ON m.installation_id = a.installation_id
     AND m.lookup = 'application_modules' AND m.id = a.appmod_id
WHERE a.installation_id = 1 AND a.to_display = 1 AND coalesce(length(a.name) <= 255, true)
"""

# The destination installations table, without cursors.
REFRESH_INSTALLATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS index, id, name, connect, host,
       port, database, "user", password, ssh_host, ssh_port, ssh_user, ssh_password
FROM installations
"""
