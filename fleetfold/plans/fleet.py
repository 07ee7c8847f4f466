"""The fleet registry: validation, copy cursors, cursor lag and installation health.

The registry (``installations``) has one row per installation; everything joined to it
here is first aggregated per installation, so the registry side stays registry-sized.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import is_blank, is_enabled, is_non_empty, ntz_literal, strip_space
from ..operators.ordered import kth_smallest_bound
from ..sources.registry import parse_registry_files
from ..sources.tables import FleetTables
from .accounts import latest_log_date

K = "installation_id"

# Registry fields a connection needs, in the order problems are reported.
REQUIRED_FIELDS = ("host", "port", "user", "password")

# Name used in labels when a registry entry has none.
DEFAULT_NAME = "Default"


def valid_port(port: str) -> F.Column:
    """A whole number from 1 to 65535 once white space is trimmed."""
    trimmed = strip_space(port)
    digits = trimmed.rlike(r"^[0-9]{1,5}$")
    number = F.when(digits, trimmed).cast("int")
    return F.coalesce(digits & number.between(1, 65535), F.lit(False))


def validate_registry(entries: DataFrame, id_col: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per registry entry: the columns in ``keep``, ``installation_id, label, enabled,
    is_ssh, valid, problems``. Entries are never dropped; ``problems`` lists missing or malformed
    fields. An id that is not a whole number is null."""
    checks = []
    for name in REQUIRED_FIELDS:
        bad = is_blank(name)
        if name == "port":
            bad = bad | ~valid_port("port")
        checks.append(F.when(bad, F.lit(name)))
    problems = F.array_compact(F.array(*checks))
    label = F.concat_ws("_", F.coalesce(F.col("name"), F.lit(DEFAULT_NAME)),
                        F.coalesce(F.col(id_col).cast("string"), F.lit("0")))
    whole = strip_space(F.col(id_col).cast("string"))
    return entries.select(
        *keep, F.when(whole.rlike(r"^[+-]?[0-9]+$"), whole).try_cast("int").alias(K), label.alias("label"),
        is_enabled("connect").alias("enabled"), is_non_empty("ssh_host").alias("is_ssh"),
        (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


def load_registry(t: FleetTables) -> DataFrame:
    """Validation of the registry as stored in the fleet table."""
    return validate_registry(t.installations, "id")


def registry_from_csv(files: DataFrame) -> DataFrame:
    """Validation of the entries in registry files (``file_id, content``), as for the fleet table."""
    return validate_registry(parse_registry_files(files.select("file_id", "content")), K, ("file_id",))


def cursor_read(t: FleetTables) -> DataFrame:
    """Every stored cursor that is not null, whatever the enabled flag."""
    return t.installations.where(F.col("max_ual").isNotNull()).select("id", "max_ual")


def cursor_lookup(t: FleetTables, installation_id: int = 4) -> DataFrame:
    """The cursor of one installation; no row when it is missing or null."""
    return (t.installations.where((F.col("id") == installation_id) & F.col("max_ual").isNotNull())
            .select(F.col("id").alias(K), "max_ual"))


def cursor_lag(t: FleetTables) -> DataFrame:
    """How far each cursor is behind its log: highest id, distinct pending ids above the
    cursor and the oldest date among them."""
    cursors = F.broadcast(t.installations.select(F.col("id").alias("_k"), "max_ual"))
    pending = F.col("id") > F.col("max_ual")
    per_inst = (t.log.select(K, "id", "date")
                .join(cursors, F.col(K) == F.col("_k"))
                .groupBy(K).agg(F.max("id").alias("highest_id"),
                                F.count_distinct(F.when(pending, F.col("id"))).alias("_pending"),
                                F.min(F.when(pending, F.col("date"))).alias("oldest_pending_date")))
    out = t.installations.select(F.col("id").alias(K), "max_ual").join(per_inst, K, "left")
    return out.select(
        K, "max_ual", "highest_id",
        F.when(F.col("max_ual").isNotNull(), F.coalesce("_pending", F.lit(0)))
        .cast("bigint").alias("pending_rows"),
        "oldest_pending_date")


# Users are recent when they acted within this many days of the log's end.
RECENT_DAYS = 30


def installation_health(t: FleetTables, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One status row per registered installation."""
    latest = latest_log_date(t)
    cutoff = (ntz_literal(latest - dt.timedelta(days=recent_days)) if latest is not None
              else F.lit(None).cast("timestamp_ntz"))
    recent = (F.col("date") >= cutoff) & F.col("user_id").isNotNull()
    log = t.log.groupBy(K).agg(
        F.count_distinct("id").alias("log_rows"), F.max("date").alias("last_activity"))
    recent_users = (t.log.where(recent).groupBy(K)
                    .agg(F.count_distinct("user_id").alias("recent_users")))
    users = t.users.groupBy(K).agg(F.count(F.lit(1)).alias("users"),
                                   F.count(F.when(F.col("active") == 1, True)).alias("active_users"))
    fleet = t.installations.select(F.col("id").alias(K), is_enabled("connect").alias("enabled"),
                                   F.col("max_ual").isNotNull().alias("has_cursor"))
    out = fleet.join(log, K, "left").join(users, K, "left").join(recent_users, K, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(K, "enabled", "has_cursor",
                      F.coalesce("log_rows", zero).alias("log_rows"), "last_activity",
                      F.coalesce("users", zero).alias("users"),
                      F.coalesce("active_users", zero).alias("active_users"),
                      F.coalesce("recent_users", zero).alias("recent_users"))


# ---- SQL statements of the same results --------------------------------------------------

CURSOR_READ_SQL = "SELECT id, max_ual FROM installations WHERE max_ual IS NOT NULL"

CURSOR_LOOKUP_SQL = """
SELECT id AS installation_id, max_ual FROM installations WHERE id = 4 AND max_ual IS NOT NULL
"""

CURSOR_LAG_SQL = """
SELECT i.id AS installation_id, i.max_ual,
       (SELECT max(l.id) FROM users_actions_log l WHERE l.installation_id = i.id) AS highest_id,
       CASE WHEN i.max_ual IS NOT NULL THEN
         (SELECT count(DISTINCT l.id) FROM users_actions_log l
          WHERE l.installation_id = i.id AND l.id > i.max_ual) END AS pending_rows,
       (SELECT min(l.date) FROM users_actions_log l
        WHERE l.installation_id = i.id AND l.id > i.max_ual) AS oldest_pending_date
FROM installations i
"""

INSTALLATION_HEALTH_SQL = """
SELECT i.id AS installation_id, coalesce(i.connect = '1', false) AS enabled,
       i.max_ual IS NOT NULL AS has_cursor,
       (SELECT count(DISTINCT l.id) FROM users_actions_log l WHERE l.installation_id = i.id) AS log_rows,
       (SELECT max(l.date) FROM users_actions_log l WHERE l.installation_id = i.id) AS last_activity,
       (SELECT count(*) FROM users u WHERE u.installation_id = i.id) AS users,
       (SELECT count(*) FROM users u WHERE u.installation_id = i.id AND u.active = 1) AS active_users,
       (SELECT count(DISTINCT l.user_id) FROM users_actions_log l WHERE l.installation_id = i.id
          AND l.date >= (SELECT max(date) FROM users_actions_log) - INTERVAL 30 DAY) AS recent_users
FROM installations i
"""

LOAD_REGISTRY_SQL = """
SELECT id AS installation_id, coalesce(name, 'Default') || '_' || CAST(id AS VARCHAR) AS label,
       coalesce(connect = '1', false) AS enabled,
       coalesce(ssh_host <> '', false) AS is_ssh,
       len(p) = 0 AS valid, p AS problems
FROM (SELECT *, list_filter([
        CASE WHEN coalesce(trim(host), '') = '' THEN 'host' END,
        CASE WHEN coalesce(trim(port), '') = '' OR NOT regexp_full_match(trim(port), '[0-9]{1,5}')
                  OR TRY_CAST(trim(port) AS INTEGER) NOT BETWEEN 1 AND 65535 THEN 'port' END,
        CASE WHEN coalesce(trim("user"), '') = '' THEN 'user' END,
        CASE WHEN coalesce(trim(password), '') = '' THEN 'password' END], lambda x: x IS NOT NULL) AS p
      FROM installations)
"""


# Rows a capped first batch takes per installation.
BATCH_ROWS = 100

# Width of the id ranges used to find each installation's cut-off id exactly.
BATCH_ID_BUCKET = 1 << 16


def limit_batch(t: FleetTables, n: int = BATCH_ROWS) -> DataFrame:
    """The ``n`` lowest-id distinct log rows above each non-null cursor (any flag).

    The cut-off id of each installation is found from per-range id counts, so no
    installation's pending rows are sorted in one task; the rows at or below it are kept.
    """
    cursors = F.broadcast(t.installations.where(F.col("max_ual").isNotNull())
                          .select(F.col("id").alias("_k"), "max_ual"))
    pending = (t.log.join(cursors, F.col(K) == F.col("_k"))
               .where(F.col("id") > F.col("max_ual")).drop("_k", "max_ual"))
    bound = kth_smallest_bound(pending, [K], "id", n, BATCH_ID_BUCKET)
    kept = pending.join(F.broadcast(bound), K).where(F.col("id") <= F.col("bound"))
    return t.distinct(kept).select("id", "user_id", "date", "action_id", K)


LIMIT_BATCH_SQL = """
WITH p AS (SELECT DISTINCT l.id, l.user_id, l.date, l.action_id, l.installation_id
           FROM users_actions_log l JOIN installations i ON i.id = l.installation_id
           WHERE i.max_ual IS NOT NULL AND l.id > i.max_ual),
r AS (SELECT *, row_number() OVER (PARTITION BY installation_id ORDER BY id) AS rn FROM p)
SELECT id, user_id, date, action_id, installation_id FROM r WHERE rn <= 100
"""
