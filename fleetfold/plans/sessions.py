"""User sessions: runs of a user's actions with no gap longer than 30 minutes.

A user's rows are ordered by date (ties by log id). A row starts a session when it is the
user's first or comes more than the gap after the previous row. An automation account can
hold a large share of an installation's rows, so the scan never puts one user in one task:
the previous date and the running session start are computed per time bucket and carried
across buckets (see ``operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import epoch_micros, seconds_between
from ..operators.dedupe import gather
from ..sources.tables import FleetTables

K = "installation_id"
ACCOUNT = [K, "user_id"]

# A gap longer than this (seconds) ends a session; a gap of exactly this length does not.
SESSION_GAP_SECONDS = 1800

# Time buckets of the distributed scan, in seconds (one hour): one task sorts at most one
# account's hour of rows.
SESSION_BUCKET_SECONDS = 3600


def sessionize(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
               bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Given distinct rows ``installation_id, user_id, id, date`` (no nulls), add
    ``session_start``: the date of the row that opened the row's session.

    One pass over the rows, partitioned by ``(installation, user, time bucket)``, finds the
    session starts inside each bucket; a summary per bucket (first and last date, latest
    inner start) is scanned per user to decide whether each bucket's first row opens a
    session and which start carries into the bucket; joined back, a running maximum of
    start dates inside the bucket gives every row its session start.
    """
    keys = [K, "user_id"]
    micros = F.lit(bucket_seconds * 1_000_000)
    bucketed = (rows.where(F.col(K).isNotNull() & F.col("user_id").isNotNull()
                           & F.col("date").isNotNull())
                .withColumn("_b", F.floor(epoch_micros("date") / micros).cast("bigint")))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("date", "id")
    inner = (bucketed.withColumn("_prev", F.lag("date").over(in_bucket))
             .withColumn("_first_row", F.col("_prev").isNull())
             .withColumn("_inner_open", F.when(~F.col("_first_row") & (seconds_between("_prev", "date") > gap_seconds),
                                               F.col("date"))))
    summary = inner.groupBy(*keys, "_b").agg(F.min("date").alias("_bfirst"),
                                             F.max("date").alias("_blast"),
                                             F.max("_inner_open").alias("_blast_open"))
    over = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_blast").over(over)
    first_opens = prev_last.isNull() | (seconds_between(prev_last, F.col("_bfirst")) > gap_seconds)
    bucket_open = F.coalesce(F.col("_blast_open"), F.when(F.col("_first_opens"), F.col("_bfirst")))
    carried = (summary.withColumn("_first_opens", first_opens)
               .withColumn("_carry", F.max(bucket_open).over(over.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, "_b", "_first_opens", "_carry"))
    joined = inner.join(carried, [*keys, "_b"], "inner")
    opens = F.when(F.col("_first_row"), F.col("_first_opens")).otherwise(F.col("_inner_open").isNotNull())
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.greatest(F.col("_carry"), F.max(F.when(opens, F.col("date"))).over(upto))
    return (joined.withColumn("session_start", start)
            .drop("_b", "_prev", "_first_row", "_inner_open", "_first_opens", "_carry"))


def by_account_hour(rows: DataFrame, count: int) -> DataFrame:
    """Rows with a user and date (``installation_id, user_id, id, date``), repeats once, those of one
    account and hour (``_hour``) together. Repeats are equal, so they share the hour and need no shuffle of
    their own. ``count``: about how many rows there are."""
    keys = [*ACCOUNT, "_hour"]
    known = rows.where(F.col(K).isNotNull() & F.col("user_id").isNotNull() & F.col("date").isNotNull())
    hours = known.select(*ACCOUNT, "id", "date", F.floor(epoch_micros("date") / F.lit(3_600_000_000)).alias("_hour"))
    return gather(hours, keys, count).dropDuplicates([*keys, "id"])


def session_pieces(hours: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions within each account's hour alone: ``session_start, session_end, actions``."""
    in_hour = Window.partitionBy(*ACCOUNT, "_hour").orderBy("date")
    pause = seconds_between(F.lag("date").over(in_hour), F.col("date"))
    opens = F.coalesce(pause > gap_seconds, F.lit(True)).cast("int")
    piece = F.sum("_opens").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (hours.withColumn("_opens", opens).withColumn("_piece", piece).groupBy(*ACCOUNT, "_hour", "_piece")
            .agg(F.min("date").alias("session_start"), F.max("date").alias("session_end"), F.count(F.lit(1)).alias("actions"))
            .drop("_hour", "_piece"))


def merge_sessions(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join session pieces that lie within the session gap of each other.

    Each piece is a session of some of a user's rows. Two rows that belong together lie in one piece or
    in two that are close enough, so the merged pieces are the sessions of all rows, in whatever order
    and batches the rows came. An hour has few pieces however busy the account is, so one task can
    go through an account's pieces.
    """
    over = Window.partitionBy(*ACCOUNT).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(over.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(seconds_between(reach, F.col("session_start")) > gap_seconds, F.lit(True)).cast("int")
    session = F.sum("_opens").over(over.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pieces.withColumn("_opens", opens).withColumn("_session", session).groupBy(*ACCOUNT, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("actions").cast("bigint").alias("actions")).drop("_session"))


def user_sessions(t: FleetTables) -> DataFrame:
    """One row per session: start, end, actions and length in seconds."""
    return merge_sessions(session_pieces(by_account_hour(t.log, t.log_rows))).select(
        K, "user_id", "session_start", "session_end", "actions",
        seconds_between("session_start", "session_end").alias("duration_seconds"))


def session_summary(t: FleetTables) -> DataFrame:
    """Sessions per installation and day of their start, with mean length and actions."""
    return user_sessions(t).groupBy(K, F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.avg("actions").alias("avg_actions"),
        F.count(F.when(F.col("actions") == 1, True)).alias("single_action_sessions"))


USER_SESSIONS_SQL = """
WITH l AS (SELECT DISTINCT installation_id, id, user_id, date FROM users_actions_log
           WHERE user_id IS NOT NULL AND date IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(date) OVER w IS NULL
                       OR epoch(date - lag(date) OVER w) > 1800 THEN 1 ELSE 0 END AS s
      FROM l WINDOW w AS (PARTITION BY installation_id, user_id ORDER BY date, id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY installation_id, user_id ORDER BY date, id
                             ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT installation_id, user_id, min(date) AS session_start, max(date) AS session_end,
       count(*) AS actions, epoch(max(date) - min(date)) AS duration_seconds
FROM g GROUP BY installation_id, user_id, sid
"""

SESSION_SUMMARY_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL})
SELECT installation_id, CAST(session_start AS DATE) AS day, count(*) AS sessions,
       avg(duration_seconds) AS avg_duration_seconds, avg(actions) AS avg_actions,
       count(CASE WHEN actions = 1 THEN 1 END) AS single_action_sessions
FROM s GROUP BY 1, 2
"""
