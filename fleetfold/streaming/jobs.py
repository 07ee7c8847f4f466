"""Streaming jobs over the activity log: the incremental copy, the clean copy, live hourly
and daily aggregates, and user sessions.

All of them land each micro-batch's new rows exactly once (``landing``) and keep their
derived results as per-batch outputs written with dynamic partition overwrite, so a
replayed batch replaces its own output. The maintained result is then a small aggregate
over those outputs:

* hourly and daily counts keep, per batch, rows per ``(installation, period, user)``; the
  result sums them, and a late row simply adds to its own (old) period;
* sessions keep, per batch, the sessions of its own rows; the result joins those that lie
  within the gap, so a late row that bridges two sessions merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import hour_start, is_enabled, seconds_between
from ..jobs.activity_copy import copyable_activity
from ..operators.dedupe import gather
from ..plans.sessions import by_account_hour, merge_sessions, session_pieces
from ..schemas import COPIED_COLUMNS
from ..sources.tables import FleetTables, read_written
from .landing import LANDED_SCHEMA, landing_sink, log_stream, read_landed, run_to_end

K = "installation_id"


class LogStreamJob:
    """A streaming job with its own folder: ``checkpoint``, ``landed`` and outputs."""

    def __init__(self, t: FleetTables, dest: str, source: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.t = t
        self.spark: SparkSession = t.spark
        self.dest = dest.rstrip("/")
        self.source = source or f"{t.root}/users_actions_log.parque[t]"
        self.max_files = max_files_per_trigger
        self.landed_path = f"{self.dest}/landed"
        self.checkpoint = f"{self.dest}/checkpoint"

    def prepare(self, batch: DataFrame) -> DataFrame:
        return batch

    def on_new_rows(self, rows: DataFrame, batch_id: int) -> None:
        return None

    def sink(self):
        return landing_sink(self.landed_path, self.on_new_rows, self.prepare)

    def run(self) -> DataFrame:
        run_to_end(log_stream(self.spark, self.source, self.max_files), self.sink(),
                   self.checkpoint)
        return self.result()

    def landed(self) -> DataFrame:
        df = read_landed(self.spark, self.landed_path)
        if df is None:
            df = self.spark.createDataFrame([], LANDED_SCHEMA)
        return df

    def result(self) -> DataFrame:
        return self.landed().select(K, "id", "user_id", "date", "action_id")

    def _write_batch_output(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{self.dest}/{name}"))

    def _read_output(self, name: str) -> DataFrame | None:
        return read_written(self.spark, f"{self.dest}/{name}")


class ActivityStream(LogStreamJob):
    """The activity copy as a restartable stream: each qualifying row lands once.

    Qualifying rows are those of ``activity_delta`` for the cursors that the registry held
    when the stream first started. They are kept in ``<dest>/cursors``, so that a restart
    copies the same rows whatever the registry holds by then. Users and actions are static
    tables joined inside each micro-batch.
    """

    def __init__(self, t: FleetTables, dest: str, **kw):
        super().__init__(t, dest, **kw)
        path, schema = f"{self.dest}/cursors", "_k int, _lo bigint"
        if read_written(self.spark, path) is None:
            (t.installations.where(is_enabled("connect") & F.col("max_ual").isNotNull())
             .select(F.col("id").alias("_k"), F.col("max_ual").alias("_lo")).coalesce(1).write.mode("overwrite").parquet(path))
        self.ranges = self.spark.read.schema(schema).parquet(path)  # registry-sized

    def prepare(self, batch: DataFrame) -> DataFrame:
        in_range = (batch.join(F.broadcast(self.ranges), F.col(K) == F.col("_k"))
                    .where(F.col("id") > F.col("_lo")).drop("_k", "_lo"))
        return copyable_activity(in_range, self.t)

    def result(self) -> DataFrame:
        return self.landed().select(*COPIED_COLUMNS)


class DedupCopy(LogStreamJob):
    """The log landed from a stream with each ``(installation_id, id)`` exactly once."""


PERIOD_USER = [K, "period", "user_id"]


class PeriodCounts(LogStreamJob):
    """Actions and distinct users per installation and period, maintained per batch."""

    output = "period_users"

    def period(self) -> F.Column:
        raise NotImplementedError

    def on_new_rows(self, rows: DataFrame, batch_id: int) -> None:
        periods = rows.where(F.col("date").isNotNull()).select(K, self.period().alias("period"), "user_id")
        per_user = (gather(periods, PERIOD_USER, rows.count()).groupBy(*PERIOD_USER)
                    .agg(F.count(F.lit(1)).alias("n")))
        self._write_batch_output(per_user, self.output, batch_id)

    def counts(self) -> DataFrame:
        parts = self._read_output(self.output)
        if parts is None:
            return self.spark.createDataFrame([], f"{K} int, period timestamp_ntz, actions bigint, active_users bigint")
        users = gather(parts.select(*PERIOD_USER, "n"), PERIOD_USER, parts.count()).groupBy(*PERIOD_USER).agg(F.sum("n").alias("n"))
        return users.groupBy(K, "period").agg(F.sum("n").cast("bigint").alias("actions"),
                                              F.count("user_id").alias("active_users"))


class HourlyCounts(PeriodCounts):
    """Hourly windows ``[window_start, window_start + 1 hour)``."""

    def period(self) -> F.Column:
        return hour_start("date")

    def result(self) -> DataFrame:
        return self.counts().select(K, F.col("period").alias("window_start"),
                                    "actions", "active_users")


class DailyActiveUsers(PeriodCounts):
    """Calendar days of the date as written."""

    def period(self) -> F.Column:
        return F.to_date(F.col("date"))

    def result(self) -> DataFrame:
        return self.counts().select(K, F.col("period").cast("date").alias("day"),
                                    "active_users", "actions")


class StreamSessions(LogStreamJob):
    """User sessions (30-minute gap). A batch writes the sessions of its own new rows, by hour, and touches no
    earlier ones; the pieces are merged when the sessions are read."""

    output = "session_pieces"

    def on_new_rows(self, rows: DataFrame, batch_id: int) -> None:
        self._write_batch_output(session_pieces(by_account_hour(rows, rows.count())), self.output, batch_id)

    def result(self) -> DataFrame:
        pieces = self._read_output(self.output)
        if pieces is None:
            pieces = self.spark.createDataFrame(
                [], f"{K} int, user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, actions bigint")
        return merge_sessions(pieces).select(
            K, "user_id", "session_start", "session_end", "actions",
            seconds_between("session_start", "session_end").alias("duration_seconds"))


# ---- SQL statements of the same results --------------------------------------------------

# Hourly windows of distinct dated log rows: actions and distinct users.
STREAMING_HOURLY_COUNTS_SQL = """
SELECT installation_id, date_trunc('hour', date) AS window_start, count(*) AS actions,
       count(DISTINCT user_id) AS active_users
FROM (SELECT DISTINCT installation_id, id, user_id, date FROM users_actions_log
      WHERE date IS NOT NULL)
GROUP BY 1, 2
"""

# Calendar days of distinct dated log rows.
STREAMING_DAILY_ACTIVE_USERS_SQL = """
SELECT installation_id, CAST(date AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(*) AS actions
FROM (SELECT DISTINCT installation_id, id, user_id, date FROM users_actions_log
      WHERE date IS NOT NULL)
GROUP BY 1, 2
"""

# The clean copy: one row per installation and log id.
STREAMING_DEDUP_COPY_SQL = """
SELECT DISTINCT installation_id, id, user_id, date, action_id FROM users_actions_log
"""
