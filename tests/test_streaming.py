"""Streams over a landed log that grows between runs: each row lands once across batches
and restarts, aggregates equal the batch reports, and late rows update old results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from fleetfold.plans import activity, quality, sessions
from fleetfold.schemas import ACTIVITY_LOG
from fleetfold.session import new_run_dir
from fleetfold.sources.tables import FleetTables
from fleetfold.streaming import jobs as streams


def _landing(spark, sf01, parts_now, parts_later):
    """A landing folder holding the first ``parts_now`` slices of the log; returns the
    folder and a function that appends the remaining slices (plus repeated rows)."""
    folder = new_run_dir(spark, "landing")
    log = spark.read.parquet(f"{sf01}/users_actions_log.parquet")
    total = parts_now + parts_later
    sliced = log.withColumn("_s", F.pmod(F.col("id"), F.lit(total)))
    for i in range(parts_now):
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)

    def add_rest():
        for i in range(parts_now, total):
            sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)
        # copies of rows that landed in the first run, arriving again much later
        log.where(F.col("id") % 97 == 0).coalesce(1).write.mode("append").parquet(folder)
    return folder, add_rest


def _run_twice(spark, sf01, job_cls):
    folder, add_rest = _landing(spark, sf01, 2, 2)
    t = FleetTables(spark, sf01)
    dest = new_run_dir(spark, "stream")
    job_cls(t, dest, source=folder, max_files_per_trigger=1).run()
    add_rest()
    return job_cls(t, dest, source=folder, max_files_per_trigger=1).run()


def test_dedup_copy_across_batches_and_restart(spark, sf01):
    result = _run_twice(spark, sf01, streams.DedupCopy)
    assert_matches_sql(result, sf01, quality.DEDUPE_ACTIVITY_LOG_SQL)


def test_hourly_and_daily_counts_across_batches(spark, sf01):
    assert_matches_sql(_run_twice(spark, sf01, streams.HourlyCounts), sf01,
                       streams.STREAMING_HOURLY_COUNTS_SQL)
    assert_matches_sql(_run_twice(spark, sf01, streams.DailyActiveUsers), sf01,
                       activity.DAILY_ACTIVE_USERS_SQL)


def test_sessions_across_batches(spark, sf01):
    assert_matches_sql(_run_twice(spark, sf01, streams.StreamSessions), sf01,
                       sessions.USER_SESSIONS_SQL)


def test_replayed_batch_replaces_its_own_output(spark, sf01):
    t = FleetTables(spark, sf01)
    job = streams.DedupCopy(t, new_run_dir(spark, "replay"))
    batch = spark.read.parquet(f"{sf01}/users_actions_log.parquet")
    sink = job.sink()
    sink(batch, 0)
    sink(batch, 0)  # the same batch again, as after a crash before the checkpoint commit
    sink(batch.where(F.col("id") % 2 == 0), 1)  # a later batch of repeats only
    landed = job.landed()
    assert landed.count() == landed.select("installation_id", "id").distinct().count()
    assert_matches_sql(job.result(), sf01, quality.DEDUPE_ACTIVITY_LOG_SQL)


def test_late_row_merges_sessions_and_updates_its_hour(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    first = [(1, 1, 7, t0, 1), (1, 2, 7, t0 + dt.timedelta(minutes=40), 1),
             (1, 3, 8, t0 + dt.timedelta(hours=5), 1)]
    late = [(1, 4, 7, t0 + dt.timedelta(minutes=20), 1),  # bridges the two sessions of user 7
            (1, 2, 7, t0 + dt.timedelta(minutes=40), 1)]  # a repeat of a landed row
    folder = new_run_dir(spark, "late")
    spark.createDataFrame(first, ACTIVITY_LOG).coalesce(1).write.parquet(folder)
    fleet = new_run_dir(spark, "late-fleet")
    t = FleetTables(spark, fleet)
    dest_s, dest_h = new_run_dir(spark, "late-s"), new_run_dir(spark, "late-h")
    before = rows_of(streams.StreamSessions(t, dest_s, source=folder).run()
                     .select("user_id", "session_start", "actions"))
    assert before == [(7, t0, 1), (7, t0 + dt.timedelta(minutes=40), 1),
                      (8, t0 + dt.timedelta(hours=5), 1)]
    streams.HourlyCounts(t, dest_h, source=folder).run()
    spark.createDataFrame(late, ACTIVITY_LOG).coalesce(1).write.mode("append").parquet(folder)
    after = rows_of(streams.StreamSessions(t, dest_s, source=folder).run()
                    .select("user_id", "session_start", "session_end", "actions"))
    assert after == [(7, t0, t0 + dt.timedelta(minutes=40), 3),
                     (8, t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=5), 1)]
    hours = rows_of(streams.HourlyCounts(t, dest_h, source=folder).run()
                    .select("window_start", "actions", "active_users"))
    assert hours == [(t0, 3, 1), (t0 + dt.timedelta(hours=5), 1, 1)]


def test_replayed_session_batches_give_the_same_sessions(spark, sf01):
    t = FleetTables(spark, sf01)
    job = streams.StreamSessions(t, new_run_dir(spark, "replay-sessions"))
    log = spark.read.parquet(f"{sf01}/users_actions_log.parquet")
    sink = job.sink()
    first, second = log.where(F.col("id") % 3 != 0), log.where(F.col("id") % 3 == 0)
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        sink(batch, batch_id)  # each batch twice, as after a stop before its commit
    assert_matches_sql(job.result(), sf01, sessions.USER_SESSIONS_SQL)


def test_merged_sessions_equal_sessions_of_all_rows(spark):
    # Made-up pauses around the gap, long sessions over midnight, and equal starts.
    pauses = [0, 1, 1799, 1800, 1801, 1700, 1790, 3600] * 40
    start = dt.datetime(2024, 1, 1, 20)
    dates = [start + dt.timedelta(seconds=sum(pauses[:i + 1])) for i in range(len(pauses))]
    rows = spark.createDataFrame([(1, i, i * 7 % 2, d) for i, d in enumerate(dates)],
                                 "installation_id int, id bigint, user_id bigint, date timestamp_ntz")

    def found(part):
        return (sessions.sessionize(part).groupBy("installation_id", "user_id", "session_start")
                .agg(F.max("date").alias("session_end"), F.count("*").alias("actions")))
    pieces = found(rows.where("id % 5 < 2")).unionByName(found(rows.where("id % 5 >= 2")))
    columns = ["user_id", "session_start", "session_end", "actions"]
    assert rows_of(streams.merge_sessions(pieces).select(*columns)) == rows_of(found(rows).select(*columns))
