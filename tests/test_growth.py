"""Work per task, per round and per shuffle stays the same when the log grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from fleetfold.jobs.destination import compared_log
from fleetfold.operators import dedupe, joins
from fleetfold.plans import activity, approx, presence, sessions
from fleetfold.session import new_run_dir
from fleetfold.sources.tables import FleetTables
from fleetfold.streaming import jobs as streams

LOG = "installation_id int, id bigint, user_id bigint, date timestamp_ntz, action_id bigint"


@pytest.fixture
def log(spark):
    """300 rows of two installations, every tenth landed twice."""
    rows = spark.range(300).select(
        (F.col("id") % 2).cast("int").alias("installation_id"), "id", (F.col("id") % 7).alias("user_id"),
        F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, cast(id * 11 as int))").alias("date"),
        (F.col("id") % 5).alias("action_id"))
    return rows.unionByName(rows.where("id % 10 = 0"))


@pytest.fixture
def tables(spark, log, tmp_path):
    log.write.parquet(f"{tmp_path}/users_actions_log.parquet")
    for name, rows, schema in [
            ("installations", [(0, "1", 0), (1, "1", 0)], "id int, connect string, max_ual bigint"),
            ("users", [(k, i, 1) for k in (0, 1) for i in range(7)], "installation_id int, id bigint, organization_id bigint"),
            ("users_actions", [(k, i, 1) for k in (0, 1) for i in range(5)], "installation_id int, id bigint, to_display int")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return FleetTables(spark, str(tmp_path))


def shuffles(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_streams_write_few_files(spark, tables):
    """Rows of one installation and span of ids go to one file, whatever the number of tasks."""
    for job in (streams.DedupCopy, streams.StreamSessions):
        stream = job(tables, new_run_dir(spark, "few-files"))
        stream.run()
        assert len(stream.landed().inputFiles()) == 2
        assert stream.landed().count() == 300


def test_larger_logs_are_dealt_to_more_tasks(log):
    for distinct in (dedupe.distinct_log, dedupe.distinct_by_span):
        assert distinct(log, 100 * dedupe.ROWS_PER_TASK).rdd.getNumPartitions() == 100
        assert distinct(log, 100 * dedupe.ROWS_PER_TASK).count() == distinct(log, 1).count() == 300


def test_comparing_a_large_log_uses_more_tasks(spark, log, monkeypatch, capsys):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 10)
    cursors = spark.createDataFrame([(0, 100), (1, 100)], "installation_id int, max_ual bigint")
    compared = compared_log(log, log.withColumn("run_id", F.lit(1)), cursors, False)
    assert any(", 66)" in line for line in shuffles(compared, capsys))
    assert compared.count() == 300


def test_log_rows_are_shuffled_once_for_sessions(tables, capsys):
    assert len(shuffles(sessions.user_sessions(tables), capsys)) <= 2


def test_log_rows_and_moments_are_shuffled_once_for_presence(tables, capsys):
    assert len(shuffles(presence.peak_online_users(tables), capsys)) <= 3


def test_rhythm_of_accounts_is_taken_from_rows_gathered_by_hour(tables, capsys):
    rows = [line for line in shuffles(presence.automated_accounts(tables), capsys) if "_hour#" in line]
    assert rows and not any(" id#" in line.split("),")[0] for line in rows)


def test_rhythm_of_accounts_takes_two_shuffles(tables, capsys):
    assert len(shuffles(presence.automated_accounts(tables), capsys)) == 2


def test_daily_counts_of_a_large_log_use_more_tasks(spark, tables, monkeypatch, capsys):
    stream = streams.DailyActiveUsers(tables, new_run_dir(spark, "many-rows"))
    assert stream.run().count() == 6  # three days of two installations, seven users each
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1)
    assert any("user_id#" in line and ", 42)" in line for line in shuffles(stream.counts(), capsys))


def test_tasks_of_a_large_log_are_not_merged(spark, log, capsys):
    usual, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 8 * cores)
    try:
        for rows, fixed in ((cores * dedupe.ROWS_PER_TASK, False), (cores * dedupe.ROWS_PER_TASK + 1, True)):
            assert ("REPARTITION_BY_NUM" in shuffles(dedupe.gather(log, ["id"], rows), capsys)[0]) == fixed
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_log_with_names_is_dealt_to_more_tasks_when_large(tables, monkeypatch, capsys):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 10)
    assert any("id#" in line and ", 33)" in line for line in shuffles(activity.dated_log(tables), capsys))


def test_daily_counts_write_few_files(spark, tables):
    stream = streams.DailyActiveUsers(tables, new_run_dir(spark, "few-files"))
    stream.run()
    assert len(stream.landed().inputFiles()) == 2


def test_reports_on_a_large_log_use_more_tasks(tables, monkeypatch, capsys):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 10)
    assert any("id#" in line and ", 33)" in line for line in shuffles(approx.approx_top_actions(tables), capsys))


def test_rows_of_a_busy_user_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 10)
    users = spark.createDataFrame([(1, 7, "busy"), (1, 8, "calm"), (2, 7, "other"), (1, None, "nobody")],
                                  "installation_id int, user_id bigint, username string")
    of = {7: "busy", 8: "calm", 9: None, None: None}
    rows = [(1, i, 7 if i < 200 else [8, 9, None][i % 3]) for i in range(300)]
    log = spark.createDataFrame(rows, "installation_id int, id bigint, user_id bigint")
    found = (joins.attach_spread(log, users, log, 300, most=50)
             .select("id", "user_id", "username", F.spark_partition_id().alias("task")).collect())
    assert sorted((r.id, r.username) for r in found) == [(i, of[user]) for _, i, user in rows]
    assert len({r.task for r in found if r.user_id == 7}) > 1
