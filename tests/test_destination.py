"""Appending to, reconciling, repairing and compacting a log that stopped runs have left."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from fleetfold import run
from fleetfold.jobs import destination
from fleetfold.jobs.destination import DestinationAppend, compact_log
from fleetfold.session import new_run_dir
from fleetfold.sources.tables import FleetTables
from fleetfold.sources.versions import VersionedTable


@pytest.mark.parametrize("root_name", ["sf01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (run.append_to_destination, destination.APPEND_TO_DESTINATION_SQL),
    (run.reconcile_consolidated_log, destination.RECONCILE_CONSOLIDATED_LOG_SQL),
    (run.repair_consolidated_log, destination.REPAIR_CONSOLIDATED_LOG_SQL)])
def test_matches_sql(spark, request, root_name, query, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, sql)


class Stop(Exception):
    """Ends a run midway."""


@pytest.mark.parametrize("stop_before", ["plan", "append", "audit", "record", "publish"])
def test_a_stopped_append_is_completed_by_the_next(spark, sf001, monkeypatch, stop_before):
    t = FleetTables(spark, sf001)
    existing, saved = t.table("consolidated_log"), t.table("copy_cursors")
    whole = DestinationAppend(t, new_run_dir(spark, "append"), existing, saved)
    whole.run()
    dest = new_run_dir(spark, "append-stopped")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(DestinationAppend, stop_before, lambda *a: (_ for _ in ()).throw(Stop()))
        DestinationAppend(t, dest, existing, saved).run()
    again = DestinationAppend(t, dest, existing, saved)
    again.run()
    columns = ["installation_id", "id", "user_id", "date", "action_id"]
    assert rows_of(again.destination().select(columns)) == rows_of(whole.destination().select(columns))
    assert again.store.cursors() == whole.store.cursors()
    assert DestinationAppend(t, dest, existing, saved).run()[0].isEmpty()


def test_half_written_rows_are_not_appended_again(spark, sf01):
    t = FleetTables(spark, sf01)
    job = DestinationAppend(t, new_run_dir(spark, "append-half"), t.table("consolidated_log"), t.table("copy_cursors"))
    missing = job.missing(job.plan().bounds)
    half = missing.where(F.col("id") % 3 == 0).withColumn("run_id", F.lit(99).cast("bigint"))
    half.select(destination.LOG_COLUMNS).write.mode("append").parquet(job.appended_path)
    n = missing.count()
    appended, audit = job.run()
    assert 0 < appended.count() < n and appended.where("id % 3 = 0").isEmpty()
    assert "skipped_no_cursor" in {r.status for r in audit.collect()}


def test_mending_again_changes_nothing(spark, sf001):
    t = FleetTables(spark, sf001)
    table = VersionedTable(spark, new_run_dir(spark, "repair"))
    once = rows_of(destination.repair_log(t, t.table("consolidated_log"), t.table("copy_cursors"), table))
    mended = table.read()
    assert rows_of(destination.repair_log(t, mended, t.table("copy_cursors"), table)) == once
    found = destination.reconcile_log(t, table.read(), t.table("copy_cursors"), new_run_dir(spark, "reconcile"))
    assert {r.problem for r in found.collect()} <= {"unknown"}


def test_compaction_leaves_fewer_files_and_the_same_rows(spark, odd, monkeypatch):
    log = FleetTables(spark, odd).table("consolidated_log")
    folder = new_run_dir(spark, "compact")
    log.repartition("installation_id", "run_id").write.partitionBy("installation_id", "run_id").parquet(f"{folder}/runs")
    table = VersionedTable(spark, f"{folder}/log")
    table.publish(f"{folder}/runs")

    def files() -> dict[int, int]:
        rows = table.read().select("installation_id", F.input_file_name().alias("file")).distinct()
        return {r.installation_id: r["count"] for r in rows.groupBy("installation_id").count().collect()}

    want, before = rows_of(log), files()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(VersionedTable, "publish", lambda *a: (_ for _ in ()).throw(Stop()))
        compact_log(table)
    assert files() == before
    for size, most in ((200, None), (10**6, 1)):
        assert rows_of(compact_log(table, size).select(log.columns)) == want
        after = files()
        assert all(after[k] < before[k] or before[k] == 1 for k in before) and (most is None or set(after.values()) == {most})
