"""Landing from the registry, registry files, and accounts over successive loads."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from fleetfold import run
from fleetfold.jobs import landing, refresh, snapshots
from fleetfold.jobs.isolation import run_together
from fleetfold.plans import loads
from fleetfold.session import new_run_dir
from fleetfold.sources import jdbc
from fleetfold.sources.registry import REGISTRY_COLUMNS, parse_registry_files
from fleetfold.sources.tables import FleetTables
from fleetfold.sources.versions import VersionedTable


def test_halves_find_the_broken_ones():
    done: list[int] = []

    def work(ids):
        if {3, 7} & set(ids):
            raise ValueError(f"no {ids}")
        done.extend(ids)

    errors = run_together(work, list(range(10)))
    assert sorted(errors) == [3, 7] and "no [3]" in errors[3]
    assert sorted(done) == [0, 1, 2, 4, 5, 6, 8, 9] and run_together(work, []) == {}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_land_sources_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(run.land_sources(spark, root), root, landing.LAND_SOURCES_SQL)


REGISTRY = ("id int, name string, connect string, host string, port string, database string, user string, "
            "password string, ssh_host string")


def entry(k: int, **fields) -> tuple:
    """A made-up registry entry."""
    row = {"id": k, "name": f"n{k}", "connect": "1", "host": "h.invalid", "port": "3306", "database": "app",
           "user": "reader", "password": "PW", "ssh_host": ""}
    return tuple((row | fields).values())


def test_a_broken_source_keeps_its_old_rows(spark):
    registry = spark.createDataFrame([entry(1), entry(2), entry(3), entry(4, port="x"), entry(5, connect="0")], REGISTRY)
    rows = {1: [(1, "a")], 2: [(1, "b"), (1, "b")], 3: [], 5: [(9, "z")]}
    broken: set[int] = set()

    def source(table, ids):
        found = spark.createDataFrame([(k, *row) for k in ids for row in rows[k]], "installation_id int, id int, v string")
        fails = F.raise_error(F.lit("source is down")).cast("string")
        return found.withColumn("v", F.when(F.col("installation_id").isin([*broken, -1]) & (F.lit(table) == "t"), fails)
                                .otherwise(F.col("v")))

    target = landing.Landing(spark, new_run_dir(spark, "landing"))
    first = target.run(registry, source, ("t", "u"))
    good = [(1, "ok", 1), (2, "ok", 2), (3, "ok", 0), (4, "rejected", None)]
    assert rows_of(first) == sorted([(k, t, *rest) for k, *rest in good for t in "tu"], key=repr)
    broken.add(2)
    rows[1], rows[2] = [(5, "new")], [(6, "new")]
    second = {(r.installation_id, r.table_name): (r.status, r.rows) for r in target.run(registry, source, ("t", "u")).collect()}
    assert second[2, "t"] == ("failed", None) and second[1, "t"] == ("ok", 1) and second[2, "u"] == ("ok", 1)
    assert rows_of(target.read("t").select("installation_id", "id")) == [(1, 5), (2, 1), (2, 1)]
    assert rows_of(target.read("u").select("installation_id", "id")) == [(1, 5), (2, 6)]
    error = target.state().where("status = 'failed'").first()
    assert (error.installation_id, error.table_name) == (2, "t") and "source is down" in error.error
    assert target.read("never") is None


def test_land_from_databases(spark):
    """Two embedded in-memory databases land; a third that does not exist fails alone."""
    endpoints = {}
    for k in (1, 2, 3):
        url = f"jdbc:derby:memory:landing_{k}" + (";create=true" if k < 3 else "")
        endpoints[k] = jdbc.Endpoint(k, url, "app", driver="org.apache.derby.jdbc.EmbeddedDriver")
        if k < 3:
            users = spark.createDataFrame([(i, f"u{i}") for i in range(10 * k)], "ID int, NAME string")
            jdbc.write_table(users, url, "USERS", "app", None, mode="overwrite")
    registry = spark.createDataFrame([entry(k) for k in endpoints], REGISTRY)
    target = landing.Landing(spark, new_run_dir(spark, "databases"))
    found = target.run(registry, jdbc.database_source(spark, endpoints, ids_per_read=7), ("users",))
    assert rows_of(found) == [(1, "users", "ok", 10), (2, "users", "ok", 20), (3, "users", "failed", None)]
    assert target.read("users").count() == 30
    assert jdbc.registry_endpoints(registry)[2].url == "jdbc:mysql://h.invalid:3306/app"


def by_csv_module(text: str | None) -> list[tuple]:
    records = [r for r in csv.reader(io.StringIO((text or "").removeprefix("﻿"), newline=""), skipinitialspace=True)
               if r and r != [""]]
    header = records[0] if records else []
    places = [header.index(c) if c in header else None for c in REGISTRY_COLUMNS]
    return [tuple(None if p is None or p >= len(r) else r[p] for p in places) for r in records[1:]]


# Made-up files with quotes, line breaks and gaps in all places.
ODD_FILES = [None, "", "﻿", "\n\n", "connect", 'connect,name\n1,"a ""b"", c\r\nd",x\n \n,\n"",', "name,connect\r\n\r\nx\r\n  \" y\" ,1\r\n",
             'name\n"open, 1\nnext', "name,name\na,b", 'connect,"na""me",name\r1,2,3\r', "name\n" + '"' + "long \"\" " * 500 + '"']


def test_registry_files_like_the_csv_module(spark, sf001):
    given = [r.content for r in FleetTables(spark, sf001).table("registry_files").collect()]
    files = spark.createDataFrame(list(enumerate([*given, *ODD_FILES])), "file_id int, content string")
    want = [(k, *row) for k, text in enumerate([*given, *ODD_FILES]) for row in by_csv_module(text)]
    assert rows_of(parse_registry_files(files)) == sorted(want, key=repr)


def test_registry_from_csv_validates_like_the_fleet_table(spark, tiny):
    # made-up entries
    text = ("connect,installation_id,name,host,port,user,password,ssh_host\n1, 7,x,h.invalid,3306,u,PW,\n"
            '1 ,,,"\t",0,u,,j.invalid\n')
    root = tiny(registry_files=([(1, text), (2, "name\ny"), (3, None)], "file_id bigint, content string"))
    found = run.registry_from_csv(spark, root)
    assert rows_of(found) == sorted([(1, 7, "x_7", True, False, True, ()),
                                     (1, None, "_", False, True, False, ("host", "port", "password")),
                                     (2, None, "y_0", False, False, False, ("host", "port", "user", "password"))], key=repr)


@pytest.mark.parametrize("root_name", ["sf01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (loads.user_account_history, loads.USER_ACCOUNT_HISTORY_SQL),
    (loads.activity_with_past_accounts, loads.ACTIVITY_WITH_PAST_ACCOUNTS_SQL)])
def test_accounts_over_loads_match_sql(spark, request, root_name, query, sql):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(FleetTables(spark, root)), root, sql)


SNAPSHOTS = ("installation_id int, load_id bigint, load_started_at timestamp_ntz, load_status string, id bigint, organization_id bigint, "
             "name string, role string, language_id bigint, creation_date timestamp_ntz, is_adminisrator int, active int, "
             "create_research_group int, varieties int")


def account(load: int, user: int, role: str = "r", status: str | None = "ok") -> tuple:
    return (1, load, None, status, user, 3, "n", role, None, None, 0, 1, 0, 0)


def test_an_account_that_leaves_and_returns_has_two_versions(spark, tiny):
    rows = [account(1, 1), account(1, 2), account(2, 2), account(3, 1, status="failed"), account(3, 2, "x"),
            account(4, 1), account(4, 2, "x"), account(5, 1), account(5, 2), account(6, 1, status=None)]
    root = tiny(user_snapshots=(rows, SNAPSHOTS), installations=([(1, "1"), (2, "1")], "id int, connect string"))
    t = FleetTables(spark, root)
    versions = loads.user_account_history(t).select("user_id", "role", "from_load", "to_load")
    assert rows_of(versions) == [(1, "r", 1, 2), (1, "r", 4, None), (2, "r", 1, 4), (2, "r", 5, None), (2, "x", 4, 5)]
    users, audit = snapshots.consolidate_last_good_users(t, new_run_dir(spark, "good"))
    assert rows_of(users.select("user_id", "load_id", "stale")) == [(1, 5, True), (2, 5, True)]
    assert rows_of(audit.select("installation_id", "rows", "status")) == [(1, 2, "ok"), (2, 0, "no_good_load")]


def test_last_good_users_match_sql(spark, sf01):
    assert_matches_sql(run.consolidate_last_good_users(spark, sf01), sf01, snapshots.CONSOLIDATE_LAST_GOOD_USERS_SQL)


def test_replacing_a_table_by_its_own_rows(spark):
    table = VersionedTable(spark, new_run_dir(spark, "versions"))
    assert table.read() is None
    old = table.replace(spark.range(5))
    table.replace(table.read().where("id > 2"))
    assert old.count() == 5 and table.read().count() == 2


def test_full_refresh_goes_on_without_a_broken_installation(spark, sf001):
    root = new_run_dir(spark, "broken")
    t = FleetTables(spark, sf001)
    for name in ("users_actions_log", "users_actions", "users", "organizations", "lookups"):
        t.table(name).write.partitionBy("installation_id").parquet(f"{root}/{name}.parquet")
    t.installations.write.parquet(f"{root}/installations.parquet")
    enabled = [r.installation_id for r in snapshots.enabled_installations(t).collect()]
    broken = next(r.installation_id for r in t.users.groupBy("installation_id").count().orderBy("installation_id").collect()
                  if r.installation_id in enabled)
    disabled = next(r.installation_id for r in t.users.collect() if r.installation_id not in enabled)
    for k in (broken, disabled):
        for file in Path(root.removeprefix("file:"), "users.parquet", f"installation_id={k}").glob("*.parquet"):
            (file.parent / f".{file.name}.crc").unlink()
            file.write_bytes(b"not a table")
    dest = new_run_dir(spark, "refresh-broken")
    found = {(r.job, r.installation_id): (r.rows, r.status) for r in refresh.full_refresh(FleetTables(spark, root), dest).collect()}
    whole = {(r.job, r.installation_id): (r.rows, r.status)
             for r in refresh.full_refresh(t, new_run_dir(spark, "refresh-whole")).collect()}
    hit = {key for key in whole if found[key] != whole[key]}
    assert hit == {("consolidate_users", broken), ("activity_delta", broken)}
    assert {found[key] for key in hit} == {(0, "failed")}
    assert {r.installation_id for r in spark.read.parquet(f"{dest}/audit/full_refresh_errors").collect()} == {broken}
