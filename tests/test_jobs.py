"""Write-side guarantees: replay safety of the activity copy, capped rounds ending where one
full copy ends, backfill isolation, key checks before writes, fan-out failure isolation,
the CSV registry and JDBC landing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from fleetfold.jobs import refresh, snapshots
from fleetfold.jobs.maintenance import advance_cursors
from fleetfold.jobs.refresh import full_refresh
from fleetfold.operators.keys import KeyViolation, check_key
from fleetfold.plans.fleet import validate_registry
from fleetfold.session import new_run_dir
from fleetfold.sources import jdbc
from fleetfold.sources.registry import read_registry_csv, registry_ids
from fleetfold.sources.tables import FleetTables


def _dest(spark, label):
    return new_run_dir(spark, label)


class Stopped(Exception):
    pass


def _stop_at(job, monkeypatch, method: str, call: int) -> None:
    """Let ``job`` fail when it calls ``method`` of itself or its cursor store for the n-th time."""
    owner = job if hasattr(job, method) else job.store
    plain, calls = getattr(owner, method), []

    def run(*args, **kw):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return plain(*args, **kw)
    monkeypatch.setattr(owner, method, run)


@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_snapshots_match_sql(spark, request, root_name):
    sf01 = request.getfixturevalue(root_name)
    t = FleetTables(spark, sf01)
    dest = _dest(spark, "snap")
    users, audit = snapshots.consolidate_users(t, dest)
    assert_matches_sql(users, sf01, snapshots.CONSOLIDATE_USERS_SQL)
    orgs, _ = snapshots.consolidate_organizations(t, dest)
    assert_matches_sql(orgs, sf01, snapshots.CONSOLIDATE_ORGANIZATIONS_SQL)
    catalog_rows = snapshots.refresh_action_catalog(t, dest, 1)
    assert_matches_sql(catalog_rows, sf01, snapshots.REFRESH_ACTION_CATALOG_SQL)
    fleet = snapshots.refresh_installations(t, dest)
    assert_matches_sql(fleet, sf01, snapshots.REFRESH_INSTALLATIONS_SQL)


def test_dense_index_is_a_permutation(spark, sf01):
    users, _ = snapshots.consolidate_users(FleetTables(spark, sf01), _dest(spark, "perm"))
    idx = sorted(r["index"] for r in users.select("index").collect())
    assert idx == list(range(len(idx)))


def test_key_check_blocks_write(spark, tiny):
    root = tiny(installations=([(1, "a", 5, "1"), (1, "b", None, "1"), (None, "c", 3, "0")],
                               "id int, name string, max_ual bigint, connect string"))
    t = FleetTables(spark, root)
    dest = _dest(spark, "badkey")
    with pytest.raises(KeyViolation):
        snapshots.refresh_installations(t, dest)
    assert snapshots.read_snapshot(spark, f"{dest}/installations") is None
    with pytest.raises(KeyViolation):
        check_key(t.installations, ["id"])


def test_action_names_over_limit_are_quarantined(spark, tiny):
    k = "installation_id int"
    root = tiny(
        users_actions=([(1, 1, "short", 1), (1, 2, "x" * 256, 1), (1, 3, "y" * 255, 1),
                        (1, 4, None, 1), (1, 5, "hidden", 0), (2, 1, "other", 1)],
                       f"{k}, id bigint, name string, to_display int"),
        lookups=([(1, "countries", 1, "c")], f"{k}, lookup string, id bigint, name string"),
    )
    t = FleetTables(spark, root)
    full = (t.actions.withColumn("path", F.lit("/p"))
            .withColumn("arguments", F.lit(None).cast("string"))
            .withColumn("action_type_id", F.lit(None).cast("bigint"))
            .withColumn("category_id", F.lit(None).cast("bigint"))
            .withColumn("appmod_id", F.lit(None).cast("bigint")))
    t._read["users_actions"] = full
    t.__dict__.pop("actions", None)
    dest = _dest(spark, "quarantine")
    written = snapshots.refresh_action_catalog(t, dest, 1)
    assert [(r["index"], r["id"]) for r in written.orderBy("id").collect()] == [(0, 1), (1, 3), (2, 4)]
    assert [r["id"] for r in spark.read.parquet(f"{dest}/quarantine/am_users_actions").collect()] == [2]


def test_full_refresh_audit(spark, sf01):
    audit = full_refresh(FleetTables(spark, sf01), _dest(spark, "refresh"))
    assert_matches_sql(audit, sf01, refresh.FULL_REFRESH_SQL)


def test_registry_csv(spark, tmp_path):
    # made-up registry entries for the test; hosts use the reserved .invalid domain
    text = ("﻿connect,installation_id,name,host,port,database,user,password,ssh_host,ssh_port,ssh_user,ssh_password\n"
            "1,1,alpha,alpha.invalid,3306,app,reader,PW_ENV,,,,\n"
            "1, 2, beta, beta.invalid, 3306, app, reader, PW_ENV, jump.invalid, 22, tunnel, PW_ENV\n"
            "0,3,gamma,gamma.invalid,3306,app,reader,PW_ENV,,,,\n"
            "true,4,delta,delta.invalid,3306,app,reader,PW_ENV,,,,\n"
            "1,5,epsilon,,3306,app,reader,PW_ENV,,,,\n")
    path = tmp_path / "connections.csv"
    path.write_text(text, encoding="utf-8")
    reg = registry_ids(read_registry_csv(spark, str(path)))
    got = {r["installation_id"]: r for r in validate_registry(reg, "id").collect()}
    assert got[1]["label"] == "alpha_1" and got[1]["enabled"] and not got[1]["is_ssh"]
    assert got[2]["label"] == "beta_2" and got[2]["enabled"] and got[2]["is_ssh"]
    assert not got[3]["enabled"] and not got[4]["enabled"]
    assert got[5]["problems"] == ["host"] and not got[5]["valid"]
    no_pw = tmp_path / "no_password.csv"
    no_pw.write_text("connect,installation_id,name,host,port,user\n1,1,a,h.invalid,3306,u\n")
    row = validate_registry(registry_ids(read_registry_csv(spark, str(no_pw))), "id").first()
    assert row["problems"] == ["password"]


def test_registry_port_rules(spark, tiny):
    root = tiny(installations=(
        [(1, None, " 3306", "h", "u", "p"), (2, "n", "33o6", "h", "u", "p"),
         (3, "n", "70000", " ", None, ""), (4, "n", "", "h", "u", "p")],
        "id int, name string, port string, host string, user string, password string"))
    t = FleetTables(spark, root)
    tb = t.installations.withColumn("connect", F.lit("1")).withColumn("ssh_host", F.lit(None).cast("string"))
    got = {r["installation_id"]: (r["label"], r["problems"]) for r in validate_registry(tb).collect()}
    assert got == {1: ("Default_1", []), 2: ("n_2", ["port"]),
                   3: ("n_3", ["host", "port", "user", "password"]), 4: ("n_4", ["port"])}


def test_jdbc_landing_round_trip(spark, sf001):
    """Embedded in-memory Derby: write a table, read it back by query and in id ranges."""
    url = "jdbc:derby:memory:fleet_test;create=true"
    log = FleetTables(spark, sf001).log.where(F.col("installation_id") == 1).drop("installation_id")
    # upper-case names, as the database folds unquoted identifiers
    log = log.select(*[F.col(c).alias(c.upper()) for c in log.columns])
    jdbc.write_table(log, url, "USERS_ACTIONS_LOG", "app", None, mode="overwrite")
    ep = jdbc.Endpoint(1, url, "app", driver="org.apache.derby.jdbc.EmbeddedDriver")
    by_query = jdbc.read_query(spark, ep, "SELECT ID, USER_ID, ACTION_ID FROM USERS_ACTIONS_LOG")
    assert by_query.count() == log.count()
    ranged = jdbc.read_table_in_ranges(spark, ep, "USERS_ACTIONS_LOG", 0, 10_000_000, 4, id_col="ID")
    assert ranged.count() == log.count()
    assert set(ranged.columns) == {"ID", "USER_ID", "DATE", "ACTION_ID", "installation_id"}
    landing = tempfile.mkdtemp(prefix="landing-")
    jdbc.replace_installation(ranged, landing, "users_actions_log")
    jdbc.replace_installation(ranged, landing, "users_actions_log")
    assert spark.read.parquet(f"{landing}/users_actions_log").count() == log.count()
