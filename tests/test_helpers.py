"""Smaller building blocks: per-group numbering, labels, bound parameters, CSV readers and
the multi-sheet export."""

from __future__ import annotations

from pyspark.sql import functions as F
from fleetfold.functions.columns import name_key, ordinal_label, seconds_between, source_label
from fleetfold.operators.ordered import dense_index, group_index, kth_smallest_bound
from fleetfold.operators.topk import top_k


def test_group_index_restarts_per_group(spark):
    rows = [(k, i * 7) for k in (1, 2, 3) for i in range(50 * k)] + [(None, 5)]
    df = spark.createDataFrame(rows, "installation_id int, id bigint")
    got = group_index(df, ["installation_id"], "id", width=16).collect()
    per: dict[int, list[tuple[int, int]]] = {}
    for r in got:
        per.setdefault(r["installation_id"], []).append((r["id"], r["index"]))
    assert set(per) == {1, 2, 3}
    for pairs in per.values():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(len(pairs)))


def test_dense_index_keeps_null_keys(spark):
    df = spark.createDataFrame([(None,), (3,), (1,), (None,), (70000,)], "id bigint")
    got = sorted(r["index"] for r in dense_index(df, ["id"], F.floor(F.col("id") / 2)).collect())
    assert got == [0, 1, 2, 3, 4]


def test_kth_smallest_bound(spark):
    rows = [(1, i) for i in range(1, 1000, 3)] + [(1, 4)] * 5 + [(2, 10), (2, 20)]
    df = spark.createDataFrame(rows, "installation_id int, id bigint")
    got = {r[0]: r[1] for r in kth_smallest_bound(df, ["installation_id"], "id", 10, 8).collect()}
    assert got == {1: sorted(set(i for _, i in rows if _ == 1))[9], 2: 20}


def test_top_k_matches_full_sort(spark):
    rows = [(k, u, (u * 37 + k) % 11) for k in (1, 2) for u in range(300)]
    df = spark.createDataFrame(rows, "installation_id int, user_id bigint, n bigint")
    got = top_k(df, ["installation_id"], [F.desc("n"), F.asc("user_id")], 7, "user_id", spread=8)
    for k in (1, 2):
        expect = sorted([r for r in rows if r[0] == k], key=lambda r: (-r[2], r[1]))[:7]
        have = sorted([r for r in got.collect() if r["installation_id"] == k], key=lambda r: r["rank"])
        assert [(r["user_id"], r["rank"]) for r in have] == [(e[1], i + 1) for i, e in enumerate(expect)]


def test_labels_and_keys(spark):
    # made-up names with tabs, doubled and non-breaking spaces
    df = spark.createDataFrame([("  Ana\tMaría  ", None, 0), ("STRASSE  ß", "x", 4), ("   ", "y", 9)],
                               "name string, n string, i int")
    got = df.select(name_key("name").alias("k"), source_label("n", "i").alias("l"),
                    ordinal_label("city", "i").alias("o")).collect()
    assert [tuple(r) for r in got] == [("ana maría", "Default_0", "city_1"),
                                       ("strasse ß", "x_4", "city_5"), (None, "y_9", "city_10")]


def test_seconds_between_ignores_session_zone(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-10 01:00:00' AS a, "
                   "timestamp_ntz'2024-03-10 02:30:00.5' AS b")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(seconds_between("a", "b")).first()[0] == 5400.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _brute_sessions(rows, gap=1800):
    out = []
    by_user: dict = {}
    for k, u, i, d in rows:
        by_user.setdefault((k, u), []).append((d, i))
    for (k, u), items in by_user.items():
        items.sort()
        start = prev = None
        for d, _ in items:
            if prev is None or (d - prev).total_seconds() > gap:
                start = d
            out.append((k, u, d, start))
            prev = d
    return sorted(out)


def test_sessionize_edges_against_brute_force(spark):
    import datetime as dt
    from fleetfold.plans.sessions import sessionize
    t0 = dt.datetime(2024, 5, 1, 10, 59, 50)
    offsets = [0, 1800, 3600.000001, 3600.000001, 5000, 6500, 8000, 9500, 11000, 20000,
               20000, 21799.5, 90000]
    rows = [(1, 7, i + 1, t0 + dt.timedelta(seconds=o)) for i, o in enumerate(offsets)]
    rows += [(2, 7, 1, t0), (2, 7, 2, t0 + dt.timedelta(seconds=1801)), (1, 8, 50, t0)]
    df = spark.createDataFrame(rows, "installation_id int, user_id bigint, id bigint, date timestamp_ntz")
    got = sorted((r["installation_id"], r["user_id"], r["date"], r["session_start"])
                 for r in sessionize(df).collect())
    assert got == _brute_sessions(rows)


def test_blank_and_lower_case_in_any_script(spark):
    from fleetfold.functions.columns import is_blank, name_key
    df = spark.createDataFrame([("\t",), ("  ",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, False, True]
    names = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",)], "v string").select(name_key("v")).distinct()
    assert names.count() == 1


def test_cursor_registered_later_is_taken_in(spark, tmp_path):
    from fleetfold.jobs.cursors import CursorStore
    store = CursorStore(spark, str(tmp_path / "cursors"))
    store.ensure(spark.createDataFrame([(1, 10), (2, None)], "id int, max_ual bigint"))
    store.ensure(spark.createDataFrame([(1, 5), (2, 7), (3, 8)], "id int, max_ual bigint"))
    assert store.cursors() == {1: 10, 2: 7, 3: 8}
