"""Approximate reports against exact answers, the audit sample against its size bounds,
the navigation ranking against a brute-force power iteration, and the models against
held-out data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import duck, scale_dir
from fleetfold.plans import anomalies, approx, models, navigation
from fleetfold.schemas import ACTIVITY_LOG
from fleetfold.sources.tables import FleetTables


def _exact_user_counts(root):
    rows = duck(root).execute("""
        SELECT installation_id, user_id, count(*) AS c
        FROM (SELECT DISTINCT installation_id, id, user_id FROM users_actions_log
              WHERE user_id IS NOT NULL) GROUP BY 1, 2""").fetchall()
    per: dict[int, list[int]] = {}
    for k, _, c in rows:
        per.setdefault(k, []).append(c)
    return {k: sorted(v) for k, v in per.items()}


def test_quantiles_within_rank_bound(spark, sf01):
    exact = _exact_user_counts(sf01)
    got = approx.approx_activity_quantiles(FleetTables(spark, sf01)).collect()
    assert {r["installation_id"] for r in got} == set(exact)
    for r in got:
        values = exact[r["installation_id"]]
        n = len(values)
        assert r["users"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf01):
    rows = duck(sf01).execute("""
        SELECT installation_id, action_id, count(*) AS c,
               sum(count(*)) OVER (PARTITION BY installation_id) AS n
        FROM (SELECT DISTINCT installation_id, id, action_id FROM users_actions_log
              WHERE action_id IS NOT NULL) GROUP BY 1, 2""").fetchall()
    truth = {(k, a): (c, n) for k, a, c, n in rows}
    got = {(r["installation_id"], r["action_id"]): r["est_uses"]
           for r in approx.approx_top_actions(FleetTables(spark, sf01)).collect()}
    for key, (c, n) in truth.items():
        if c / n >= 0.02:
            assert key in got
        if c / n < 0.015:
            assert key not in got
    for key, est in got.items():
        c, n = truth[key]
        assert abs(est - c) <= 0.005 * n


def test_distinct_users_estimates(spark, sf01):
    exact = {(k, m): u for k, m, u in duck(sf01).execute("""
        SELECT installation_id, CAST(date_trunc('month', date) AS DATE), count(DISTINCT user_id)
        FROM users_actions_log WHERE date IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = approx.approx_distinct_users_monthly(FleetTables(spark, sf01)).collect()
    assert {(r["installation_id"], r["month"]) for r in got} == set(exact)
    for r in got:
        e = exact[(r["installation_id"], r["month"])]
        assert r["est_active_users"] == e if e < 10 else abs(r["est_active_users"] - e) <= 0.05 * e


def test_sample_is_reproducible_and_sized(spark, sf01):
    t = FleetTables(spark, sf01)
    a = approx.sampled_activity_audit(t, seed=11)
    b = approx.sampled_activity_audit(t, seed=11)
    c = approx.sampled_activity_audit(t, seed=12)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert rows_a != sorted(tuple(r) for r in c.collect())
    sizes = {r[0]: r[1] for r in a.groupBy("installation_id").count().collect()}
    totals = dict(duck(sf01).execute("""SELECT installation_id, count(DISTINCT id)
                                        FROM users_actions_log GROUP BY 1""").fetchall())
    for k, n in totals.items():
        assert abs(sizes.get(k, 0) - n / 100) <= 4 * math.sqrt(n * 0.0099) + 1
    keys = [(r[0], r[1]) for r in rows_a]
    assert len(keys) == len(set(keys))
    log = {(r[0], r[1]): tuple(r) for r in duck(sf01).execute(
        "SELECT installation_id, id, user_id, date, action_id FROM users_actions_log").fetchall()}
    assert all(log[(r[0], r[1])] == r for r in rows_a)


def _power_iteration(edges: pd.DataFrame, d: float = 0.85, steps: int = 500) -> dict:
    nodes = sorted(set(edges["src"]) | set(edges["dst"]))
    n = len(nodes)
    out = edges.groupby("src")["n"].sum().to_dict()
    rank = {a: 1 / n for a in nodes}
    for _ in range(steps):
        dangling = sum(rank[a] for a in nodes if a not in out)
        new = {a: (1 - d) / n + d * dangling / n for a in nodes}
        for s, t_, w in edges[["src", "dst", "n"]].itertuples(index=False):
            new[t_] += d * rank[s] * w / out[s]
        rank = new
    return rank


def test_transition_rank_matches_power_iteration(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    # one user walks 1 -> 2 -> 3 -> 1 -> 2, another 2 -> 2 -> 4 (4 has no way out);
    # a repeated row and a row without user are made-up noise that must not count
    rows = [(1, i + 1, 10, t0, a) for i, a in enumerate([1, 2, 3, 1, 2])]
    rows += [(1, 10 + i, 11, t0, a) for i, a in enumerate([2, 2, 4])]
    rows += [(1, 2, 10, t0, 2), (1, 50, None, t0, 9), (2, 1, 10, t0, 5), (2, 2, 10, t0, 6)]
    spark.createDataFrame(rows, ACTIVITY_LOG).write.parquet(str(tmp_path / "users_actions_log.parquet"))
    got = navigation.action_transition_rank(FleetTables(spark, str(tmp_path))).collect()
    by_inst: dict[int, dict[int, float]] = {}
    for r in got:
        by_inst.setdefault(r["installation_id"], {})[r["action_id"]] = r["rank"]
    edges1 = pd.DataFrame({"src": [1, 2, 3, 1, 2, 2], "dst": [2, 3, 1, 2, 2, 4], "n": [1] * 6})
    edges1 = edges1.groupby(["src", "dst"], as_index=False)["n"].sum()
    expected = _power_iteration(edges1)
    assert set(by_inst[1]) == set(expected)
    for a, v in expected.items():
        assert abs(by_inst[1][a] - v) < 1e-9
    assert abs(sum(by_inst[1].values()) - 1) < 1e-9
    assert set(by_inst[2]) == {5, 6}


def test_transition_rank_sums_to_one(spark, sf01):
    got = navigation.action_transition_rank(FleetTables(spark, sf01))
    for r in got.groupBy("installation_id").agg(F.sum("rank").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9


def test_next_action_beats_popularity_on_later_rows(spark, sf01):
    """Fit on the first 80% of each installation's ids; predict the later transitions."""
    t = FleetTables(spark, sf01)
    trans = navigation.transitions(t.log)
    cut = trans.groupBy("installation_id").agg(F.percentile("id", 0.8).alias("cut"))
    marked = trans.join(cut, "installation_id")
    train = marked.where(F.col("id") <= F.col("cut"))
    test = marked.where(F.col("id") > F.col("cut")).toPandas()
    model = navigation.fit_next_action(train).where(F.col("suggestion") == 1).toPandas()
    first = {(k, a): b for k, a, b in model[["installation_id", "action_id", "next_action_id"]].itertuples(index=False)}
    popular = (train.groupBy("installation_id", "action_id").count().toPandas()
               .sort_values(["count", "action_id"], ascending=[False, True]).drop_duplicates("installation_id"))
    pop = dict(popular[["installation_id", "action_id"]].itertuples(index=False))
    hits_model = np.mean([first.get((k, a), pop.get(k)) == b for k, a, b in
                          test[["installation_id", "prev_action", "action_id"]].itertuples(index=False)])
    hits_pop = np.mean([pop.get(k) == b for k, b in test[["installation_id", "action_id"]].itertuples(index=False)])
    assert hits_model >= hits_pop


def test_next_action_follows_strong_patterns(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    # made-up navigation: after 1 users almost always open 2; 3 is the most used action
    walk = [1, 2] * 60 + [3] * 200
    rows = [(1, i + 1, 10 + i % 3, t0, a) for i, a in enumerate(walk)]
    spark.createDataFrame(rows, ACTIVITY_LOG).write.parquet(str(tmp_path / "users_actions_log.parquet"))
    model = navigation.next_action_model(FleetTables(spark, str(tmp_path))).collect()
    best = {r["action_id"]: r["next_action_id"] for r in model if r["suggestion"] == 1}
    assert best[1] == 2
    for r in model:
        assert 0 < r["probability"] <= 1


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    order = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if order[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_churn_model_holdout_auc(spark):
    root = scale_dir("sf0.1")
    t = FleetTables(spark, root)
    scored = models.user_activity_churn_model(t)
    labels = {(r["installation_id"], r["id"]): r["active"] for r in t.users.collect()}
    rows = [r for r in scored.collect() if r["in_holdout"] and labels[(r["installation_id"], r["user_id"])] is not None]
    auc = _auc([r["p_active"] for r in rows], [labels[(r["installation_id"], r["user_id"])] for r in rows])
    assert auc >= 0.65
    assert scored.count() == t.users.count()
    assert all(0 <= r["p_active"] <= 1 for r in rows)
    again = {(r["installation_id"], r["user_id"]): r["p_active"] for r in models.user_activity_churn_model(t).collect()}
    assert all(abs(again[(r["installation_id"], r["user_id"])] - r["p_active"]) < 1e-12 for r in rows)


def test_segments_cover_active_users(spark, sf01):
    t = FleetTables(spark, sf01)
    seg = models.user_segments(t).collect()
    active = duck(sf01).execute("""SELECT count(DISTINCT (installation_id, user_id)) FROM users_actions_log
                                   WHERE user_id IS NOT NULL AND date IS NOT NULL""").fetchone()[0]
    assert len(seg) == active
    assert {r["segment"] for r in seg} <= set(range(models.SEGMENTS))
    again = {(r["installation_id"], r["user_id"]): r["segment"] for r in models.user_segments(t).collect()}
    assert all(again[(r["installation_id"], r["user_id"])] == r["segment"] for r in seg)


def test_forecast_beats_history_mean_on_held_out_month(spark):
    t = FleetTables(spark, scale_dir("sf0.1"))
    daily = anomalies.daily_counts_filled(t)
    last = daily.groupBy("installation_id").agg(F.max("day").alias("last"))
    marked = daily.join(last, "installation_id").withColumn("age", F.datediff("last", "day"))
    history = marked.where(F.col("age") >= 30).select("installation_id", "day", "actions")
    actual = marked.where(F.col("age") < 30).select("installation_id", "day", "actions")
    forecast = models.forecast_daily_actions(history, 30)
    joined = forecast.join(actual, ["installation_id", "day"])
    mean = history.groupBy("installation_id").agg(F.avg("actions").alias("m"))
    pdf = joined.join(mean, "installation_id").toPandas()
    assert len(pdf) > 0
    ours = (pdf["forecast_actions"] - pdf["actions"]).abs().mean()
    naive = (pdf["m"] - pdf["actions"]).abs().mean()
    assert ours <= naive
    full = models.activity_forecast(t)
    per = {r[0]: r[1] for r in full.groupBy("installation_id").count().collect()}
    assert set(per.values()) == {30}
