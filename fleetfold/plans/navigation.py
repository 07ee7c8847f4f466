"""How users move between actions: the action-to-next-action graph of each installation,
its damped stationary ranking, and a next-action model for navigation shortcuts.

Transitions pair each row of a user with the user's previous row in log-id order. The
previous row is found per id range and carried across ranges (``operators.ordered``), so
an automation account with a large share of the log is not scanned by one task. The
graph itself has at most one node per catalog action of an installation, so ranking it
is done per installation in pandas on a small edge list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ..operators.dedupe import distinct_log
from ..operators.ordered import id_bucket, previous_value
from ..sources.tables import FleetTables

K = "installation_id"

# Width of the log-id ranges used to find each row's predecessor.
TRANSITION_ID_BUCKET = 1 << 20


def transitions(log: DataFrame, bucket_width: int = TRANSITION_ID_BUCKET,
                already_distinct: bool = False) -> DataFrame:
    """``installation_id, user_id, id, prev_action, action_id`` for every distinct row with a
    user and action that has a predecessor (self transitions included)."""
    usable = log.where(F.col("user_id").isNotNull() & F.col("action_id").isNotNull())
    rows = ((usable if already_distinct else distinct_log(usable, log.count()))
            .select(K, "user_id", "id", "action_id")
            .withColumn("_b", id_bucket("id", bucket_width)))
    paired = previous_value(rows, [K, "user_id"], ["id"], "action_id", "_b", "prev_action")
    return paired.where(F.col("prev_action").isNotNull()).drop("_b")


def transition_counts(t: FleetTables) -> DataFrame:
    """Edges ``installation_id, src, dst, n`` of the action graph."""
    return (transitions(t.log, already_distinct=t.log_is_distinct).groupBy(K, F.col("prev_action").alias("src"),
                                       F.col("action_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("n")))


# Damping of the stationary ranking: the share of steps that follow an edge.
DAMPING = 0.85

# The rank is done when a step changes it by no more than this in all.
RANK_TOLERANCE = 1e-13

RANK_SCHEMA = T.StructType([
    T.StructField(K, T.IntegerType()),
    T.StructField("action_id", T.LongType()),
    T.StructField("rank", T.DoubleType()),
])


def stationary_rank(edges: pd.DataFrame, damping: float = DAMPING) -> pd.DataFrame:
    """Damped stationary distribution of one installation's edge list (``src, dst, n``).

    Repeats ``r = (1 - d)/N + d * (P^T r + (sum of r over nodes without out-edges) / N)`` until it
    no longer changes; ``r`` sums to 1. Only the edges are held, one for each pair of actions that
    follow each other, however often they do.
    """
    nodes, place = np.unique(np.concatenate([edges["src"], edges["dst"]]), return_inverse=True)
    src, dst = np.split(place, 2)
    size, n = len(nodes), edges["n"].to_numpy(dtype=float)
    out = np.bincount(src, n, size)
    share = n / out[src]
    rank, change = np.full(size, 1 / size), 1.0
    while change > RANK_TOLERANCE:
        followed = np.bincount(dst, rank[src] * share, size) + rank[out == 0].sum() / size
        new = (1 - damping) / size + damping * followed
        rank, change = new / new.sum(), np.abs(new - rank).sum()
    return pd.DataFrame({"action_id": nodes.astype("int64"), "rank": rank})


def action_transition_rank(t: FleetTables) -> DataFrame:
    """Centrality of each action in users' navigation, per installation."""
    def per_installation(pdf: pd.DataFrame) -> pd.DataFrame:
        ranked = stationary_rank(pdf)
        ranked.insert(0, K, int(pdf[K].iloc[0]))
        return ranked
    return transition_counts(t).groupBy(K).applyInPandas(per_installation, RANK_SCHEMA)


# Suggestions the next-action model keeps per current action, and the weight (in
# transitions) of the installation-wide popularity each action's counts are blended with.
SUGGESTIONS = 3
SMOOTHING = 50.0


def fit_next_action(trans: DataFrame, suggestions: int = SUGGESTIONS,
                    smoothing: float = SMOOTHING) -> DataFrame:
    """A first-order next-action model from transitions (``installation_id, prev_action,
    action_id``): ``score(b | a) = (n(a, b) + s * share(b)) / (n(a) + s)``, where
    ``share(b)`` is b's share of all transitions into any action of the installation. With
    little evidence after ``a`` the model falls back to the most used actions.

    Candidates after ``a`` are its observed successors plus the installation's
    ``suggestions`` most used actions (the best unobserved candidates), never all pairs.
    """
    edges = trans.groupBy(K, F.col("prev_action").alias("src"), F.col("action_id").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("n"))
    into = edges.groupBy(K, "dst").agg(F.sum("n").alias("_in"))
    share = into.withColumn("share", F.col("_in") / F.sum("_in").over(Window.partitionBy(K)))
    popular = (share.withColumn("_r", F.row_number().over(
        Window.partitionBy(K).orderBy(F.desc("share"), F.asc("dst"))))
        .where(F.col("_r") <= suggestions).select(K, "dst"))
    out = edges.groupBy(K, "src").agg(F.sum("n").alias("_out"))
    fallback = out.join(popular, K).select(K, "src", "dst", F.lit(0).cast("bigint").alias("n"))
    candidates = (edges.unionByName(fallback).groupBy(K, "src", "dst")
                  .agg(F.max("n").alias("n")))
    scored = (candidates.join(out, [K, "src"]).join(share.select(K, "dst", "share"), [K, "dst"])
              .withColumn("probability",
                          (F.col("n") + smoothing * F.col("share")) / (F.col("_out") + smoothing)))
    ranked = Window.partitionBy(K, "src").orderBy(F.desc("probability"), F.asc("dst"))
    return (scored.withColumn("suggestion", F.row_number().over(ranked))
            .where(F.col("suggestion") <= suggestions)
            .select(K, F.col("src").alias("action_id"), F.col("suggestion").cast("int"),
                    F.col("dst").alias("next_action_id"), "probability",
                    F.col("n").alias("transitions")))


def next_action_model(t: FleetTables, suggestions: int = SUGGESTIONS) -> DataFrame:
    """For each installation and current action, the most likely next actions with their
    smoothed probabilities, learned from all of the installation's navigation."""
    return fit_next_action(transitions(t.log, already_distinct=t.log_is_distinct), suggestions)
