"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetfold.llm.hard_negatives import mine_hard_negatives

ROW = "vec_id bigint, embedding array<double>, label int"


def score_all(rows: list[tuple]) -> list[tuple]:
    ids, labels = (np.array([row[k] for row in rows]) for k in (0, 2))
    vectors = np.floor(256 * np.array([row[1] for row in rows])).astype(int)
    found = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[anchor]
        order = np.lexsort((ids, -score))
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:5]:
            near = [k for k in order if labels[k] != labels[anchor]
                    and 50 * score[positive] <= 100 * score[k] <= 95 * score[positive]][:3]
            found += [(ids[anchor], ids[positive], rank, ids[k], score[positive], score[k]) for rank, k in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, n, scale", [(3, 600, 1.0), (8, 2500, 0.7), (2, 300, 0.02)])
def test_same_as_scoring_every_pair(spark, size, n, scale):
    draw = np.random.default_rng(size)
    vectors = draw.normal(size=(n, size)) * scale
    vectors[::10] *= draw.integers(0, 5, size=(len(vectors[::10]), 1))  # some are zero, some long
    vectors[5:50] = vectors[5]
    rows = [(k, vector.tolist(), int(k % 4 if k % 3 else 0)) for k, vector in enumerate(vectors)]
    odd = [(n + 10, None, 1), (n + 20, [float("nan")] * size, 1), (n + 30, [None] * size, 1), (n + 40, rows[0][1], None),
           (None, rows[0][1], 1), rows[0], (n + 50, [9.0] * (size + 1), 1)]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd], ROW + ", score int")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block=700 * size)
    assert sorted(map(tuple, found.collect())) == score_all(rows)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ROW), F.col("vec_id") > 0).isEmpty()
