"""Groups of near copies against comparing all pairs of texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetfold.llm import near_copies
from fleetfold.llm.near_copies import drop_near_copies, near_copy_groups, spanning_links


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(sets: list[frozenset], percent: int = 80) -> list[int]:
    low = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low = [low[b] if x == low[a] else x for x in low] if low[b] < low[a] else [low[a] if x == low[b] else x for x in low]
    return low


def some_texts(seed: int, n: int) -> list[str]:
    """Groups around the threshold, copies, short texts and a passage that many share."""
    draw = random.Random(seed)
    make = lambda k: ["".join(draw.choices("abcdefgh", k=4)) for _ in range(k)]
    shared, texts = make(40), ["", "One", "one", "One two"]
    bases = [make(draw.randint(30, 200)) for _ in range(8)]
    while len(texts) < n:
        words = list(bases[min(draw.randrange(16), 7)])
        for _ in range(draw.randint(0, len(words) // 8)):
            words[draw.randrange(len(words))] = "".join(draw.choices("xyz", k=4))
        texts.append(" ".join(words + shared if draw.random() < 0.1 else words))
    return texts


def test_spanning_links_join_what_all_pairs_join():
    for seed in range(20):
        sets = [s for s in (shingles(text, 2) for text in some_texts(seed, 60)) if s]
        number = {x: k for k, x in enumerate(sorted({x for s in sets for x in s}))}
        links = spanning_links([np.array(sorted(number[x] for x in s), np.uint64) for s in sets], 80)
        low = list(range(len(sets)))
        for a, b in links:
            low = [min(low[a], low[b]) if x in (low[a], low[b]) else x for x in low]
        assert low == components(sets) and len(links) == len(sets) - len(set(low))


def test_rows_among_ids(spark):
    rows = spark.range(20_000).selectExpr("id as member", "id * 2 as text")
    found = near_copies._among(rows, rows.where("member % 100 = 7"), "member")
    kept = {r.member for r in found.collect()}
    assert {k for k in range(20_000) if k % 100 == 7} <= kept and len(kept) < 220 and found.columns == rows.columns


@pytest.mark.parametrize("block", [1 << 21, 4000])
def test_groups_like_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "_BLOCK", block)
    texts = some_texts(50, 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in near_copy_groups(docs, words=2).collect()}
    sets = [shingles(text, 2) for text in texts]
    want = components(sets)
    assert [found[k].n_shingles for k in range(len(texts))] == list(map(len, sets))
    wrong = sum(found[k].component_id != want[k] for k in range(len(texts)))
    assert wrong <= 2  # a pair at exactly 80 % is missed once in 500 times


def test_one_row_of_each_group_stays(spark):
    text = " ".join(some_texts(3, 5)[4].split()[:30])
    rows = [(1, text, "a"), (1, text, "a"), (1, "another text of this very id", "b"), (None, text, "c"), (None, None, "d"),
            (2, None, "e"), (None, "a text without any id", "f")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert sorted(r.source for r in kept.collect() if r.text != text) == ["b", "d", "e", "f"]
    assert sum(r.text == text for r in kept.collect()) == 1
