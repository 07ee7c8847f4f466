"""Runs of words against every period tried at every place."""

from __future__ import annotations

import random

import numpy as np

from fleetfold.llm.periodic_runs import find_periodic_runs, find_runs, longest_runs


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(i, j) + 1
    return sorted((start, stop, period) for (start, stop), period in found.items())


def some_text(draw: random.Random) -> list[int]:
    """Random, repeating, overlap-free and Fibonacci words, and repeats between random words."""
    kind, n = draw.randrange(5), draw.randrange(80)
    if kind == 0:
        return [draw.randrange(2) for _ in range(n)]
    if kind == 1:
        return [draw.randrange(3) for _ in range(draw.randrange(8))] * draw.randint(1, 15)
    if kind == 2:
        return [k.bit_count() % 2 for k in range(n)]
    if kind == 3:
        a, b = [0], [0, 1]
        while len(b) < n:
            a, b = b, b + a
        return b[:n]
    block = [draw.randrange(9) for _ in range(draw.randint(1, 20))]
    edge = [[draw.randrange(9) for _ in range(draw.randrange(20))] for _ in range(2)]
    return edge[0] + (block * 5)[:draw.randrange(5 * len(block))] + edge[1]


def test_same_runs_as_trying_every_period():
    draw = random.Random(1)
    for _ in range(300):
        texts = [some_text(draw) for _ in range(draw.randint(1, 6))]
        ids, ends = np.array([w for text in texts for w in text], np.int64), np.cumsum(list(map(len, texts)))
        want = [(start + end - len(text), stop + end - len(text), period)
                for text, end in zip(texts, ends.tolist()) for start, stop, period in every_run(text)]
        got = list(zip(*(column.tolist() for column in find_runs(ids, ends))))
        assert got == sorted(want, key=lambda run: (run[0], run[2])), texts


def test_rows_of_all_kinds(spark):
    rows = [(1, "x " + "a b " * 8 + "y"), (2, None), (None, "\u00a0a\u00a0 " * 12), (3, ""), (1, "A a " * 3), (4, "w\x0b" * 200_000)]
    docs = spark.createDataFrame([(*row, "?") for row in rows], "doc_id bigint, text string, runs string")
    found = find_periodic_runs(docs).collect()
    assert [[tuple(run) for run in row.runs] for row in found] == [[(1, 16, 2)], [], [(0, 12, 1)], [], [], [(0, 200_000, 1)]]
    assert [row.collapsed for row in found] == ["x a b y", "", "\u00a0a\u00a0", "", "A a A a A a", "w"]
    longest = longest_runs(docs).collect()
    assert longest[0][:6] == (1, 1, 1, 16, 2, 8000) and longest[1][1:6] == (0, None, None, None, None)
    assert longest_runs(docs.limit(0)).isEmpty()
