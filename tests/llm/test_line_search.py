"""Lines that repeat an earlier one, with large groups of similar lines."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np

from fleetfold.llm import line_copies
from fleetfold.session import shared_dir


def test_many_similar_lines(spark):
    draw, texts = random.Random(9), []
    bases = [[f"w{draw.randrange(300)}" for _ in range(n)] for n in (5, 6, 9, 14, 30, 30, 60)]
    for _ in range(700):
        line = list(draw.choice(bases))
        for _ in range(draw.randint(0, len(line) // 4)):
            line[draw.randrange(len(line))] = f"w{draw.randrange(300)}"
        texts.append(" ".join(line))
    earlier, want = [], {}
    for k, text in enumerate(texts):
        words = set(text.split())
        want[k] = int(any(5 * len(words & e) >= 4 * len(words | e) for e in earlier))
        earlier.append(words)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.lines_removed for r in line_copies.remove_repeated_lines(docs, least=1).collect()}
    assert found == want and 100 < sum(want.values()) < 650


def test_alike_lines_are_not_paired(spark):
    names = [f"w{k}" for k in range(30)]
    texts = [" ".join([*names[:k % 30], f"x{k}", *names[k % 30 + 1:]]) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"), "fleetfold")
    before = set(folder.glob("line-copies-*"))
    assert line_copies.remove_repeated_lines(docs, least=1).where("lines_removed = 1").count() == 399
    run, = set(folder.glob("line-copies-*")) - before
    assert max(spark.read.parquet(str(table)).count() for table in run.iterdir()) <= 800


def test_similar_sets_share_a_key():
    draw, sets = np.random.default_rng(3), []
    for n in range(4, 160):
        words = np.unique(draw.integers(0, 1 << 40, n, np.uint64))
        sets += [words, words[draw.permutation(n)[:-(-n * 8 // 10)]]]
    size = np.array([len(s) for s in sets])
    keys = line_copies.line_keys(np.concatenate([np.sort(s) for s in sets]), size, 80)
    found = [{} for _ in sets]
    for line, key, parity, limit in zip(*(column.tolist() for column in keys)):
        found[line][key] = parity, limit
    for a, b in zip(found[::2], found[1::2]):
        assert any((a[k][0] ^ b[k][0]).bit_count() <= min(a[k][1], b[k][1]) for k in a.keys() & b.keys())
