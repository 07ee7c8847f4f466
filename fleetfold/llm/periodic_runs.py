"""Runs of words that repeat with a period, found on a grammar of the texts.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols, until each text is one symbol.
Each round replaces all pairs that are more frequent than the pairs they overlap, to the power of two; a
hash decides between equals, so few rounds are needed. A new symbol stands for the words of its two
parts, and a run lies in one part or crosses their boundary. The runs across a boundary are therefore
computed once for each symbol and carried to every place that the symbol stands for. Pieces of one run
found on the way up are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .texts import mix, row_slices

_PRIMES = (2_147_483_647, 2_147_483_629)
_CHUNK = 1 << 20  # periods tried at once


def _ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each size n, its place in ``sizes`` n times, and the numbers 1 to n beside it."""
    place = np.repeat(np.arange(len(sizes)), sizes)
    return place, np.arange(1, len(place) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Words:
    """Word ids, with prefix hashes to compare stretches of them by two primes of 31 bits."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids

    @cached_property
    def hashes(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        made, value = [], mix(self.ids.astype(np.uint64) + np.uint64(0x1234567))
        for prime in _PRIMES:
            powers, base = np.ones(1, np.int64), 1_000_003
            while len(powers) <= len(self.ids):
                powers, base = np.concatenate((powers, powers * base % prime)), base * base % prime
            terms = (value % np.uint64(prime)).astype(np.int64) * powers[:len(self.ids)] % prime
            made.append((prime, powers, np.concatenate(([0], np.cumsum(terms) % prime))))
        return made

    def _same(self, at: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
        same = np.ones(len(at), bool)
        for prime, powers, total in self.hashes:
            here, there = total[at + n] - total[at], total[at + period + n] - total[at + period]
            same &= here % prime * powers[period] % prime == there % prime
        return same

    def reach(self, at: np.ndarray, period: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (``step`` 1) or before it (-1), up to ``room``, equal those a
        period later."""
        done = np.zeros(len(at), np.int64)
        n = 1 << int(room.max(initial=0)).bit_length()
        while n:
            rows = np.flatnonzero(done + n <= room)
            start = at[rows] + done[rows] if step > 0 else at[rows] - done[rows] - n
            done[rows[self._same(start, period[rows], n)]] += n
            n //= 2
        return done


def _crossing(words: _Words, start: np.ndarray, middle: np.ndarray, stop: np.ndarray,
              least: int) -> tuple[np.ndarray, ...]:
    """Runs across the ``middle`` of each symbol: its place, the run's start, stop and period."""
    ids, half, found = words.ids, (stop - start) // 2, []
    for right in (True, False):
        # A run holds a whole period on one side of the boundary, so the word beside it comes again there.
        most = np.minimum(half, stop - middle if right else middle - start)
        cuts = np.searchsorted(np.cumsum(most), np.arange(_CHUNK, most.sum() + _CHUNK, _CHUNK))
        for lo, hi in zip([0, *(cuts[:-1] + 1)], [*(cuts[:-1] + 1), len(most)]):
            place, period = _ranges(most[lo:hi])
            place += lo
            at = middle[place] - 1 if right else middle[place] - period
            again = ids[at] == ids[at + period]
            place, period, at = place[again], period[again], at[again]
            # Most repeats end at once: look at the nearest words before comparing long stretches.
            near, needed = np.ones(len(at), np.int64), np.maximum(period, least - period)
            for step in (1, -1):
                on = np.ones(len(at), bool)
                for k in range(1, least // 2):
                    there = at + step * k
                    on &= (there >= start[place]) & (there + period < stop[place])
                    there = np.where(on, there, 0)
                    on &= ids[there] == ids[np.where(on, there + period, 0)]
                    near += on
            some = near >= np.minimum(needed, least // 2)
            place, period, at, needed = place[some], period[some], at[some], needed[some]
            after = words.reach(at, period, stop[place] - period - at, 1)
            before = words.reach(at, period, at - start[place], -1)
            some = after + before >= needed
            found.append((place[some], (at - before)[some], (at + after + period)[some], period[some]))
    place, first, last, period = map(np.concatenate, zip(*found))
    return _smallest_periods(place, first, last, period)


def _smallest_periods(place, first, last, period) -> tuple[np.ndarray, ...]:
    """One row for each stretch of words, with its smallest period."""
    order = np.lexsort((period, last, first, place))
    place, first, last, period = place[order], first[order], last[order], period[order]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    return place[new], first[new], last[new], period[new]


def _chosen_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace in this round, none overlapping, and a number for each kind of
    pair. ``joined``: whether a symbol and the next one belong to one text."""
    pair = (symbols[:-1] << 32) | symbols[1:]
    kind = np.full(len(pair), -1)
    kind[joined], kinds = pd.factorize(pair[joined])
    weight = np.log2(np.bincount(kind[joined], minlength=1)).astype(np.uint64) << np.uint64(58)
    weight = weight[:len(kinds)] | (mix(kinds.astype(np.uint64)) >> np.uint64(6)) | np.uint64(1)
    value = np.where(joined, weight[kind] if len(kinds) else 0, 0).astype(np.uint64)
    # Neighbouring pairs of equal weight are those of one repeated symbol: every other one is taken.
    first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
    level = np.concatenate(([0], value[first], [0])).astype(np.uint64)
    peak = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    size = np.diff(np.concatenate((first, [len(value)])))
    taken = np.repeat(peak, size) & ((np.arange(len(value)) - np.repeat(first, size)) % 2 == 0)
    chosen = np.flatnonzero(taken)
    return chosen, kind[chosen]


def find_runs(ids: np.ndarray, ends: np.ndarray, least: int = 12) -> tuple[np.ndarray, ...]:
    """Start, stop and smallest period of all runs, by start and period.

    ``ids`` holds the texts' word ids one after another, and ``ends`` where each text ends. A run is
    a stretch of at least ``least`` words and two periods that no neighbouring word extends.
    """
    words = _Words(ids)
    begin = np.arange(len(ids))
    owner = np.searchsorted(ends, begin, "right")
    symbols, stop, new = ids.astype(np.int64), begin + 1, int(ids.max(initial=0)) + 1
    pieces = [np.zeros((3, 0), np.int64)]
    while len(symbols) > 1:
        chosen, kind = _chosen_pairs(symbols, owner[1:] == owner[:-1])
        if not len(chosen):
            break
        _, sample, number = np.unique(kind, return_index=True, return_inverse=True)
        one = chosen[sample]
        long = np.flatnonzero(stop[one + 1] - begin[one] >= least)
        if len(long):
            place, first, last, period = _crossing(words, begin[one[long]], begin[one[long] + 1], stop[one[long] + 1], least)
            place = long[place]
            # Carry each symbol's runs to all places where it stands.
            count = np.bincount(place, minlength=len(one))
            seen = np.flatnonzero(count[number])
            where, k = _ranges(count[number[seen]])
            where = seen[where]
            run = (np.cumsum(count) - count)[number[where]] + k - 1
            shift = begin[chosen[where]] - begin[one[number[where]]]
            pieces.append(np.stack((first[run] + shift, last[run] + shift, period[run])))
        symbols[chosen], stop[chosen] = new + number, stop[chosen + 1]
        new += len(one)
        rest = np.ones(len(symbols), bool)
        rest[chosen + 1] = False
        symbols, begin, stop, owner = symbols[rest], begin[rest], stop[rest], owner[rest]
        edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
        rest = ~(edge[1:] & edge[:-1])  # texts of one symbol are done
        symbols, begin, stop, owner = symbols[rest], begin[rest], stop[rest], owner[rest]
    return _merged(*np.concatenate(pieces, axis=1))


def _merged(first: np.ndarray, last: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Whole runs from their pieces: two that share a whole period of words are one run."""
    if not len(first):
        return first, last, period
    order = np.lexsort((first, period))
    first, last, period = first[order], last[order], period[order]
    shift = (period - period[0]) * (int(last.max()) + 1)
    reached = np.maximum.accumulate(last + shift) - shift
    new = np.ones(len(first), bool)
    new[1:] = (period[1:] != period[:-1]) | (first[1:] + period[1:] > reached[:-1])
    start = np.flatnonzero(new)
    ends = np.append(start[1:], len(first)) - 1
    _, first, last, period = _smallest_periods(np.zeros(len(start), int), first[start], reached[ends], period[start])
    order = np.lexsort((period, first))
    return first[order], last[order], period[order]


def _runs_of_texts(texts: list[str | None], least: int) -> tuple[list[list[tuple]], list[str]]:
    """Each text's runs (start, length, period) and its words without the repeats."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    words = np.empty(int(ends[-1]), object)
    words[:] = [word for row in split for word in row]
    first, last, period = find_runs(pd.factorize(words)[0], ends, least)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, last, -1)
    repeated = np.cumsum(change[:-1]) > 0
    begins = np.concatenate(([0], ends[:-1]))
    of = np.searchsorted(first, np.append(begins, len(words)))
    runs, collapsed = [], []
    for k, row in enumerate(split):
        part = slice(of[k], of[k + 1])
        runs.append(list(zip((first[part] - begins[k]).tolist(), (last[part] - first[part]).tolist(), period[part].tolist())))
        kept = words[begins[k]:ends[k]][~repeated[begins[k]:ends[k]]].tolist() if runs[-1] else row
        collapsed.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
    return runs, collapsed


def find_periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by white space and compared exactly. A run is a stretch of at least ``least``
    words and two periods in which words one period apart are equal, and which no neighbouring word
    extends; ``runs`` has the ``start``, ``length`` and smallest ``period`` of each, in words, by start
    and period. ``collapsed`` holds the words joined by one space, of each run only the first period.

    Null counts as empty text. Null and repeated ids keep their rows; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch["text"]):
                runs, collapsed = _runs_of_texts(batch["text"].slice(lo, hi - lo).to_pylist(), least)
                sizes = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                columns = np.array([run for row in runs for run in row], np.int64).reshape(-1, 3).T
                spans = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(lo, hi - lo), pa.ListArray.from_arrays(sizes, spans), pa.array(collapsed)],
                    ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        find, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all runs and of the text without repeats:
    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``. Of equal
    lengths, the first start and then the smallest period counts; without runs, four columns are null."""
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start",
                    (-F.col("best.size")).alias("length"), "best.period",
                    F.expr("(-best.size * 1000) div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
