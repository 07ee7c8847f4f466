"""Packing of documents into training sequences by minimum bin slack.

Each task packs its own documents, so nothing is shuffled. Documents are cut into full windows;
what remains of them is pooled, and every next window takes the pool's largest remainder plus the
set of others whose lengths fill it closest to its capacity. That set is found by a subset-sum
over lengths with bitsets (bit ``s`` of a Python integer says that a sum of ``s`` can be made),
followed backwards to the counts. Where even the best set leaves a gap, one more remainder is cut.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .word_tokens import read_vocabulary, shared_encoder

END = 2  # closes each document
_POOL = 4096  # remainders that are packed together


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as close to ``room`` as can be,
    never above it. ``counts``: how many there are of each length up to ``room``."""
    reach, steps, all_bits = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        steps.append((length, reach))
        left, take = min(counts[length], room // length), 1
        while left:  # powers of two make every count up to the limit
            take = min(take, left)
            reach |= (reach << (length * take)) & all_bits
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            taken[length] = n
    return taken


class Pool:
    """Remainders by length, and the windows made of them."""

    def __init__(self, window: int):
        self.window, self.items, self.size = window, defaultdict(list), 0

    def add(self, piece: tuple, length: int) -> None:
        """``piece``: document, start in it, and its ids."""
        self.items[length].append(piece)
        self.size += 1

    def take(self, length: int) -> tuple:
        piece = self.items[length].pop()
        if not self.items[length]:
            del self.items[length]
        self.size -= 1
        return piece

    def fill(self) -> list[tuple]:
        """The pieces of the next window."""
        largest = max(self.items)
        chosen, room = [self.take(largest)], self.window - largest
        for length, n in best_fill({k: len(v) for k, v in self.items.items() if k <= room}, room).items():
            chosen += [self.take(length) for _ in range(n)]
            room -= length * n
        if room and self.items:  # all that are left are longer than the gap
            doc, start, ids = self.take(max(self.items))
            chosen.append((doc, start, ids[:room]))
            self.add((doc, start + room, ids[room:]), len(ids) - room)
        return chosen

    def last(self, pieces: list[tuple]) -> list[list[tuple]]:
        """Cut an incomplete window into sequences whose lengths are powers of two."""
        sequences, left = [], sum(len(p[2]) for p in pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            left, sequence = left - room, []
            while room:
                doc, start, ids = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:]))
                    ids = ids[:room]
                sequence.append((doc, start, ids))
                room -= len(ids)
            sequences.append(sequence)
        return sequences


_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack(vocabulary, window: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        pool, sequence = Pool(window), TaskContext.get().partitionId() << 36
        out: list[tuple] = []

        def emit(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for (doc, total), start, ids in pieces:
                data = ids.tobytes()
                out.append((doc, start, len(ids), data if with_ids else
                            zlib.crc32(data).to_bytes(4, "big"), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*out)] or [[]] * len(_PIECES)
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode([text.as_py()])[0], "<u4")
                ids = np.append(ids, np.array([END], "<u4"))
                name, full = (doc, len(ids)), len(ids) // window * window
                for start in range(0, full, window):
                    emit([(name, start, ids[start:start + window])])
                if full < len(ids):
                    pool.add((name, full, ids[full:].copy()), len(ids) - full)  # not the whole document
                while pool.size > _POOL:
                    emit(pool.fill())
                if len(out) >= 1024:
                    yield flush()
        while pool.items:
            pieces = pool.fill()
            if sum(len(p[2]) for p in pieces) == window:
                emit(pieces)
            else:
                for part in pool.last(pieces):
                    emit(part)
        yield flush()
    return run


def pack_documents(docs: DataFrame, window: int = 4096, vocabulary_folder: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens (a
    power of two).

    Each document's ids end with an end mark; null text counts as empty, so it is the mark alone.
    Returns one row per piece: ``doc_id, start, length, ids`` (little-endian unsigned 32-bit, or
    only their CRC-32 in four bytes with ``with_ids=False``), ``doc_tokens, sequence_id, offset``.
    Sequences are full, except that the last of each task is cut into powers of two, which need
    no padding. Null and repeated ids are packed like others; an empty table gives no row.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_folder))
    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(_pack(vocabulary, window, with_ids),
                        "doc_id bigint, start bigint, length bigint, ids binary, "
                        "doc_tokens bigint, sequence_id bigint, offset bigint"))


def piece_checksums(docs: DataFrame, window: int = 4096) -> DataFrame:
    """The packing with each piece's ids as one CRC-32 number, ``ids_crc32``."""
    return (pack_documents(docs, window, with_ids=False)
            .withColumn("ids_crc32", F.conv(F.hex("ids"), 16, 10).cast("bigint"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
