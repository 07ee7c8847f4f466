"""Encoding with a lexicon of frequent words: a minimal acyclic automaton with id outputs.

The corpus's frequent words are compiled into an automaton whose equal endings are shared. Each
edge knows how many words are passed over by taking it, so the sum along a word's path is the
word's number, under which its token ids are stored. The file goes to every executor once and is
memory-mapped there; whole sets of words are looked up in one numpy walk. Words outside the
lexicon are merged by the vocabulary's own rules, so the lexicon changes speed and never ids.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_run_dir
from .texts import row_slices
from .word_tokens import WORD, PieceEncoder, read_vocabulary, shared_encoder

_SLICE = 2 << 20  # bytes of text or ids that leave a task at a time


def compile_lexicon(entries: dict[str, bytes]) -> np.ndarray:
    """The automaton of ``entries`` (word to its ids, little-endian
    unsigned 32-bit) as one array of 64-bit integers.

    Layout: lengths of the parts, then edge keys (state * 256 + byte, sorted), edge targets, words
    passed over per edge, final states, starts of each word's ids, and the ids.
    """
    words = sorted((w.encode("utf-8"), ids) for w, ids in entries.items() if w)
    states: dict[tuple, int] = {}  # a finished state's content, to its number
    size: list[int] = []  # words reachable from it
    path: list[list] = [[False, []]]  # the open states along the last word: final, edges

    def close(down_to: int) -> None:
        while len(path) > down_to + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in states:
                states[key] = len(states)
                size.append(final + sum(size[t] for _, t in edges))
            byte = path[-1][1][-1]
            path[-1][1][-1] = (byte, states[key])

    last = b""
    for word, _ in words:
        common = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(common)
        for byte in word[common:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states[("first", tuple(path[0][1]))] = len(states)

    keys, targets, skipped, finals = [], [], [], []
    for (final, edges), state in states.items():
        before = final is True
        if final is True:
            finals.append(state)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skipped.append(before)
            before += size[target]
    starts = np.cumsum([0, *(len(ids) // 4 for _, ids in words)])
    ids = np.frombuffer(b"".join(ids for _, ids in words), "<u4")
    parts = [np.array(p, np.int64) for p in (keys, targets, skipped, finals, starts, ids)]
    return np.concatenate([np.array([len(p) for p in parts], np.int64), *parts])


class Lexicon:
    """Looks words up in a compiled automaton."""

    def __init__(self, path: str, data: np.ndarray | None = None):
        self.path = path
        data = np.load(path, mmap_mode="r") if data is None else data
        ends = np.cumsum(data[:6]) + 6
        self.keys, self.targets, self.skipped, finals, self.starts, self.ids = (
            data[lo:hi] for lo, hi in zip([6, *ends[:-1]], ends))
        self.first = int(self.keys[-1]) // 256 if len(self.keys) else 0
        self.final = np.zeros(self.first + 1, bool)
        self.final[finals] = True

    def find(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those ``words`` that the lexicon holds."""
        spelled = [w.encode("utf-8") for w in words]
        lengths = np.array([len(w) for w in spelled], np.int64)
        if not len(self.keys) or not words:
            return {}
        at = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(spelled), np.uint8)
        alive = np.flatnonzero(lengths)
        state, number, found = np.full(len(alive), self.first), np.zeros(len(alive), np.int64), {}
        k = 0
        while len(alive):
            key = state * 256 + data[at[alive] + k]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            alive, edge = alive[on], edge[on]
            state, number = self.targets[edge], number[on] + self.skipped[edge]
            k += 1
            done = lengths[alive] == k
            for word, n in zip(alive[done & self.final[state]], number[done & self.final[state]]):
                found[words[word]] = self.ids[self.starts[n]:self.starts[n + 1]].astype("<u4").tobytes()
            alive, state, number = alive[~done], state[~done], number[~done]
        return found


def _frequent(share: float):
    """Per batch, the words that make up at least ``share`` of it. A word with that share of the
    corpus has it in some batch, so none is missed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: Counter = Counter()
            for text in batch.column(0):
                pieces.update((text.as_py() or "").replace("\n", " ").split(" "))
            least = share * pieces.total()
            words: Counter = Counter()
            for piece, n in pieces.items():
                if n >= least:
                    for word in WORD.findall(piece.lower()):
                        words[word] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])
    return run


def build_lexicon(docs: DataFrame, vocabulary: str, size: int = 100_000, share: float = 1e-6) -> str:
    """Compile the (at most) ``size`` most frequent words of ``docs`` and send the file to all
    executors; returns its name there."""
    spark = docs.sparkSession
    counted = (docs.select("text").mapInArrow(_frequent(share), "word string, n bigint")
               .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size))
    encoder = PieceEncoder(vocabulary)
    words = [row.word for row in counted.select("word").collect()]
    data = compile_lexicon({w: encoder.word_ids(w) for w in words})
    return _share(spark, data)


def _share(spark: SparkSession, data: np.ndarray) -> str:
    """Write the automaton to the shared folder and have every executor fetch it."""
    name = f"lexicon-{uuid.uuid4().hex[:12]}.npy"
    jvm, context = spark.sparkContext._jvm, spark.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'lexicon')}/{name}")
    file = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    sink = pa.BufferOutputStream()
    np.save(pa.PythonFile(sink, "w"), data)
    file.write(bytearray(sink.getvalue().to_pybytes()))
    file.close()
    context.addFile(path.toString())
    return name


def _encode(vocabulary, lexicon: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value, lexicon, lambda: Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            for lo, hi in row_slices(batch.column(1), _SLICE):
                ids = encoder.encode(batch.column(1).slice(lo, hi - lo).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    return run


def encode_documents(docs: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the token ids of its whole text as little-endian
    unsigned 32-bit integers. Null and empty texts have no ids; null and repeated ``doc_id`` are
    returned as they are."""
    vocabulary = read_vocabulary(vocabulary_folder)
    lexicon = build_lexicon(docs, vocabulary)
    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(_encode(docs.sparkSession.sparkContext.broadcast(vocabulary), lexicon),
                        "doc_id bigint, ids binary"))


def _decode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared_encoder(vocabulary.value).tokens
        for whole in batches:
            for lo, hi in row_slices(whole.column(1), _SLICE):
                batch = whole.slice(lo, hi - lo)
                texts = [" ".join(map(tokens.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist()))
                         for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "decoded"])
    return run


def decode_documents(encoded: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """Add ``decoded`` to ``doc_id, ids``: the vocabulary's spelling of each token, with its word
    ends, joined by spaces."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_folder))
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(vocabulary), "doc_id bigint, ids binary, decoded string")


def token_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of its ids and decoded text."""
    return decode_documents(encode_documents(docs)).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
