"""Language identification with averaged subword embeddings and a linear softmax.

Words are cut into runs of two to four bytes, each hashed to a row of an embedding table. The
average of a text's rows goes through one linear layer. Both are trained together by stochastic
gradient descent on a bounded sample of labelled texts; scores are then calibrated on texts that
the training did not see, so that a score says how likely the language is right and a text can be
rejected where it is sooner wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .texts import column_bytes, release_memory, row_slices

BUCKETS = 1 << 15
UNDETERMINED = "und"
_SIZES = (2, 3, 4)
_BLOCK = 1 << 18  # bytes of text that are looked up together

# Letters keep their byte; all else is a boundary. Bytes above 127 belong to non-ASCII letters.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the subwords of each text, with the texts' offsets in them. A subword
    may begin or end at a word's boundary and never spans two words."""
    n = len(data)
    # One boundary before each text and one at the end keep texts apart.
    place = np.arange(n) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    letters = np.full(n + len(offsets), 32, np.uint32)
    letters[place] = _LETTER[data]
    ends = offsets + np.arange(len(offsets))
    found, where = [], []
    inner = letters != 32
    for size in _SIZES:
        if len(letters) < size:
            continue
        code = np.zeros(len(letters) - size + 1, np.uint32)
        whole = np.ones(len(code), bool)
        for k in range(size):
            code = code * np.uint32(0x01000193) ^ letters[k:k + len(code)]
            if 0 < k < size - 1:
                whole &= inner[k:k + len(code)]
        if size == 2:
            whole &= inner[:-1] | inner[1:]
        at = np.flatnonzero(whole)
        code = (code[at] + np.uint32(size)) * np.uint32(0x9E3779B1)
        found.append((code >> np.uint32(17)).astype(np.int32))
        where.append(np.searchsorted(at, ends))
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    # Put each text's subwords of all sizes side by side.
    bounds = np.sum(where, axis=0)
    rows = np.empty(bounds[-1], np.int32)
    for size, at in enumerate(where):
        shift = sum((w[1:] for w in where[:size]), np.zeros(len(ends) - 1, np.int64)) + sum(
            (w[:-1] for w in where[size + 1:]), np.zeros(len(ends) - 1, np.int64))
        rows[np.arange(at[-1]) + np.repeat(shift, np.diff(at))] = found[size]
    return rows, bounds


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray  # per embedding row, what it adds to each language's score
    bias: np.ndarray
    sharpness: float  # by which scores are multiplied, so that they are right as often as they say
    least: float  # a text with a lower score is rejected

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of each language for each text. Texts are read in blocks that end between two words,
        so that a very long one takes no more memory than others."""
        sums, counts = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        lo = 0
        while lo < len(data):
            hi = min(lo + _BLOCK, len(data))
            while hi < len(data):
                gaps = np.flatnonzero(_LETTER[data[hi:hi + _BLOCK]] == 32)
                if len(gaps):
                    hi += int(gaps[0])
                    break
                hi = min(hi + _BLOCK, len(data))
            first, last = np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, hi)
            rows, bounds = subwords(data[lo:hi], np.clip(offsets[first:last + 1], lo, hi) - lo)
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                sums[first + some] += np.add.reduceat(self.table[rows], bounds[some], axis=0, dtype=np.float64)
            counts[first:last] += np.diff(bounds)
            lo = hi
        return softmax(self.sharpness * (sums / np.maximum(counts, 1)[:, None] + self.bias))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _histograms(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct subwords of each text, how often each comes, and the number of all its subwords. Counts take
    as few bytes as they need, since all texts' histograms are in memory together."""
    parts = []
    for first in range(0, len(texts), 64):  # few at a time, as each step makes copies of the text
        column = pa.array(texts[first:first + 64], pa.string())
        for start, end in row_slices(column, 1 << 18):
            rows, bounds = subwords(*column_bytes(column.slice(start, end - start)))
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                found, times = np.unique(rows[lo:hi], return_counts=True)
                parts.append((found.astype(np.uint16), times.astype(np.min_scalar_type(times.max(initial=0))), int(hi - lo)))
    release_memory()
    return parts


def train(texts: list[str], labels: list[str], width: int = 16, epochs: int = 6, rate: float = 8.0,
          least: float = 0.5, seed: int = 7) -> Model:
    """Fit a model. Each text is learnt whole and as a few neighbouring words, so that short texts
    are known too. One text in five only serves to calibrate the scores. ``least`` is the score
    below which a text is rejected; at 0.5, those that are sooner wrong than right."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    goal = np.array([languages.index(x) for x in labels])
    unseen = np.arange(len(goal)) % 5 == 4
    short = []
    for text in texts:
        words = text.split()
        start = int(rng.integers(0, max(len(words) - 3, 1)))
        short.append(" ".join(words[start:start + int(rng.integers(3, 16))]))
    histograms = _histograms([*texts, *short])
    del texts, short
    goal, unseen = np.concatenate([goal, goal]), np.concatenate([unseen, unseen])

    def dense(picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the texts' subwords as a matrix, and the embedding rows of its columns."""
        found, times, sizes = zip(*(histograms[p] for p in picked))
        used, column = np.unique(np.concatenate(found), return_inverse=True)
        x = np.zeros((len(picked), len(used)), np.float32)
        x[np.repeat(np.arange(len(picked)), [len(rows) for rows in found]), column] = np.concatenate(
            [n / np.float64(max(size, 1)) for n, size in zip(times, sizes)])
        return x, used

    embeddings = rng.normal(0, 0.3, (BUCKETS, width)).astype(np.float32)
    weights = rng.normal(0, 0.3, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    seen = np.flatnonzero(~unseen)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(seen), max(len(seen) // 64, 1)):
            x, used = dense(batch)
            hidden = x @ embeddings[used]
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), goal[batch]] -= 1
            error /= max(len(batch), 1)
            back = error @ weights.T
            weights -= 0.1 * step * (hidden.T @ error)
            bias -= 0.1 * step * error.sum(axis=0)
            embeddings[used] -= 10 * step * (x.T @ back)
    model = Model(languages, (embeddings @ weights).astype(np.float32), bias.astype(np.float64), 1.0, least)

    held = np.flatnonzero(unseen)
    if len(held):
        scores = []
        for part in np.array_split(held, len(held) // 256 + 1):
            x, used = dense(part)
            scores.append(x @ model.table[used] + bias)
        scores, truth = np.concatenate(scores), goal[held]
        model.sharpness = min((float(s) for s in np.geomspace(0.1, 10, 41)), key=lambda s: -np.log(
            softmax(s * scores)[np.arange(len(held)), truth] + 1e-12).mean())
    del histograms
    release_memory()
    return model


def fold(doc_id: Column) -> Column:
    """Which fifth a document belongs to; those of fifth 0 are held out of all training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(0))


def train_on(docs: DataFrame, most_texts: int = 8000) -> Model:
    """Train on labelled ``docs`` (``doc_id, text, lang``) outside the held-out fifth: about
    ``most_texts`` of them, spread evenly over the languages, chosen by a hash of the id."""
    labelled = docs.where((fold(F.col("doc_id")) != 0) & F.col("lang").isNotNull()
                          & F.col("text").rlike(r"\p{L}"))
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return Model([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    draw, chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)), F.lit(False)
    for lang, n in sizes.items():
        share = most_texts / len(sizes) / n
        chosen |= (F.col("lang") == lang) & (draw < int(min(share, 1.0) * (1 << 30)))
    rows = labelled.where(chosen).select("doc_id", "text", "lang").limit(2 * most_texts).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def _judge(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; null stands for one without letters."""
    likely = model.probabilities(*column_bytes(texts))
    release_memory()
    names = np.array(model.languages, object)[likely.argmax(axis=1)]
    none = texts.is_null().to_numpy(zero_copy_only=False)
    return np.where(none, UNDETERMINED, names), np.where(none, 0.0, likely.max(axis=1, initial=0.0))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _judge(model.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])
    return run


def _with_letters(text: str) -> Column:
    """The text, or null if it has no letter."""
    return F.when(F.col(text).rlike(r"\p{L}"), F.col(text))


def identify_languages(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """The language of every text of ``docs`` (``doc_id, text``, and ``lang`` if no model is
    given): ``doc_id, held_out, lang_pred, score, rejected``.

    ``held_out``: the document's labels were kept from training. ``score`` is the probability of
    ``lang_pred``. A null text, or one without a letter, is ``und`` with score 0 and rejected, as
    is one whose score is below the model's limit. Null and repeated ids pass through.
    """
    model = model or train_on(docs)
    texts = docs.select(F.col("doc_id").cast("bigint"), _with_letters("text").alias("text"))
    return (texts.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)),
                             "doc_id bigint, lang_pred string, score double")
            .select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score",
                    ((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < model.least)).alias("rejected")))


def known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is rejected; columns stay as they are."""
    model = docs.sparkSession.sparkContext.broadcast(train_on(docs))

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        names, scores = _judge(model.value, texts)
        return pa.array((names != UNDETERMINED) & (scores >= model.value.least), pa.bool_())

    return docs.where(known(_with_letters("text")))
