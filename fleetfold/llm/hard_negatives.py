"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

All vectors are dealt into blocks of bounded size, and every anchor visits each block once. Within a
block, vectors lie in buckets by length, longest first, and each bucket holds a sorted list of every
coordinate's values. What an anchor still needs to score bounds the angle, and so the range of values
that a match can have in the coordinates where the anchor is largest. Only vectors in all of these
ranges are scored, exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import new_run_dir

_FOCUS = 4  # coordinates whose lists are intersected
_FIRST_BUCKET = 512  # later buckets are twice as large each: the first ones only set the threshold
_SLACK = 1e-9
_EXACT = 2.0**52  # whole numbers up to here are exact in double precision
_NONE = np.iinfo(np.int64).min
_BAND = "array<struct<band:int,low:bigint,high:bigint>>"


class Bucket:
    """Vectors of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(lengths.max())
        self.unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0).astype(np.int32)
        self.values = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Rows that can reach ``cosine`` with the anchor, judged by its ``focus`` coordinates."""
        if cosine > 1 + _SLACK:
            return np.zeros(0, np.int32)
        if cosine <= 0:
            return slice(None)
        cosine = min(cosine, 1.0)
        # A unit vector with this cosine or more lies within a cap around the anchor.
        middle = unit[focus] * cosine
        reach = np.sqrt((1 - cosine**2) * np.maximum(0, 1 - unit[focus] ** 2)) + _SLACK
        low = np.where(unit[focus] <= -cosine, -1.0, middle - reach)
        high = np.where(unit[focus] >= cosine, 1.0, middle + reach)
        low, high = low - _SLACK, high + _SLACK
        ends = [(np.searchsorted(self.values[:, f], a), np.searchsorted(self.values[:, f], b, "right"))
                for f, a, b in zip(focus, low, high)]
        k = min(range(len(ends)), key=lambda i: ends[i][1] - ends[i][0])
        rows = self.order[ends[k][0]:ends[k][1], focus[k]]
        for i, f in enumerate(focus):
            if i != k and len(rows):
                value = self.unit[rows, f]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores and their ids; ties go to the smaller id."""
    if len(scores) > 4 * most:  # all that tie with the last one stay for now
        some = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
        scores, ids = scores[some], ids[some]
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


class Block:
    """The vectors of one block, searched by one anchor at a time."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -lengths))
        self.longest = float(lengths.max())
        self.buckets, lo, size = [], 0, _FIRST_BUCKET
        while lo < len(order):
            rows = order[lo:lo + size]
            self.buckets.append(Bucket(ids[rows], labels[rows], vectors[rows], lengths[rows]))
            lo, size = lo + size, 2 * size

    def _scores(self, bucket: Bucket, rows, anchor: np.ndarray, length: float) -> np.ndarray:
        if length * self.longest < _EXACT:  # every partial sum is exact
            return (bucket.vectors[rows] @ anchor).astype(np.int64)
        return bucket.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)

    def search(self, own: int, label: int, anchor: np.ndarray, bands: list[dict], most: int,
               same: bool) -> Iterator[tuple[int, int, int]]:
        """``band, id, score`` of the ``most`` best vectors of each band of scores."""
        length = float(np.linalg.norm(anchor))
        unit = anchor / (length or 1)
        focus = np.argsort(-np.abs(unit))[:_FOCUS]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in bands]
        need = [band["low"] for band in bands]
        for bucket in self.buckets:
            least, product = min(need), length * bucket.longest
            cosine = 0.0 if least <= 0 else least / product if product else np.inf
            rows = bucket.candidates(unit, focus, cosine) if len(focus) else slice(None)
            ids, labels = bucket.ids[rows], bucket.labels[rows]
            if not len(ids):
                continue
            scores = self._scores(bucket, rows, anchor, length)
            fit = (labels == label) & (ids != own) if same else labels != label
            fit &= scores >= least
            scores, ids = scores[fit], ids[fit]
            for k, band in enumerate(bands):
                inside = (scores >= need[k]) & (scores <= band["high"])
                if inside.any():
                    found[k] = _best(np.concatenate((found[k][0], scores[inside])),
                                     np.concatenate((found[k][1], ids[inside])), most)
                    if len(found[k][0]) == most:
                        need[k] = max(need[k], int(found[k][0][-1]))
        for band, (scores, ids) in zip(bands, found):
            for score, other in zip(scores.tolist(), ids.tolist()):
                yield band["band"], other, score


def _vectors(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def _visit(most: int, same: bool):
    """Search each block with the anchors that follow its vectors; rows are sorted by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in range(4)])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
                if hi == lo:
                    continue
                piece, name = batch.slice(lo, hi - lo), tuple(key[:3, lo])
                if name != current:
                    current, parts, block = name, [], None
                ids, labels = piece["id"].to_numpy(), piece["label"].to_numpy()
                vectors = _vectors(piece["vector"], len(piece))
                if not key[3, lo]:
                    parts.append((ids, labels, vectors))
                    continue
                if block is None:
                    if not parts:
                        continue
                    block, parts = Block(*(np.concatenate(c) for c in zip(*parts))), []
                out = [(own, *row) for own, label, vector, bands in
                       zip(ids.tolist(), labels.tolist(), vectors, piece["bands"].to_pylist())
                       for row in block.search(own, label, vector, bands, most, same)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        ["anchor_id", "band", "id", "score"])
    return run


def _search(vectors: DataFrame, anchors: DataFrame, most: int, same: bool) -> DataFrame:
    """``anchor_id, band, id, score, rank`` of each anchor's best vectors in each of its ``bands``.

    Both tables have ``size, space, parts, id, label, vector``. Vectors meet anchors of the same
    ``size`` and ``space``, which is dealt into ``parts`` blocks.
    """
    columns = ("size", "space", "part", "anchor", "id", "label", "vector", "bands")
    placed = vectors.withColumns({"part": F.expr("pmod(xxhash64(id), parts)"), "anchor": F.lit(0),
                                  "bands": F.lit(None).cast(_BAND)}).select(*columns)
    visits = anchors.withColumns({"part": F.explode(F.expr("sequence(0L, parts - 1)")),
                                  "anchor": F.lit(1)}).select(*columns)
    found = (placed.union(visits).repartition("size", "space", "part")
             .sortWithinPartitions("size", "space", "part", "anchor")
             .mapInArrow(_visit(most, same), "anchor_id bigint, band int, id bigint, score bigint"))
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``id, label, size, vector`` of the rows that take part, with whole numbers as components."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double"))
                      | (F.abs(x.cast("double")) == float("inf")))
    return (embeddings.where("vec_id is not null and label is not null and embedding is not null").where(~broken)
            .groupBy(F.col("vec_id").cast("bigint").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", "row.label", F.size("row.vector").cast("bigint").alias("size"), "row.vector"))


def mine_hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256, block: int = 1 << 19) -> DataFrame:
    """Find hard negatives for the anchors, which are the rows whose ``vec_id`` meets ``anchor``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Components are multiplied by ``scale``
    and rounded down, so a score is a whole number: the inner product with the anchor. An anchor's
    positives are the ``positives`` best other rows of its label. For each of them, the ``negatives``
    best rows of other labels whose score is ``low`` to ``high`` percent of the positive's are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Ties go to the
    smaller id. Every row is compared with every anchor, in blocks of about ``block`` components.

    Rows without an id or label, with a null vector, or with a null or non-finite component take no
    part. Rows that repeat an id count as one, the smallest by label and components. Vectors of
    different sizes are never compared. A positive with a negative score has no negatives.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    usable_vectors(embeddings, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    chosen = vectors.withColumnRenamed("id", "vec_id").where(anchor).withColumnRenamed("vec_id", "id")

    def in_blocks(*keys: str) -> tuple[DataFrame, DataFrame]:
        parts = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * F.first("size") / block)).cast("bigint")
        sizes = vectors.groupBy(*keys).agg(parts.alias("parts"))
        space = F.col("label") if "label" in keys else F.lit(0).cast("bigint")
        return tuple(table.join(sizes, [*keys]).withColumn("space", space) for table in (vectors, chosen))

    every = F.array(F.struct(F.lit(0).alias("band"), F.lit(_NONE).alias("low"), F.lit(2**63 - 1).alias("high")))
    rows, visitors = in_blocks("size", "label")
    (_search(rows, visitors.withColumn("bands", every.cast(_BAND)), positives, True)
     .select("anchor_id", F.col("rank").alias("band"), F.col("id").alias("positive_id"),
             F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives"))
    known = spark.read.parquet(f"{folder}/positives")
    ranges = known.select(F.col("anchor_id").alias("id"), F.struct(
        "band", F.expr(f"-((-{low} * positive_score - pmod(-{low} * positive_score, 100L)) div 100)").alias("low"),
        F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100L)) div 100").alias("high")).alias("range"))
    bands = ranges.where("range.low <= range.high").groupBy("id").agg(F.collect_list("range").cast(_BAND).alias("bands"))
    rows, visitors = in_blocks("size")
    found = _search(rows, visitors.join(bands, "id"), negatives, False)
    return (found.join(known, ["anchor_id", "band"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
