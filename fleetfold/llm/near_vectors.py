"""Near-duplicate embeddings by cross-polytope hashing, confirmed in double precision.

A vector is rotated by random signs and fast Hadamard transforms; the coordinate it then points to
most is its hash. Two such hashes make a table's key, and each vector is also looked up under the
keys it missed by little. Vectors that meet in a bucket are compared exactly, in blocks of bounded
size, and a link is counted in one bucket only, so pairs are never written out or deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import new_run_dir
from ..operators.components import connected_components
from .texts import mix

TABLES = 12
_PROBES = 2
_ROTATIONS = 3
_SEED = 4_217


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; its length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def table_keys(vectors: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Per vector and table, its own key and then those it missed by little:
    ``(n, TABLES, 1 + _PROBES)``. ``salt`` keeps vectors of different labels apart."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    draw = np.random.default_rng(_SEED + width)
    keys = np.empty((n, TABLES, 1 + _PROBES), np.uint64)
    row = np.arange(n)
    for table in range(TABLES):
        best, second, margin = [], [], []
        for _ in range(2):
            x = padded
            for _ in range(_ROTATIONS):
                x = hadamard(x * draw.choice((-1.0, 1.0), width))
            size_of = np.abs(x)
            order = np.argpartition(-size_of, 1, axis=1)[:, :2]
            first = size_of[row, order[:, 0]] >= size_of[row, order[:, 1]]
            a, b = np.where(first, order[:, 0], order[:, 1]), np.where(first, order[:, 1], order[:, 0])
            best.append((2 * a + (x[row, a] < 0)).astype(np.uint64))
            second.append((2 * b + (x[row, b] < 0)).astype(np.uint64))
        mark = mix(salt + np.uint64(table * 1_000_003 + width))
        for k, (left, right) in enumerate(((best[0], best[1]), (second[0], best[1]), (best[0], second[1]))):
            keys[:, table, k] = mix(mark + left * np.uint64(1 << 32) + right)
    return keys


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with their keys; vectors that can link with nothing are left out."""
    for batch in batches:
        lists, labels = batch.column(2), batch.column(1)
        usable = np.flatnonzero(~lists.is_null().to_numpy(zero_copy_only=False))
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[usable]):
            rows = usable[sizes[usable] == size]
            if not size:
                continue
            picked = pa.array(rows)
            values = lists.take(picked).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            vectors = values.reshape(len(rows), size)  # null components are NaN here
            good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            if not good.any():
                continue
            vectors = vectors[good]
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the norm
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            picked = picked.filter(pa.array(good))
            label = labels.take(picked)
            keys = table_keys(vectors, mix(label.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(picked), label, pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array([k.tobytes() for k in keys], pa.binary()),
                 pa.array(list(keys.reshape(len(keys), -1).view(np.int64)), pa.list_(pa.int64()))],
                ["vec_id", "label", "vector", "keys", "buckets"])


def _meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest key under which each pair of vectors meets: one's own key, and any of the
    other's."""
    lowest = np.full(len(a), np.iinfo(np.uint64).max)
    for own, other in ((a[:, :, :1], b), (b[:, :, :1], a)):
        met = (own == other).any(axis=2)
        lowest = np.minimum(lowest, np.where(met, own[:, :, 0], np.iinfo(np.uint64).max).min(axis=1))
    return lowest


def _links(group: pa.Table, least: float) -> tuple[np.ndarray, ...]:
    """Links of one block of a bucket: member, linked copies, smallest member reached in it."""
    members = group["member"].to_numpy()
    weight = group["copies"].to_numpy()
    vectors = np.frombuffer(b"".join(group["vector"].to_pylist()), np.float64).reshape(len(members), -1)
    keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint64).reshape(len(members), TABLES, -1)
    part, own = group["part"].to_numpy(), group["own"].to_numpy(zero_copy_only=False)
    near = vectors @ vectors.T >= least
    a, b = np.nonzero(np.triu(near, 1))
    met = own[a] | own[b]
    if part.min() != part.max():  # pairs inside a part belong to that part's own block
        met &= part[a] != part[b]
    a, b = a[met], b[met]
    key = np.uint64(int(group["bucket"][0].as_py()) % 2**64)
    first = np.concatenate([_meeting(keys[a[k:k + 65536]], keys[b[k:k + 65536]]) == key
                            for k in range(0, len(a), 65536)] or [np.zeros(0, bool)])
    a, b = a[first], b[first]
    count = np.bincount(a, weight[b], len(members)) + np.bincount(b, weight[a], len(members))
    low = members.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        if (low == before).all():
            break
    some = count > 0
    return members[some], count[some].astype(np.int64), low[some]


def _compare(least: float):
    """Compare the blocks of rows sorted by bucket and block; a block may span Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            parts = [_links(table.slice(lo, hi - lo), least) for lo, hi in zip(ends[:-1], ends[1:]) if hi - lo > 1]
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "n", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            if not len(table):
                continue
            ids = np.stack([table[c].to_numpy() for c in ("bucket", "block")])
            starts = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1
            last = starts[-1] if len(starts) else 0
            yield result(table, np.array([0, *starts]))
            rest = table.slice(last)
        if rest is not None:
            yield result(rest, np.array([0, len(rest)]))
    return run


def near_vectors(embeddings: DataFrame, least: float = 0.98, block: int = 1024) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per row:
    ``vec_id, n_links, component_id, kept``. Vectors that are null, zero, or hold a null or
    non-finite component, and those without a label or id, link with nothing; a null id has a null
    component. Rows that repeat an id are one vector, the first of equal ones. Equal vectors are
    compared once and counted as often as they come.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "near-vectors")
    (embeddings.where("vec_id is not null and label is not null")
     .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
     .dropDuplicates(["vec_id"])
     .mapInArrow(_prepare, "vec_id bigint, label bigint, vector binary, keys binary, buckets array<bigint>")
     .withColumn("digest", F.sha2("vector", 256)).write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    same = vectors.groupBy("label", "digest").agg(F.min("vec_id").alias("member"),
                                                  F.count(F.lit(1)).alias("copies"))
    classes = (vectors.join(same.drop("label", "digest"), F.col("vec_id") == F.col("member"))
               .select("member", "copies", "vector", "keys", "buckets"))
    entries = classes.select("member", F.posexplode("buckets").alias("at", "bucket")).select(
        "member", "bucket", (F.col("at") % (1 + _PROBES) == 0).alias("own"))
    # A bucket of many vectors is dealt into parts, and every two parts are compared as one block.
    sizes = (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("used"))
             .where("n > 1 and used").select("bucket", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    placed = (entries.join(sizes, "bucket")
              .withColumn("part", F.expr("cast(pmod(xxhash64(member), parts) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .withColumn("block", F.expr("cast(least(part, other) as bigint) * parts + greatest(part, other)"))
              .drop("parts", "other"))
    (placed.join(classes.drop("buckets"), "member").repartition("bucket", "block")
     .sortWithinPartitions("bucket", "block")
     .select("bucket", "block", "part", "own", "member", "copies", "vector", "keys")
     .mapInArrow(_compare(least), "a bigint, n bigint, b bigint").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy(F.col("a").alias("member")).agg(F.sum("n").alias("n"))
    components = connected_components(links).withColumnRenamed("id", "member")
    found = (vectors.select("vec_id", "label", "digest").join(same, ["label", "digest"])
             .join(counts, "member", "left").join(components, "member", "left")
             .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "member").alias("component_id")))
    return (embeddings.select(F.col("vec_id").cast("bigint")).join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
