"""Near copies of documents: MinHash with tensored banding, confirmed on full shingle sets.

Two collections of ``bands`` short MinHash keys are computed per document, and a table's key is
one of each: ``bands ** 2`` tables cost only ``2 * bands * rows`` hash functions. Documents with
equal shingle sets form one class, and only classes are compared.

Classes that share a bucket are first compared by short sketches, each with the bucket's leaders alone.
By the triangle inequality, two near copies then always hang together through a leader, and documents
that merely met by chance don't. What hangs together is brought to one task, in blocks of bounded size,
and searched there on the full sets from neighbour to neighbour. So each document moves once, and
no pairs are written out, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import new_run_dir
from ..operators.components import connected_components
from .texts import mix, row_slices, shingle_sets

_SEED = 20_011
_COVER = 0.7  # similarity to a leader that makes another leader needless
_SLACK = 0.1  # what a sketch may err by
_BLOCK = 1 << 21  # shingles compared in one task


def _signatures(words: int, bands: int, rows: int):
    """Per document: size and 128-bit digest of its shingle set, its table keys and a sketch: one byte
    of each MinHash value."""
    draw = np.random.default_rng(_SEED)
    factors = draw.integers(0, 2**63, 2 * bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """One row of ``bands ** 2`` keys, and a sketch, per (non-empty) set."""
        values = np.concatenate(sets)
        at = np.cumsum([0, *map(len, sets[:-1])])
        short = np.zeros((2 * bands, len(sets)), np.uint64)
        sketch = np.zeros((len(factors), len(sets)), np.uint8)
        for k, factor in enumerate(factors):
            lowest = np.minimum.reduceat(values * factor, at)
            short[k // rows] = mix(short[k // rows] + lowest + np.uint64(k))
            sketch[k] = mix(lowest) >> np.uint64(56)
        left, right = short[:bands, None], short[None, bands:]
        number = np.arange(bands * bands, dtype=np.uint64).reshape(bands, bands, 1)
        return mix(left * np.uint64(3) + mix(right + number)).reshape(bands * bands, -1).T.copy(), sketch.T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                sets = shingle_sets(part.column(1), words)
                full = [k for k, s in enumerate(sets) if len(s)]
                counts = np.zeros(len(sets) + 1, np.int32)
                counts[1:][full] = bands * bands
                flat, sketch = keys([sets[k] for k in full]) if full else (np.zeros(0, np.uint64), ())
                sketches = dict(zip(full, sketch))
                tables = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)),
                                                  pa.array(flat.reshape(-1).view(np.int64)))
                digests = [mix(s).sum().tobytes() + mix(s + np.uint64(1)).sum().tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), tables,
                     pa.array([sketches[k].tobytes() if k in sketches else b"" for k in range(len(sets))], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "keys", "sketch"])
    return run


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join what ``a`` and ``b`` join: each id with the smallest one it can reach."""
    ids, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = places[:len(a)], places[len(a):]
    low, before = np.arange(len(ids)), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[x], low[y])
        np.minimum.at(low, x, least)
        np.minimum.at(low, y, least)
        low = low[low]
    far = low != np.arange(len(ids))
    return ids[far], ids[low[far]]


def _hang_together(percent: int):
    """Links between the members of each bucket and its leaders, judged by sketches. Rows are sorted by
    bucket. Of two near copies, the later one is compared with the leader that covers the earlier one."""
    linked = _COVER - (1 - percent / 100) - _SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders = None, []
        for batch in batches:
            key, member = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(key):
                continue
            sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(key), -1)
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            size = np.diff(np.append(first, len(key)))
            # Nearly all buckets need only their first member as a leader.
            lead = np.repeat(first, size)
            alike = (sketch == sketch[lead]).mean(axis=1)
            near = (alike >= linked) & (lead != np.arange(len(key)))
            a, b = [member[near]], [member[lead[near]]]
            loose = np.flatnonzero(np.bincount(np.repeat(np.arange(len(first)), size), alike < _COVER) > 0)
            for k in sorted({0, len(first) - 1, *loose[size[loose] > 2].tolist()}):
                part = slice(first[k], first[k] + size[k])
                if key[first[k]] != bucket:
                    bucket, leaders = key[first[k]], []
                covered, next_leader = np.zeros(size[k], bool), 0
                while next_leader < len(leaders) or not covered.all():
                    if next_leader == len(leaders):
                        new = first[k] + int(np.argmin(covered))
                        leaders.append((member[new], sketch[new].copy()))
                    name, own = leaders[next_leader]
                    alike = (sketch[part] == own).mean(axis=1)
                    covered |= alike >= _COVER
                    near = member[part][alike >= linked]
                    a.append(near), b.append(np.full(len(near), name))
                    next_leader += 1
            yield pa.RecordBatch.from_arrays(list(map(pa.array, stars(np.concatenate(a), np.concatenate(b)))), ["a", "b"])
    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets with a Jaccard similarity of ``percent`` % or more, directly or through
    others: each set is compared with those that no link has reached yet."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[k]) for k in order])
    codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1].astype(np.int32)
    own = np.split(codes, np.cumsum(size)[:-1])
    mark, links = np.zeros(int(codes.max()) + 1, np.int32), []
    left, waiting = np.arange(len(order)), []
    flat, at = codes, np.cumsum(size) - size
    free = np.ones(len(order), bool)
    while waiting or free.any():
        if not waiting:
            waiting.append(int(np.argmax(free)))
            free[waiting[0]] = False
        if 2 * free[left].sum() < len(left):  # drop the reached ones from the table
            left = left[free[left]]
            if not len(left):
                break
            flat, at = np.concatenate([own[k] for k in left]), np.cumsum(size[left]) - size[left]
        k = waiting.pop()
        lo = int(np.searchsorted(size[left] * 100, percent * size[k]))
        hi = int(np.searchsorted(size[left] * percent, 100 * size[k], "right"))
        if lo == hi:
            continue
        mark[own[k]] = 1
        end = at[hi] if hi < len(at) else len(flat)
        both = np.add.reduceat(mark[flat[at[lo]:end]], at[lo:hi] - at[lo])
        mark[own[k]] = 0
        near = left[lo:hi][100 * both >= percent * (size[k] + size[left[lo:hi]] - both)]
        near = near[free[near]]
        free[near] = False
        waiting.extend(near.tolist())
        links.extend((int(order[k]), int(order[other])) for other in near)
    return links


def _connect(words: int, percent: int):
    """Links within each block of documents; rows are sorted by group and block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked() -> pa.RecordBatch:
            links = np.array(spanning_links(sets, percent) if len(sets) > 1 else [], np.int64).reshape(-1, 2)
            ids = np.array(members, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])

        group, members, sets = None, [], []
        for batch in batches:
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            ids = batch.column(2).to_pylist()
            for lo, hi in row_slices(batch.column(3)):
                for k, shingles in enumerate(shingle_sets(batch.column(3).slice(lo, hi - lo), words), lo):
                    if names[k] != group:
                        if len(sets) > 1:
                            yield linked()
                        group, members, sets = names[k], [], []
                    if len(shingles):
                        members.append(ids[k])
                        sets.append(shingles)
        if len(sets) > 1:
            yield linked()
    return run


def mark_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_among``: true where ``key`` is among ``ids``, and for a few others. A map of fixed size
    says so before any row is moved. Its 64 million bits, in 2048 parts, take 8 MB however many ids there are."""
    at = F.pmod(F.xxhash64(key), F.lit(1 << 26))
    maps = (ids.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_map")))
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_map", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(at)).join(F.broadcast(maps), "_bucket", "left")
            .select(*rows.columns, found.alias("_among")))


def _among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is among ``ids``, and a few others."""
    return mark_among(rows, ids, key).where("_among").drop("_among")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 10,
                     rows: int = 3) -> DataFrame:
    """Group documents whose shingle sets (runs of ``words`` words) have a Jaccard similarity of
    ``percent`` % or more, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id, n_shingles, component_id`` (the group's smallest ``doc_id``) and ``kept``
    (``doc_id`` is that id). Null and empty texts have no shingles and are linked with nothing.
    A row without ``doc_id`` cannot name a group of its own: it takes the group of its equals, or
    a null one, and is kept only in the latter case. Rows that repeat an id are compared by one
    of their texts per distinct shingle set and all returned.
    At exactly 80 % a pair shares a table with probability 0.998, and higher above that.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-copies")
    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .mapInArrow(_signatures(words, bands, rows),
                 "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, sketch binary")
     .write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")

    # One class per distinct shingle set, named by its smallest document id.
    classes = (signed.where("n_shingles > 0 and doc_id is not null")
               .groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("member"), F.first("keys").alias("keys"),
                                                    F.first("sketch").alias("sketch")))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    buckets = classes.select("member", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets.join(shared, "key", "left_semi").write.parquet(f"{folder}/shared")
    (spark.read.parquet(f"{folder}/shared").join(classes.select("member", "sketch"), "member")
     .select("key", "member", "sketch").repartition("key").sortWithinPartitions("key")
     .mapInArrow(_hang_together(percent), "a bigint, b bigint").write.parquet(f"{folder}/hints"))

    # What hangs together is compared in one block, or in every pair of its blocks.
    hints = connected_components(spark.read.parquet(f"{folder}/hints"))
    group = F.coalesce("component", "member").alias("group")
    grouped = (classes.select("member", "n_shingles").join(hints.withColumnRenamed("id", "member"), "member", "left")
               .select("member", "n_shingles", group))
    parts = F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("parts")
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), parts).where("n > 1").drop("n")
    grouped.join(sizes, "group").select("group", "member", "parts").write.parquet(f"{folder}/groups")
    blocks = (spark.read.parquet(f"{folder}/groups")
              .withColumn("part", F.expr("cast(pmod(xxhash64(member), parts) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("group", F.expr("cast(least(part, other) as bigint) * parts + greatest(part, other)").alias("block"), "member"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("member"), "text").where("text is not null")
    texts = _among(texts, spark.read.parquet(f"{folder}/groups"), "member")
    (blocks.join(texts, "member").select("group", "block", "member", "text").repartition("group", "block")
     .sortWithinPartitions("group", "block").mapInArrow(_connect(words, percent), "a bigint, b bigint")
     .write.parquet(f"{folder}/links"))
    found = connected_components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("id", "member")

    groups = (classes.select("digest", "n_shingles", "member").join(found, "member", "left")
              .select("digest", "n_shingles", F.coalesce("component", "member").alias("component")))
    alone = F.col("n_shingles") == 0
    return (signed.select("doc_id", "n_shingles", "digest").join(groups, ["digest", "n_shingles"], "left")
            .withColumn("component_id", F.when(alone, F.col("doc_id"))
                        .otherwise(F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"),
                               F.col("component_id").isNull()).alias("kept")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies; columns stay as they are. Rows are told apart
    by themselves, so repeated and null ids change nothing, and repeated rows are copies too."""
    folder = new_run_dir(docs.sparkSession, "near-copy-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    named = rows.select(F.col("_row").alias("doc_id"), "text")
    dropped = near_copy_groups(named, words, percent).where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
