"""Removal of lines that repeat an earlier line, exactly or nearly.

Lines are compared as sets of words by an exact set-similarity join. Two similar lines differ in few
words. So if both are cut into more parts than that, by the hashes of their words, one part is the same in
both. Each line gives a key for as many of its parts as it takes, those with the longest words first,
because few other lines have them too. Long lines are first cut into sections of about 32 words: in one of
them, the two lines differ in no more than that section's share of words.

Lines that share a key are compared by a 64-bit parity map of the section with the key's leaders alone. By
the triangle inequality, two similar lines then always hang together through a leader. What hangs together
is brought to one task, in blocks of bounded size, and compared there on the full sets, earliest line
first. So no pairs are written out, however many lines are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.components import connected_components
from ..session import new_run_dir
from .near_copies import _among, mark_among, stars
from .texts import column_bytes, hash_words, mix, row_slices

_WORD_BYTES = 5  # of a word's number, as kept in sets
_WORD_BITS = np.uint64(8 * _WORD_BYTES)
_LENGTH_BITS = np.uint64(5)  # of these, the lowest ones, tell the word's length
_SECTION = 32  # words
_LARGE_RUN = 1 << 13  # lines with the same key
_BUCKET = 1 << 20  # words whose keys are compared in one task
_BLOCK = 1 << 21  # words of lines compared in one task
# As sent to a bucket. The lowest bits of ``id`` hold how many words may differ.
_KEY = np.dtype([("key", "<u4"), ("id", "<u8"), ("parity", "<u8")])
_LIMIT = np.uint64(63)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A column's bytes and offsets, and the start and number of each of its words."""
    data, offsets = column_bytes(column)
    starts, lengths, hashes = hash_words(data, offsets)
    short = np.minimum(lengths, (1 << int(_LENGTH_BITS)) - 1).astype(np.uint64)
    return data, offsets, starts, hashes >> (np.uint64(64) - _WORD_BITS + _LENGTH_BITS) << _LENGTH_BITS | short


def _length(words: np.ndarray) -> np.ndarray:
    return (words & ((np.uint64(1) << _LENGTH_BITS) - np.uint64(1))).astype(np.int64)


def _sort_in_lines(line: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys``, each of ``_WORD_BITS`` bits, within their lines."""
    if len(line) and int(line[-1]) >> (64 - int(_WORD_BITS)):  # too many lines to share a number
        order = np.lexsort((keys, line))
        return line[order], keys[order]
    both = np.sort(line.astype(np.uint64) << _WORD_BITS | keys)
    return (both >> _WORD_BITS).astype(np.int64), both & ((np.uint64(1) << _WORD_BITS) - np.uint64(1))


class Lines:
    """The lines of a column of texts that have at least ``least`` words, as sets of words.

    ``words`` holds the sets one after the other; ``at`` where they start. ``row`` and ``number`` tell a line's text and its place in it.
    """

    def __init__(self, column: pa.Array, least: int):
        data, offsets, starts, words = _words(column)
        breaks = np.flatnonzero(data == 10)
        row = np.searchsorted(offsets, starts, "right") - 1
        before = np.searchsorted(breaks, starts)
        line = before + row  # rises with each line and each text
        first = np.flatnonzero(np.diff(line, prepend=-1))
        long = np.diff(np.append(first, len(line))) >= least
        keep = np.repeat(long, np.diff(np.append(first, len(line))))
        self.row, first = row[first[long]], first[long]
        self.number = before[first] - np.searchsorted(breaks, offsets[self.row])
        line, words = _sort_in_lines(line[keep], words[keep])
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        self.words, line = words[new], line[new]
        self.at = np.flatnonzero(np.diff(line, prepend=-1))
        self.size = np.diff(np.append(self.at, len(line)))

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit digests of each line's set."""
        if not len(self.at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        mixed = mix(self.words)
        return tuple(np.add.reduceat(values, self.at).view(np.int64) for values in (mixed, mixed * (mixed >> np.uint64(32))))

    def sets(self, wanted: np.ndarray) -> pa.Array:
        """The words of each line as bytes; null where not ``wanted``."""
        data = np.ascontiguousarray(self.words.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES][np.repeat(wanted, self.size)])
        ends = np.cumsum(np.append(0, self.size * wanted)) * _WORD_BYTES
        return pa.Array.from_buffers(pa.large_binary(), len(wanted), [
            pa.py_buffer(np.packbits(wanted, bitorder="little")), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _sign(least: int, percent: int):
    """Every line with digests of its set. The set itself comes once per slice, with its earliest line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch.column(2)):
                part = batch.slice(lo, hi - lo)
                lines = Lines(part.column(2), least)
                doc, text_key = (part.column(k).to_numpy()[lines.row] for k in (0, 1))
                ids, others = lines.digests()
                order = np.lexsort((lines.number, text_key, doc))
                wanted = np.zeros(len(ids), bool)
                wanted[order[np.unique(ids[order], return_index=True)[1]]] = True
                # One word more or less already makes the shortest sets too different.
                wanted &= lines.size * (100 - percent) >= percent
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(text_key), pa.array(lines.number, pa.int32()), pa.array(ids), pa.array(others),
                     pa.array(lines.size, pa.int32()), lines.sets(wanted)],
                    ["doc", "text_key", "line", "id", "id2", "n", "words"])
    return run


def _read_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all sets, one set after the other, and the sets' sizes."""
    data, offsets = column_bytes(sets)
    words = np.zeros((len(data) // _WORD_BYTES, 8), np.uint8)
    words[:, :_WORD_BYTES] = data.reshape(-1, _WORD_BYTES)
    return words.view("<u8").reshape(-1), np.diff(offsets) // _WORD_BYTES


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all ranges, one range after the other."""
    return np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)


def line_keys(words: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Keys of sets of words, of which two similar sets share at least one: the set's place, the key (40 bits), the
    parity map of the section that it is from, and how many words may differ there.

    Sets are compared in classes of length. A set that can be similar to one of the next class has keys
    for that class too."""
    tops = [5]
    while tops[-1] * percent < int(size.max(initial=0)) * 100:
        tops.append(tops[-1] * max(2, -(-100 // percent)))
    tops = np.array([*tops, tops[-1] * 2])
    own = np.searchsorted(tops, size)
    longest = size * 100 // percent
    up = np.flatnonzero(longest > tops[own])
    line, level = np.concatenate([np.arange(len(size)), up]), np.concatenate([own, own[up] + 1])
    top, n = tops[level], size[line]
    sections = -(-top // _SECTION)
    # How many words may differ in the section where the fewest do.
    limit = (n + np.minimum(longest[line], top)) * (100 - percent) // (100 + percent) // sections
    parts = 13 * (2 * top * (100 - percent) // (100 + percent) // sections + 1) // 10 + 1

    words = words[_spread((np.cumsum(size) - size)[line], n)]
    entry = np.repeat(np.arange(len(line)), n)
    part = ((words >> np.uint64(8)) * (sections * parts).astype(np.uint64)[entry] >> np.uint64(32)).astype(np.int64)
    first = np.cumsum(sections) - sections
    section = first[entry] + part // parts[entry]  # rises, like the part, because words are sorted
    owner = np.repeat(np.arange(len(line)), sections)
    parity = np.zeros(len(owner), np.uint64)
    begin = np.flatnonzero(np.diff(section, prepend=-1))
    if len(begin):
        bits = np.uint64(1) << (words >> _LENGTH_BITS & np.uint64(63))
        parity[section[begin]] = np.bitwise_xor.reduceat(bits, begin)
    need = limit[owner] + 1
    salt = mix(level[owner].astype(np.uint64) << np.uint64(32) | (np.arange(len(owner)) - first[owner]).astype(np.uint64))

    found, short = [], np.ones(len(owner), bool)
    # Sections with too few parts also give single words, and those with too few words one key for all.
    for single in (False, True):
        new = np.ones(len(words), bool)
        if not single:
            new[1:] = (part[1:] != part[:-1]) | (entry[1:] != entry[:-1])
        else:
            keep = short[section]
            words, section, new = words[keep], section[keep], new[keep]
            salt = mix(salt)
        begin = np.flatnonzero(new)
        if len(begin):
            at = section[begin]
            rare = np.uint64(255) - np.minimum(np.add.reduceat(_length(words), begin), 255).astype(np.uint64)
            keys = mix(np.add.reduceat(mix(words), begin) + salt[at]) >> np.uint64(32)
            at, keys = _sort_in_lines(at, rare << np.uint64(32) | keys)
            have = np.bincount(at, minlength=len(owner))
            taken = np.arange(len(at)) - (np.cumsum(have) - have)[at] < need[at]
            found.append((at[taken], keys[taken]))
            short &= have < need
    at = np.flatnonzero(short)
    found.append((at, mix(salt[at] + np.uint64(1)) >> np.uint64(24)))
    at = np.concatenate([f[0] for f in found])
    return line[owner[at]], np.concatenate([f[1] for f in found]), parity[at], limit[owner[at]]


def _deal_keys(buckets: int, percent: int):
    """The keys of all sets, packed by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch.column(1), 1 << 20):
                words, size = _read_sets(batch.column(1).slice(lo, hi - lo))
                line, key, parity, limit = line_keys(words, size, percent)
                mixed = mix(key)
                bucket = (mixed % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                names, first = np.unique(bucket[order], return_index=True)
                keys = np.zeros(len(key), _KEY)
                keys["key"], keys["parity"] = mixed >> np.uint64(32), parity
                keys["id"] = batch.column(0).slice(lo, hi - lo).to_numpy().view(np.uint64)[line] & ~_LIMIT | limit.astype(np.uint64)
                ends = np.append(first, len(order)) * _KEY.itemsize
                packed = pa.Array.from_buffers(pa.binary(), len(names), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(keys[order].tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(names), packed], ["bucket", "keys"])
    return run


def _hang_together(table: pa.Table) -> pa.Table:
    """Links between the lines that share a key and its leaders. In each round, the first line left of each
    key leads; those much like it are done, because what is similar to them is linked to it as well."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), _KEY)
    keys = keys[np.argsort(keys["key"], kind="stable")]
    key, ids, parity = (np.ascontiguousarray(keys[name]) for name in ("key", "id", "parity"))
    ids, limit = (ids & ~_LIMIT).view(np.int64), (ids & _LIMIT).astype(np.int64)
    a, b, left = [], [], np.arange(len(key))
    while len(left):
        new = np.ones(len(left), bool)
        new[1:] = key[left[1:]] != key[left[:-1]]
        run_of = np.cumsum(new) - 1
        leader = left[np.flatnonzero(new)[run_of]]
        # Only large runs need leaders that cover more than their equals; each of those makes more false links.
        cover = np.where(np.bincount(run_of)[run_of] > _LARGE_RUN, limit[leader] // 2, 0)
        differ = np.bitwise_count(parity[left] ^ parity[leader])
        near = (differ <= np.minimum(limit[left], limit[leader]) + cover) & (ids[left] != ids[leader])
        a.append(ids[left[near]]), b.append(ids[leader[near]])
        left = left[(differ > cover) | (limit[left] > limit[leader])]
    a, b = stars(np.concatenate(a), np.concatenate(b))
    return pa.table({"a": a, "b": b})


def later_lines(group: np.ndarray, words: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar to an earlier one of their group. Rows are sorted by group and time."""
    start = np.flatnonzero(np.diff(group, prepend=-1))
    lead = np.repeat(start, np.diff(np.append(start, len(group))))
    _, codes = np.unique(np.repeat(lead.astype(np.uint64), size) << _WORD_BITS | words, return_inverse=True)
    at, mark = np.cumsum(size) - size, np.zeros(len(words), np.int32)
    later, left = np.zeros(len(group), bool), np.flatnonzero(lead != np.arange(len(group)))
    table, flat = left[:0], codes
    while len(left):  # the next line of each group is compared with the later ones that are still open
        if 2 * len(left) < len(table) or not len(table):
            table = left
            flat, begin = codes[_spread(at[table], size[table])], np.cumsum(size[table]) - size[table]
        leads = np.unique(lead[left])
        marked = codes[_spread(at[leads], size[leads])]
        mark[marked] = 1
        both = np.add.reduceat(mark[flat], begin)
        mark[marked] = 0
        alike = (100 * both >= percent * (size[table] + size[lead[table]] - both)) & (table > lead[table])
        later[table[alike]] = True
        lead[table] = np.minimum(lead[table] + 1, table)
        left = left[~later[left] & (left > lead[left])]
    return later


def _find_later(percent: int):
    """The ids of lines that are similar to an earlier one of their block; rows are sorted by group and block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: pa.Table) -> pa.RecordBatch:
            group, block, ids, others, doc, text_key, line = (rows.column(k).to_numpy() for k in range(7))
            run_of = np.cumsum((np.diff(group, prepend=group[0]) != 0) | (np.diff(block, prepend=block[0]) != 0))
            order = np.lexsort((line, text_key, doc, ids, run_of))  # the earliest line of each set
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(ids[order]) != 0) | (np.diff(run_of[order]) != 0)
            order = order[new]
            order = order[np.lexsort((line[order], text_key[order], doc[order], run_of[order]))]
            words, size = _read_sets(rows.column(7).combine_chunks())
            at = np.cumsum(size) - size
            words = words[_spread(at[order], size[order])]
            return pa.RecordBatch.from_arrays(
                [pa.array(column[order[later_lines(run_of[order], words, size[order], percent)]]) for column in (ids, others)],
                ["id", "id2"])

        waiting, held = [], 0
        for batch in batches:
            if not len(batch):
                continue
            waiting.append(batch)
            held += batch.column(7).nbytes
            if held > _BLOCK:
                rows = pa.Table.from_batches(waiting)
                group, block = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                open_ = int(np.argmax((group == group[-1]) & (block == block[-1])))  # may go on in the next batch
                if open_:
                    yield search(rows.slice(0, open_))
                    waiting = rows.slice(open_).to_batches()
                    held = sum(b.column(7).nbytes for b in waiting)
        if waiting:
            yield search(pa.Table.from_batches(waiting))
    return run


def _keys() -> tuple[Column, Column]:
    """What names a document: its id, last if null, and its text, should an id come twice."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)), F.xxhash64(F.coalesce("text", F.lit("")))


def repeated_lines(docs: DataFrame, percent: int = 80, least: int = 5) -> DataFrame:
    """``doc, text_key, line`` of every line of ``docs`` that has a Jaccard similarity of
    ``percent`` % or more with an earlier one, in the order of ``doc_id`` and line."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-copies")
    doc, text_key = _keys()
    (docs.select(doc, text_key, "text").mapInArrow(
        _sign(least, percent), "doc bigint, text_key bigint, line int, id bigint, id2 bigint, n int, words binary")
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")
    sets = lines.where("words is not null")

    buckets = 1 + (sets.agg(F.sum("n")).first()[0] or 0) // _BUCKET
    (sets.select("id", "words").mapInArrow(_deal_keys(buckets, percent), "bucket int, keys binary")
     .groupBy("bucket").applyInArrow(_hang_together, "a bigint, b bigint").write.parquet(f"{folder}/hints"))
    found = connected_components(spark.read.parquet(f"{folder}/hints"))
    (found.select(F.col("id").alias("key"), F.col("component").alias("group")).union(found.select("component", "component").distinct())
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")

    # What hangs together is compared in one block, or in every pair of its blocks.
    named = sets.withColumn("key", F.col("id").bitwiseAND(~int(_LIMIT)))
    _among(named, groups, "key").join(groups, "key").drop("key").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    large = (members.groupBy("group").agg(F.ceil(F.sum("n") / _BLOCK).cast("int").alias("parts")).where("parts > 1"))
    blocks = (members.join(F.broadcast(large), "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .withColumn("block", F.expr("cast(least(part, other) as bigint) * parts + greatest(part, other)")))
    (blocks.select("group", "block", "id", "id2", "doc", "text_key", "line", "words").repartition("group", "block")
     .sortWithinPartitions("group", "block").mapInArrow(_find_later(percent), "id bigint, id2 bigint").distinct()
     .write.parquet(f"{folder}/later"))
    later = spark.read.parquet(f"{folder}/later").withColumn("later", F.lit(True))

    place = F.struct("doc", "text_key", "line")
    known = lines.groupBy("id", "id2").agg(F.min(place).alias("first")).join(later, ["id", "id2"], "left")
    return (lines.select("id", "id2", "doc", "text_key", "line").join(known, ["id", "id2"])
            .where(F.col("later") | (place != F.col("first"))).select("doc", "text_key", "line"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, least: int = 5) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; ``lines_removed`` is added.

    Lines are separated by ``\\n``; those of fewer than ``least`` words stay. Earlier means a
    smaller ``doc_id`` or a line further up in the same document; null ids come last. All rows and
    columns stay, and null texts stay null. Rows that repeat both id and text are one document,
    and are changed alike.
    """
    doc, text_key = _keys()
    folder = new_run_dir(docs.sparkSession, "gone-lines")
    (repeated_lines(docs, percent, least).groupBy("doc", "text_key").agg(F.collect_set("line").alias("_gone"))
     .write.parquet(folder))
    gone = docs.sparkSession.read.parquet(folder)
    gone = gone.withColumnsRenamed({"doc": "_doc", "text_key": "_key"})
    lines = F.filter(F.split("text", "\n", -1), lambda _, k: ~F.array_contains("_gone", k))
    name = [F.col(c) for c in docs.columns if c != "lines_removed"]
    rows = mark_among(docs.withColumns({"_doc": doc, "_key": text_key}), gone, "_doc")
    changed = (rows.where("_among").join(gone, ["_doc", "_key"], "left")
               .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n")))
               .select(*name, F.greatest(F.size("_gone"), F.lit(0)).alias("lines_removed")))
    return changed.union(rows.where("not _among").select(*name, F.lit(0).alias("lines_removed")))
