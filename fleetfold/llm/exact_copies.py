"""Exact copies of documents, found by a stream with disk-backed keyed state.

The state holds one entry per distinct text and never expires: the text's digest, how often it
came, and of the copy to keep its id and where its content lies (file and row). Only these small
entries are stored and shuffled by digest. Where a digest comes again, the full texts are fetched
by their place and compared, so documents are never merged on a digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import new_run_dir

# State on disk, without space set aside for what may never come.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    """The text without spaces and ``\\t\\n\\v\\f\\r``; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per text, its copies and the one to keep: the longest, then that with the smallest id."""
    order = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                     "doc_id", "file", "row")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("keeper"))


def update_state(spark: SparkSession, fingerprints: str, state: str) -> None:
    """Bring the state up to date with the files added to the folder ``fingerprints``. Stopped or
    run again at any point, it counts each file once."""
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        rows = spark.readStream.schema(spark.read.parquet(fingerprints).schema).parquet(fingerprints)
        query = (_groups(rows, ["digest"]).writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """``digest, group_size, keeper`` of every distinct text seen so far."""
    entries = spark.read.format("statestore").load(state)
    count, keeper = (f.name for f in entries.schema["value"].dataType.fields[-2:])
    return entries.select("key.digest", F.col(f"value.`{count}`").alias("group_size"),
                          F.col(f"value.`{keeper}`").alias("keeper"))


def exact_copies(spark: SparkSession, path: str, digest: Callable[[Column], Column] = _sha256) -> DataFrame:
    """Group the documents in the Parquet file or folder ``path`` (``doc_id``, ``text``) whose
    texts are equal but for white space.

    Returns one row per document: ``doc_id, keep_id, group_size, kept, digest``. The longest text
    of a group stays, then that with the smallest id; of rows that repeat both, the first in the
    first file. Null and blank texts are equal to the empty text. A document without an id is
    kept only if no other text of its length has one; ``keep_id`` is then null.
    """
    folder = new_run_dir(spark, "exact-copies")
    docs = spark.read.parquet(path).select(
        "doc_id", without_space(F.col("text")).alias("bare"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_points"),
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    (docs.select("doc_id", "n_points", "file", "row", digest(F.col("bare")).alias("digest"))
     .write.parquet(f"{folder}/fingerprints"))
    fingerprints = spark.read.parquet(f"{folder}/fingerprints")
    update_state(spark, f"{folder}/fingerprints", f"{folder}/state")
    read_state(spark, f"{folder}/state").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    # Hits: rows whose digest came more than once. Their texts must be equal byte by byte.
    hits = fingerprints.join(groups.where("group_size > 1").select("digest"), "digest")
    texts = docs.select("file", "row", "bare").join(hits, ["file", "row"])
    unequal = (texts.groupBy("digest").agg(F.min("bare").alias("lo"), F.max("bare").alias("hi"))
               .where("lo != hi").select("digest").checkpoint())
    found = fingerprints.join(groups, "digest")
    if not unequal.isEmpty():  # different texts with one digest: group those by the texts themselves
        clashing = texts.join(unequal, "digest")
        apart = clashing.join(_groups(clashing, ["digest", "bare"]), ["digest", "bare"])
        found = found.join(unequal, "digest", "left_anti").unionByName(apart.drop("bare"))
    return found.select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        ((F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))).alias("kept"), "digest")
