"""Exactly-once landing of the activity log read as a stream.

The log is read with a declared schema by Spark's file source; progress is kept in the
query's checkpoint. Each micro-batch goes through ``foreachBatch``:

1. repeats inside the batch are dropped on ``(installation_id, id)``;
2. rows whose key an earlier batch already landed are dropped by an anti join against the
   landed table, restricted to the batch's installations and spans of ids (so it reads the
   overlapping slices, not the whole table);
3. the new rows are written to ``installation_id=K/span=S/batch=N`` with dynamic partition
   overwrite.

If a run stops after step 3 but before the checkpoint records the batch, the restart
replays batch ``N`` with the same files: the anti join ignores batch ``N``'s own output,
recomputes the same rows and overwrites the same partitions. No key state is kept in
memory, so late or repeated rows arriving months apart are still recognised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..operators.dedupe import distinct_by_span
from ..operators.ordered import id_bucket
from ..schemas import ACTIVITY_LOG
from ..sources.tables import read_written

K = "installation_id"

LANDED_SCHEMA = T.StructType(ACTIVITY_LOG.fields + [T.StructField("span", T.LongType()), T.StructField("batch", T.LongType())])

# Log ids in one folder of landed rows.
SPAN_IDS = 10_000_000


def _span() -> Column:
    return id_bucket("id", SPAN_IDS).alias("span")


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log (a folder, or a glob matching its files) read as a stream."""
    reader = spark.readStream.schema(ACTIVITY_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame | None:
    return read_written(spark, path, LANDED_SCHEMA)


def new_rows(batch: DataFrame, landed_path: str, batch_id: int, count: int) -> DataFrame:
    """Rows of the batch not landed by another batch, one per ``(installation_id, id)``. ``count``:
    about how many rows the batch has."""
    rows = distinct_by_span(batch, count)
    landed = read_landed(batch.sparkSession, landed_path)
    if landed is None:
        return rows
    spans = rows.where(F.col(K).isNotNull() & F.col("id").isNotNull()).select(K, _span()).distinct().collect()
    if not spans:
        return rows
    # One late row opens the files of its own span, not of all ids in between.
    earlier = landed.where(F.col(K).isin(sorted({s[K] for s in spans})) & F.col("span").isin(sorted({s.span for s in spans}))
                           & (F.col("batch") != batch_id)).select(K, "id")
    return rows.join(earlier, [K, "id"], "left_anti")


def land_batch(rows: DataFrame, landed_path: str, batch_id: int) -> None:
    (rows.withColumns({"batch": F.lit(batch_id).cast("bigint"), "span": _span()})
     .select(*[f.name for f in LANDED_SCHEMA.fields])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(K, "span", "batch").parquet(landed_path))


BatchHook = Callable[[DataFrame, int], None]


def landing_sink(landed_path: str, on_new_rows: BatchHook | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that lands each batch's new rows and then passes them to
    ``on_new_rows`` (for incremental aggregates). ``prepare`` filters the batch first."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        source = prepare(batch) if prepare else batch
        land_batch(new_rows(source, landed_path, batch_id, batch.count()), landed_path, batch_id)
        landed = read_landed(batch.sparkSession, landed_path) if on_new_rows else None
        if landed is not None:
            on_new_rows(landed.where(F.col("batch") == batch_id).select(*ACTIVITY_LOG.names), batch_id)
    return sink


def run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process every available file, then stop (a restart resumes from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
