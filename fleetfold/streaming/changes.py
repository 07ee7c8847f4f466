"""The consolidated log kept true to a stream of changes: new and late rows, corrections, deletions.

A change names an installation and log id, carries the row's values or ``deleted``, and has a ``version``
that is higher the later the change was made. Changes may arrive in any order and more than once.

The newest change of every row is kept, deletions included, in spans of ids. A batch rewrites only the
spans that it touches, into a folder of its own, and then names them in a small table of spans. Readers
take each span from the last batch that names it, so they never see half a batch, and a batch that
was stopped before it was named is written anew. Folders of earlier batches stay until the storage expires them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import copyable_date, is_enabled, outside_vendor
from ..operators.dedupe import gather
from ..schemas import COPIED_COLUMNS
from ..sources.tables import FleetTables, read_written
from .landing import run_to_end

K = "installation_id"
SPAN = [K, "span"]

CHANGE_SCHEMA = (f"{K} int, id bigint, version bigint, deleted boolean, "
                 "user_id bigint, date timestamp_ntz, action_id bigint")
VALUES = ["version", "deleted", "user_id", "date", "action_id"]

# Log ids in one span, the least that a change rewrites: about 100 MB.
SPAN_IDS = 5_000_000


class ChangedActivity:
    """The consolidated log under ``dest``, fed by the change files in ``source``.

    It holds a row while its newest change is no deletion and qualifies for the activity copy: dated 2020
    or later, a displayable action, a user outside the vendor's organization, an enabled installation.
    """

    def __init__(self, t: FleetTables, dest: str, source: str, max_files_per_trigger: int | None = None,
                 span_ids: int = SPAN_IDS):
        self.t, self.spark, self.dest, self.source = t, t.spark, dest.rstrip("/"), source
        self.max_files = max_files_per_trigger
        self.span_ids = span_ids
        self.rows_path = f"{self.dest}/consolidated_log"
        self.spans_path = f"{self.dest}/spans"

    def run(self) -> DataFrame:
        """Take in every change that has arrived since the last run; returns the consolidated log."""
        reader = self.spark.readStream.schema(CHANGE_SCHEMA)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        run_to_end(reader.parquet(self.source), self.merge, f"{self.dest}/checkpoint")
        return self.consolidated()

    def spans(self) -> DataFrame:
        """The batches that wrote each span."""
        known = read_written(self.spark, self.spans_path)
        return self.spark.createDataFrame([], f"{K} int, span bigint, batch bigint") if known is None else known

    def _read(self, spans: DataFrame) -> DataFrame:
        """The rows of ``spans``, each from the last batch that wrote it. Only their folders are opened;
        the driver holds one name for each."""
        last = spans.groupBy(*SPAN).agg(F.max("batch").alias("batch")).collect()
        schema = f"id bigint, {CHANGE_SCHEMA.split(', ', 2)[2]}, listed boolean, batch bigint, {K} int, span bigint"
        if not last:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.rows_path}/batch={s.batch}/{K}={s[K]}/span={s.span}" for s in last]
        return self.spark.read.schema(schema).option("basePath", self.rows_path).parquet(*folders)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of changes into the spans that it touches, unless it is merged already."""
        spans = self.spans()
        if spans.where(F.col("batch") == batch_id).head(1):
            return
        changes = batch.withColumn("span", F.floor(F.col("id") / F.lit(self.span_ids)))
        touched = self.spark.createDataFrame(changes.select(*SPAN).distinct().collect(), f"{K} int, span bigint")
        old = self._read(spans.join(touched, SPAN, "left_semi"))
        columns = [*SPAN, "id", *VALUES]
        # Listed first, so that one shuffle brings a row's changes together and the rows of a span in order.
        both = self._with_listing(old.select(*columns).unionByName(changes.select(*columns)))
        newest = (gather(both, SPAN, batch.count() + old.count()).sortWithinPartitions(*SPAN, "id").groupBy(*SPAN, "id")
                  .agg(F.max(F.struct(*VALUES, "listed")).alias("c")).select(*SPAN, "id", "c.*"))
        (newest.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", *SPAN).parquet(self.rows_path))
        (touched.withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1)
         .write.mode("append").parquet(self.spans_path))

    def _with_listing(self, rows: DataFrame) -> DataFrame:
        """Add ``listed``: whether a row belongs in the consolidated log."""
        t = self.t
        enabled = t.installations.where(is_enabled("connect")).select(F.col("id").alias(K))
        actions = t.actions.where(F.col("to_display") == 1).select(K, F.col("id").alias("action_id"))
        users = t.users.where(outside_vendor()).select(K, F.col("id").alias("user_id"))
        for keys, name in ((enabled, "_enabled"), (actions, "_action"), (users, "_user")):
            rows = rows.join(keys.distinct().withColumn(name, F.lit(True)), keys.columns, "left")
        fits = ~F.col("deleted") & copyable_date("date") & F.col("_enabled") & F.col("_action") & F.col("_user")
        return rows.select(*SPAN, "id", *VALUES, F.coalesce(fits, F.lit(False)).alias("listed"))

    def consolidated(self) -> DataFrame:
        return self._read(self.spans()).where("listed").select(*COPIED_COLUMNS)
