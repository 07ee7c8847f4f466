"""Removal of landing repeats from the activity log.

The log may hold a row two or three times (exact copies); ``(installation_id, id)`` names
one action. Dropping repeats is one hash shuffle on that key. The key has as many values as
rows, so no task receives a hot group, and a larger log is dealt to more tasks, so none has to
hold more rows than in a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from .ordered import id_bucket

LOG_KEY = ["installation_id", "id"]

# Rows that one task holds at a time, some 100 MB in a hash table.
ROWS_PER_TASK = 500_000

# Log ids per write span: rows of one installation are grouped by ``id // WRITE_SPAN_IDS``
# before a partitioned write, so a write task fills few installations' folders while a large installation still spreads over many spans (and tasks).
WRITE_SPAN_IDS = 1_000_000


def gather(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Bring rows with equal ``keys`` together. ``count`` is about the number of rows: where the
    session's number of shuffle partitions would give a task too many of them, there are more. Adaptive
    execution may merge partitions down to one per core, so where that would be too many rows, the
    number is fixed."""
    spark = rows.sparkSession
    tasks, usual = math.ceil(count / ROWS_PER_TASK), int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks > min(usual, spark.sparkContext.defaultParallelism):
        return rows.repartition(max(tasks, usual), *keys)
    return rows.repartition(*keys)


def distinct_log(log: DataFrame, count: int) -> DataFrame:
    """One row per ``(installation_id, id)``; which copy survives does not matter."""
    return gather(log, LOG_KEY, count).dropDuplicates(LOG_KEY)


def distinct_by_span(log: DataFrame, count: int) -> DataFrame:
    """The same for rows that are then written by installation. Repeats share a span of ids, so one
    shuffle serves both to find them and to write few files."""
    spans = log.withColumn("_span", id_bucket("id", WRITE_SPAN_IDS))
    return gather(spans, ["installation_id", "_span"], count).dropDuplicates(["installation_id", "_span", "id"]).drop("_span")
