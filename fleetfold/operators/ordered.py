"""Order-dependent operators that stay distributed when one group is huge.

A window partitioned by installation (or by one busy account) sends the whole group to one
task, and one installation or one automation account may hold a third of the log. The
operators here split each group into buckets of a monotone key (id ranges or time ranges):

1. summarize each non-empty bucket (count, last value, maximum),
2. scan those few summaries per group (a window over buckets, not over rows),
3. join the bucket's carry-in back and finish the scan inside the bucket.

The bucket column must be non-decreasing along the order inside each group, so that every
row of bucket ``b`` sorts before every row of a later bucket. Group and bucket columns
must be non-null; rows with a null group or bucket are dropped. The summaries are joined
back with inner joins on the same keys, so the row side and the summary side read the
same (already shuffled) input and Spark reuses that exchange instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F



def id_bucket(id_col: str, width: int) -> Column:
    """Bucket of an integer key: ``floor(id / width)``."""
    return F.floor(F.col(id_col) / F.lit(width)).cast("bigint")


def _order(order_cols: list[str]) -> list[Column]:
    return [F.col(c) for c in order_cols]


def _non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _last_value(value_col: str, order_cols: list[str]) -> Column:
    """The value at the greatest order within a group, as a hash-aggregatable expression
    when possible (a struct ordering would force a sort-based aggregate)."""
    if value_col == order_cols[0]:
        return F.max(value_col)
    if len(order_cols) == 1:
        return F.max_by(F.col(value_col), F.col(order_cols[0]))
    return F.max_by(F.col(value_col), F.struct(*_order(order_cols)))


def previous_value(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   value_col: str, bucket_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the group in ``order_cols``
    order (null for the group's first row)."""
    df = _non_null(df, [*group_cols, bucket_col])
    summary = (df.groupBy(*group_cols, bucket_col)
               .agg(_last_value(value_col, order_cols).alias("_last")))
    over_buckets = Window.partitionBy(*group_cols).orderBy(bucket_col)
    carry = summary.select(*group_cols, bucket_col,
                           F.lag("_last").over(over_buckets).alias("_carry"))
    in_bucket = Window.partitionBy(*group_cols, bucket_col).orderBy(*_order(order_cols))
    joined = df.join(carry, [*group_cols, bucket_col], "inner")
    first_in_bucket = F.row_number().over(in_bucket) == 1
    prev = F.when(first_in_bucket, F.col("_carry")).otherwise(F.lag(value_col).over(in_bucket))
    return joined.withColumn(out_col, prev).drop("_carry")


def running_max(df: DataFrame, group_cols: list[str], order_cols: list[str],
                value_col: str, bucket_col: str, out_col: str,
                inclusive: bool = True) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over the group's rows up to this one
    (``inclusive``) or strictly before it, in ``order_cols`` order. Nulls are skipped."""
    df = _non_null(df, [*group_cols, bucket_col])
    summary = df.groupBy(*group_cols, bucket_col).agg(F.max(value_col).alias("_bmax"))
    over_buckets = (Window.partitionBy(*group_cols).orderBy(bucket_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*group_cols, bucket_col,
                           F.max("_bmax").over(over_buckets).alias("_carry"))
    end = Window.currentRow if inclusive else -1
    in_bucket = (Window.partitionBy(*group_cols, bucket_col).orderBy(*_order(order_cols))
                 .rowsBetween(Window.unboundedPreceding, end))
    joined = df.join(carry, [*group_cols, bucket_col], "inner")
    local = F.max(value_col).over(in_bucket)
    combined = F.greatest(F.col("_carry"), local)
    return joined.withColumn(out_col, combined).drop("_carry")


def running_total(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                  bucket_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the group's rows up to this one, in
    ``order_col`` order. Rows of a group that are equal in ``order_col`` count together."""
    df = _non_null(df, [*group_cols, bucket_col])
    over_buckets = (Window.partitionBy(*group_cols).orderBy(bucket_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    carry = (df.groupBy(*group_cols, bucket_col).agg(F.sum(value_col).alias("_bsum"))
             .select(*group_cols, bucket_col, F.coalesce(F.sum("_bsum").over(over_buckets), F.lit(0)).alias("_carry")))
    in_bucket = (Window.partitionBy(*group_cols, bucket_col).orderBy(order_col)
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    joined = df.join(carry, [*group_cols, bucket_col], "inner")
    return joined.withColumn(out_col, F.col("_carry") + F.sum(value_col).over(in_bucket)).drop("_carry")


def dense_index(df: DataFrame, order_cols: list[str], bucket: Column,
                out_col: str = "index") -> DataFrame:
    """Add a gap-free ``0 .. n-1`` integer in ``order_cols`` order over the whole frame.

    ``bucket`` must be monotone in that order. Rows are counted per bucket, the few bucket
    counts get a running sum, and each row adds its number inside its bucket. No step puts
    all rows in one task (a window without a partition would).
    """
    tagged = df.withColumn("_b", bucket)
    counts = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.withColumnRenamed("_b", "_ob")
    # Null-safe: rows whose bucket is null (a null key) are numbered too, never dropped.
    joined = tagged.join(offsets, tagged["_b"].eqNullSafe(offsets["_ob"])).drop("_ob")
    in_bucket = Window.partitionBy("_b").orderBy(*_order(order_cols))
    index = (F.col("_off") + F.row_number().over(in_bucket) - 1).cast("bigint")
    return joined.withColumn(out_col, index).drop("_b", "_off")


def kth_smallest_bound(df: DataFrame, group_cols: list[str], id_col: str, k: int,
                       width: int) -> DataFrame:
    """Per group, the ``k``-th smallest distinct ``id_col`` (or the largest when there are
    fewer): ``group_cols..., bound``. Exact, using bucket counts and one bounded bucket."""
    ids = df.select(*group_cols, id_col).distinct().withColumn("_b", id_bucket(id_col, width))
    counts = ids.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"),
                                                F.max(id_col).alias("_bmax"))
    upto = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_n").over(upto))
    totals = counts.groupBy(*group_cols).agg(F.max("_cum").alias("_total"),
                                            F.max("_bmax").alias("_max"))
    # The bucket where the running count first reaches k holds the answer.
    crossing = (counts.where(F.col("_cum") >= k)
                .groupBy(*group_cols).agg(F.min(F.struct("_b", "_cum", "_n")).alias("_x"))
                .select(*group_cols, F.col("_x._b").alias("_b"),
                        (F.lit(k) - (F.col("_x._cum") - F.col("_x._n"))).alias("_rank")))
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy(id_col)
    picked = (ids.join(crossing, [*group_cols, "_b"])
              .withColumn("_rn", F.row_number().over(in_bucket))
              .where(F.col("_rn") == F.col("_rank"))
              .select(*group_cols, F.col(id_col).alias("_kth")))
    return (totals.join(picked, group_cols, "left")
            .select(*group_cols, F.when(F.col("_total") >= k, F.col("_kth"))
                    .otherwise(F.col("_max")).alias("bound")))


def group_index(df: DataFrame, group_cols: list[str], order_col: str, width: int,
                out_col: str = "index", first: Column | None = None) -> DataFrame:
    """Add a ``0 .. n-1`` index that restarts for each group, in ``order_col`` order, or by
    ``first`` (never null) and then ``order_col``.

    Like ``dense_index``, but the running sum of bucket counts is taken per group, so a
    large group is numbered by many tasks (one per range of ``order_col`` values).
    """
    bucket = id_bucket(order_col, width)
    tagged = _non_null(df, group_cols).withColumn("_b", bucket if first is None else F.struct(first, bucket))
    counts = tagged.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_b",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = tagged.join(offsets, [*group_cols, "_b"])
    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy(order_col)
    index = (F.col("_off") + F.row_number().over(in_bucket) - 1).cast("bigint")
    return joined.withColumn(out_col, index).drop("_b", "_off")
