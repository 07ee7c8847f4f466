"""Join helpers that keep ids within their installation.

Except for lists that are short by their making, they give no hints: Spark broadcasts a side that its file statistics or a finished stage show to
be small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .dedupe import ROWS_PER_TASK, gather

K = "installation_id"


def attach_name(df: DataFrame, dim: DataFrame, ref: str, out: str,
                dim_key: str = "id", dim_name: str = "name") -> DataFrame:
    """Left-join ``dim.name`` as ``out`` where ``dim.id = df.ref`` in the same installation.

    The reference column keeps every row: a null or dangling reference gives a null name.
    ``dim`` must be unique on ``(installation_id, id)``.
    """
    side = dim.select(F.col(K).alias("_k"), F.col(dim_key).alias("_ref"),
                      F.col(dim_name).alias(out))
    joined = df.join(side, (F.col(K) == F.col("_k")) & (F.col(ref) == F.col("_ref")), "left")
    return joined.drop("_k", "_ref")


def attach_spread(rows: DataFrame, users: DataFrame, log: DataFrame, count: int,
                  most: int = ROWS_PER_TASK) -> DataFrame:
    """Left-join ``users`` (``installation_id, user_id, ...``, no user twice) to ``rows`` of ``log``, which
    has ``count`` rows, in tasks that don't grow with the log.

    A user with more than ``most`` rows in ``log`` is dealt to several tasks by log id; there are few of
    them. Rows without a user are dealt out as well.
    """
    keys = [K, "user_id"]
    if count <= most:  # nobody can have so many
        return rows.join(users, keys, "left")
    per_user = log.where(F.col("user_id").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    busy = F.broadcast(per_user.where(F.col("_n") > most)
                       .select(*keys, F.ceil(F.col("_n") / most).cast("int").alias("_parts")))
    spread = F.when(F.col("user_id").isNull(), 1 << 10).otherwise(F.coalesce("_parts", F.lit(1)))
    share = F.pmod(F.xxhash64("id"), spread).cast("int")
    dealt = gather(rows.join(busy, keys, "left").withColumn("_share", share).drop("_parts"), [*keys, "_share"], count)
    shares = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    copies = users.join(busy, keys, "left").withColumn("_share", shares).drop("_parts")
    return dealt.join(copies, [*keys, "_share"], "left").drop("_share")


def semi_join(df: DataFrame, keys: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Keep rows of ``df`` with a match in ``keys`` on ``installation_id`` and the pairs in
    ``on`` (``(df column, keys column)``). Null references never match."""
    renamed = keys.select(F.col(K).alias("_k"), *[F.col(r).alias(f"_r{i}") for i, (_, r) in enumerate(on)])
    cond = F.col(K) == F.col("_k")
    for i, (left, _) in enumerate(on):
        cond = cond & (F.col(left) == F.col(f"_r{i}"))
    return df.join(renamed, cond, "left_semi")
