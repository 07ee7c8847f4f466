"""Connected components of a link table that stays distributed.

Links are folded into stars by alternating two steps: each id's larger neighbours are linked to
its smallest neighbour, then its smaller ones. The number of steps grows with the logarithm of a
component's size, and only ids travel. Ids are numbers or text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import shared_dir


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                    F.sum(F.pmod(F.xxhash64("v", "u"), F.lit(1 << 31)))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every id linked to a smaller one; ``component`` is the smallest id
    it can reach. Ids that are the smallest of their component, or have no link, are left out.
    Links with a null end, or from an id to itself, are ignored."""
    spark = links.sparkSession
    shared_dir(spark)  # names a checkpoint folder where a local session has none
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    before = None
    while (now := _mark(stars)) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        lowest = _lowest(both).select("u", F.least("u", "low").alias("low"))
        large = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = _lowest(large)
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = (small.where("u != v").union(lowest.select("u", F.col("low").alias("v")))
                 .distinct().checkpoint())
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
