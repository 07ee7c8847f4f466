"""Key checks that run before a keyed table is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


class KeyViolation(ValueError):
    """A key that must be unique and non-null is not; nothing was written."""


def key_problems(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are repeated or have a null part, with their number of rows."""
    null_part = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where((F.col("copies") > 1) | null_part)


def check_key(df: DataFrame, key: list[str], what: str = "table") -> None:
    """Raise ``KeyViolation`` when ``key`` is repeated or partly null in ``df``."""
    bad = key_problems(df, key).limit(5).collect()
    if bad:
        sample = ", ".join(str(tuple(r)) for r in bad)
        raise KeyViolation(f"{what}: key {key} is repeated or null, e.g. {sample}")
