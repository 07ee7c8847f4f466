"""Column expressions shared by the queries and jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Activity before this instant is never copied to the consolidated log. Written as a range
# on the raw column rather than ``year(date) > 2019`` so that Parquet can skip row groups.
COPY_FROM = dt.datetime(2020, 1, 1)

# Organization of the vendor's own staff; their activity is not copied.
VENDOR_ORGANIZATION = 15

# Registry value that enables an installation: exactly the string '1', no trimming.
ENABLED_FLAG = "1"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_enabled(connect: str | Column = "connect") -> Column:
    """True only when the registry's connect field is exactly '1' (null gives false)."""
    return F.coalesce(col(connect) == F.lit(ENABLED_FLAG), F.lit(False))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def copyable_date(date: str | Column = "date") -> Column:
    """Non-null dates on or after the copy start."""
    return col(date) >= ntz_literal(COPY_FROM)


def outside_vendor(organization_id: str | Column = "organization_id") -> Column:
    """Non-null organizations other than the vendor's (null compares as unknown, so drops)."""
    return col(organization_id).isNotNull() & (col(organization_id) != VENDOR_ORGANIZATION)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def hour_start(ts: str | Column) -> Column:
    """Start of the hour of a zone-less timestamp, built from its own fields (no zone)."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def name_key(name: str | Column) -> Column:
    """Matching key for a person or organization name.

    Trims white space at both ends, collapses inner runs of white space to one space and
    lower-cases character by character (so accents stay and 'ß' does not become 'ss').
    Empty results become null so that callers can drop them with one null test.
    """
    collapsed = F.regexp_replace(col(name), WHITE_SPACE_RUN, " ")
    # Lower-casing a whole name would give a last sigma its word-end form.
    key = F.lower(F.translate(strip_space(collapsed), "Σ", "σ"))
    return F.when(key != "", key)


# A run of white space, Unicode spaces and tabs included.
WHITE_SPACE_RUN = r"(?U)\s+"


def strip_space(c: str | Column) -> Column:
    """Remove white space (tabs and Unicode spaces too) at both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normalized_label(c: str | Column) -> Column:
    """Trim white space at both ends and lower-case (inner spacing is kept)."""
    return F.lower(strip_space(c))


def is_non_empty(c: str | Column) -> Column:
    """Neither null nor the empty string."""
    return F.coalesce(col(c) != F.lit(""), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """Null, or empty once white space is trimmed."""
    return F.coalesce(strip_space(c) == F.lit(""), F.lit(True))


def formula_safe(c: str | Column) -> Column:
    """Prefix text starting with '=' by a quote, so a spreadsheet shows it as text."""
    return F.when(col(c).startswith("="), F.concat(F.lit("'"), col(c))).otherwise(col(c))


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fractions included.

    Zone-less timestamps subtract to a day-time interval without any zone conversion,
    so the result does not depend on the session time zone.
    """
    interval = (col(later) - col(earlier)).cast("interval second")
    return interval.cast("decimal(20,6)").cast("double")


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later``."""
    interval = (col(later) - col(earlier)).cast("interval second")
    return (interval.cast("decimal(20,6)") * 1000000).cast("bigint")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp (no zone applied)."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(ts))


def ordinal_label(prefix: str, index: str | Column) -> Column:
    """``<prefix>_<n>`` with ``n`` counted from 1 for a 0-based ``index``."""
    return F.format_string("%s_%d", F.lit(prefix), col(index) + 1)


def source_label(name: str | Column, installation_id: str | Column,
                 default: str = "Default") -> Column:
    """``<name>_<installation_id>``, with ``default`` for a missing name."""
    return F.concat_ws("_", F.coalesce(col(name), F.lit(default)),
                       col(installation_id).cast("string"))
