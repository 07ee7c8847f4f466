"""The installation registry kept as a CSV file.

The file has a header row, may start with a byte-order mark, may put spaces after the
commas, and holds every value as text. Spark's CSV reader handles all of that: with
``ignoreLeadingWhiteSpace`` the spaces after commas go, the mark is stripped, and empty
fields read as null. The result has the same shape as the fleet table, so the same
validation (``plans.fleet.validate_registry``) applies to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Columns of a registry file, all text.
REGISTRY_COLUMNS = ("connect", "installation_id", "name", "host", "port", "database", "user",
                    "password", "ssh_host", "ssh_port", "ssh_user", "ssh_password")


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV file with a header row, every value read as text (empty fields as null)."""
    return (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True).option("multiLine", True)
            .option("escape", '"').option("encoding", "UTF-8").csv(path))


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry file; columns it lacks are added as null text, so a file without
    (say) a password column yields entries that all fail validation."""
    raw = read_csv_table(spark, path)
    present = {c.lstrip("﻿").strip(): c for c in raw.columns}
    cols = [F.col(f"`{present[c]}`").cast("string").alias(c) if c in present
            else F.lit(None).cast(T.StringType()).alias(c) for c in REGISTRY_COLUMNS]
    return raw.select(*cols)


def registry_ids(registry: DataFrame) -> DataFrame:
    """Registry entries with their id as an integer (entries without a numeric id get
    null and fail the key check of any keyed write)."""
    return registry.withColumn("id", F.col("installation_id").try_cast("int"))


# One field, quoted or plain. In quotes, "" is a quote; what follows the closing quote is taken as it
# is, and a quote that is never closed holds the rest of the file.
_FIELD = r"""\x20*+(?:"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)|[^,\r\n]*+)"""
_QUOTED = r"""^,\x20*+"((?:[^"]++|"")*+)(?:"([^,\r\n]*+))?\z"""


def _fields(record: F.Column) -> F.Column:
    """The fields of one record as text."""
    def value(field: F.Column) -> F.Column:
        quoted = F.concat(F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')),
                          F.regexp_extract(field, _QUOTED, 2))
        return F.when(field.rlike(_QUOTED), quoted).otherwise(F.regexp_replace(field, r"^,\x20*+", ""))
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("," + _FIELD), 0), value)


def parse_registry_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Registry entries of whole CSV files, one file's text per row in ``content``.

    Returns the other columns of ``files`` and ``REGISTRY_COLUMNS`` as text. Quoted fields may hold
    commas, quotes and line breaks. A byte-order mark, spaces before a field, blank lines, unknown
    columns and surplus fields are ignored. Missing columns and fields are null, empty fields are empty.
    A file without entries, or without text, gives no row.
    """
    text = F.concat(F.lit("\n"), F.regexp_replace(content, "^\ufeff", ""))
    lines = F.transform(F.regexp_extract_all(text, F.lit(rf"[\r\n]{_FIELD}(?:,{_FIELD})*+"), 0),
                        lambda line: F.substring(line, F.lit(2), F.length(line)))
    records = (files.withColumn("_records", F.filter(lines, lambda line: line.rlike(r"[^\x20]")))
               .withColumn("_header", _fields(F.get("_records", F.lit(0))))
               .withColumn("_record", F.explode(F.expr("slice(_records, 2, greatest(size(_records) - 1, 0))")))
               .withColumn("_fields", _fields(F.col("_record"))))
    field = lambda name: F.get("_fields", (F.array_position("_header", name) - 1).cast("int")).alias(name)
    return records.select(*(c for c in files.columns if c != content), *map(field, REGISTRY_COLUMNS))
