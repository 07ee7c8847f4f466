"""Readers for the landed installation tables.

A landed table is Parquet with an ``installation_id`` column (or ``installation_id=``
folders). Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so a
query that needs two columns of the log reads two columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.dedupe import distinct_log

# The tables of one installation, as landed.
TABLE_NAMES = (
    "users_actions_log", "users", "organizations", "lookups", "users_actions",
    "research_groups", "base_objects", "germplasms", "variables", "system_configuration",
    "field_entities", "installations",
)

# Kinds of rows in the combined lookups table, one per small id-to-name table.
LOOKUP_KINDS = ("users_actions_types", "users_actions_categories", "application_modules",
                "countries")


def read_table(spark: SparkSession, root: str, name: str, only: list[int] | None = None) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet``. ``only``: leave out the folders of other
    installations, where there are any, so that a broken one is never opened."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if only:
        try:
            return (spark.read.option("basePath", path)
                    .parquet(f"{path}/installation_id={{{','.join(map(str, only))}}}"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return spark.read.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """What a job wrote to ``path``, or None where nothing was ever written. A folder that is there
    but can't be read raises an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class FleetTables:
    """Lazy access to the landed tables under one folder.

    ``log_path`` points the activity log elsewhere, typically at the clean log the
    deduplication job writes; with ``log_is_distinct`` the queries then skip removing
    landing repeats, which saves one full shuffle of the log per query.
    """

    def __init__(self, spark: SparkSession, root: str, log_path: str | None = None,
                 log_is_distinct: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = log_path
        self.log_is_distinct = log_is_distinct
        self._read: dict[str, DataFrame] = {}
        self._only: list[int] | None = None

    def only(self, installation_ids: list[int]) -> FleetTables:
        """The same tables with the rows of these installations alone. Where tables are partitioned by
        installation, the files of others are not touched."""
        some = FleetTables(self.spark, self.root, self.log_path, self.log_is_distinct)
        some._only = list(installation_ids)
        return some

    def _chosen(self, rows: DataFrame) -> DataFrame:
        if self._only is None:
            return rows
        return rows.where(F.col("installation_id" if "installation_id" in rows.columns else "id").isin(self._only))

    def table(self, name: str) -> DataFrame:
        """The landed table ``name``; its files are listed once per ``FleetTables``."""
        if name not in self._read:
            self._read[name] = self._chosen(read_table(self.spark, self.root, name, self._only))
        return self._read[name]

    @cached_property
    def log(self) -> DataFrame:
        if self.log_path:
            return self._chosen(self.spark.read.parquet(self.log_path).select(
                "installation_id", "id", "user_id", "date", "action_id"))
        return self.table("users_actions_log")

    @cached_property
    def log_rows(self) -> int:
        """Rows of the log, repeats included, as its files state it."""
        return self.log.count()

    def distinct(self, rows: DataFrame) -> DataFrame:
        """``rows`` of the log (or derived from it row by row) with landing repeats
        removed, one per ``(installation_id, id)``; unchanged when the log is distinct."""
        return rows if self.log_is_distinct else distinct_log(rows, self.log_rows)

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def organizations(self) -> DataFrame:
        return self.table("organizations")

    @cached_property
    def lookups(self) -> DataFrame:
        return self.table("lookups")

    @cached_property
    def actions(self) -> DataFrame:
        return self.table("users_actions")

    @cached_property
    def research_groups(self) -> DataFrame:
        return self.table("research_groups")

    @cached_property
    def base_objects(self) -> DataFrame:
        return self.table("base_objects")

    @cached_property
    def germplasms(self) -> DataFrame:
        return self.table("germplasms")

    @cached_property
    def variables(self) -> DataFrame:
        return self.table("variables")

    @cached_property
    def system_configuration(self) -> DataFrame:
        return self.table("system_configuration")

    @cached_property
    def field_entities(self) -> DataFrame:
        return self.table("field_entities")

    @cached_property
    def installations(self) -> DataFrame:
        return self.table("installations")

    def lookup(self, kind: str) -> DataFrame:
        """One small id-to-name table of every installation: ``installation_id, id, name``."""
        if kind not in LOOKUP_KINDS:
            raise ValueError(f"unknown lookup kind {kind!r}")
        return (self.lookups.where(F.col("lookup") == kind)
                .select("installation_id", "id", "name"))
