"""Landing installation tables from their databases over JDBC.

Every installation is one database with the same schema. A table is read with Spark's
JDBC source, tagged with its installation id, and written to the landing folder
partitioned by ``installation_id``; the reports and jobs then read Parquet, where filters
and column selections reach the scan. Large tables are read in parallel id ranges.
Credentials are never stored: the registry names an environment variable holding the
password, and the value is read when the connection options are built.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import strip_space

K = "installation_id"


@dataclass
class Endpoint:
    """One installation's database, as the registry describes it."""
    installation_id: int
    url: str
    user: str
    password_env: str | None = None
    driver: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "user": self.user}
        if self.password_env:
            opts["password"] = os.environ.get(self.password_env, "")
        if self.driver:
            opts["driver"] = self.driver
        return opts


def read_query(spark: SparkSession, ep: Endpoint, query: str, fetch_size: int = 10_000) -> DataFrame:
    """Rows of a SQL query run inside one installation's database, tagged with its id."""
    df = (spark.read.format("jdbc").options(**ep.options())
          .option("query", query).option("fetchsize", fetch_size)
          .option("preferTimestampNTZ", True).load())
    return df.drop(K).withColumn(K, F.lit(ep.installation_id).cast("int"))


def read_table_in_ranges(spark: SparkSession, ep: Endpoint, table: str, lower: int, upper: int,
                         partitions: int, id_col: str = "id", fetch_size: int = 10_000,
                         predicate: str | None = None) -> DataFrame:
    """A large table read as ``partitions`` parallel id ranges between ``lower`` and
    ``upper`` (the bounds only split the range; rows outside them are read by the end
    partitions, so add ``predicate`` to restrict)."""
    source = table if predicate is None else f"(SELECT * FROM {table} WHERE {predicate}) t"
    df = (spark.read.format("jdbc").options(**ep.options())
          .option("dbtable", source).option("partitionColumn", id_col)
          .option("lowerBound", lower).option("upperBound", upper)
          .option("numPartitions", partitions).option("fetchsize", fetch_size)
          .option("preferTimestampNTZ", True).load())
    return df.drop(K).withColumn(K, F.lit(ep.installation_id).cast("int"))


def registry_endpoints(registry: DataFrame) -> dict[int, Endpoint]:
    """The MySQL database that each entry of the registry names, by installation."""
    rows = registry.select(F.col("id").cast("int").alias("id"), *(strip_space(c).alias(c) for c in (
        "host", "port", "database", "user", "password"))).collect()
    return {r.id: Endpoint(r.id, f"jdbc:mysql://{r.host}:{r.port}/{r.database or ''}", r.user, r.password) for r in rows}


# Ids that one task reads of a table.
IDS_PER_READ = 5_000_000


def database_source(spark: SparkSession, endpoints: dict[int, Endpoint],
                    ids_per_read: int = IDS_PER_READ) -> Callable[[str, list[int]], DataFrame]:
    """Read a table of several installations from their databases, in parallel id ranges."""
    def read(table: str, ids: list[int]) -> DataFrame:
        frames = []
        for k in ids:
            low, high = read_query(spark, endpoints[k], f"SELECT min(id) AS low, max(id) AS high FROM {table}").first()[:2]
            parts = 1 + (0 if low is None else int(high - low) // ids_per_read)
            frames.append(read_table_in_ranges(spark, endpoints[k], table, int(low or 0), int(high or 0) + 1, parts))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return read


def land(df: DataFrame, landing: str, table: str) -> None:
    """Append rows of installation tables to ``<landing>/<table>``, partitioned by
    installation. Replaying a landing for the same installation should use
    ``replace_installation`` instead, so rows are not landed twice."""
    df.write.mode("append").partitionBy(K).parquet(f"{landing}/{table}")


def replace_installation(df: DataFrame, landing: str, table: str) -> None:
    """Replace the partitions of the installations present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(K).parquet(f"{landing}/{table}"))


def write_table(df: DataFrame, url: str, table: str, user: str, password_env: str | None,
                mode: str = "append", batch_size: int = 10_000,
                column_types: str | None = None) -> None:
    """Write a consolidated table to a destination database; ``column_types`` sets the
    created column types on overwrite (for example ``"id INT, name VARCHAR(255)"``)."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("user", user).option("batchsize", batch_size).mode(mode))
    if password_env:
        writer = writer.option("password", os.environ.get(password_env, ""))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
