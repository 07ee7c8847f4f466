"""Shared fixtures: one local Spark session, the landed test tables, and a SQL engine
(DuckDB) over the same tables for comparing query results."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from fleetfold.session import DEFAULT_CONF

DATA_DIR = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[*]").appName("fleetfold-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetfold-test-"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return scale_dir("odd")


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``root`` as a view of its name."""
    if root not in _DUCK:
        con = duckdb.connect()
        for file in Path(root).glob("*.parquet"):
            con.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        _DUCK[root] = con
    return _DUCK[root]


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds exactly the rows (and column names) the SQL returns."""
    cur = duck(root).execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = [tuple(normalize(v) for v in r) for r in cur.fetchall()]
    assert df.columns == expected_cols
    if ordered:
        got = [tuple(normalize(v) for v in r) for r in df.collect()]
        assert got == expected
    else:
        got = rows_of(df)
        assert got == sorted(expected, key=repr)


@pytest.fixture
def tiny(spark, tmp_path):
    """Write small tables built by a test: ``tiny(name=(rows, ddl_schema), ...)`` returns
    the folder holding them."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write
