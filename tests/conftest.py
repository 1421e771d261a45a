"""Shared fixtures: a local Spark session, the sample tables and a DuckDB view of them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tallystream import schemas
from tallystream.session import configure


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", f"{scratch}/shared")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/shared")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result: same columns, same rows (as a multiset unless ordered)."""
    cols, expected = duck_rows(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(rows_of(df), columns=df.columns)
