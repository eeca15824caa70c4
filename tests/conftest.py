"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from valuelake.session import local_session

TABLES = ["companies", "filings", "statement_lines", "news_items", "headlines",
          "forum_posts", "article_pages", "scenario_grid"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=f"{work}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normed(rows) -> list[tuple]:
    """Rows with floats rounded for comparison, sorted."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def rows_of(df) -> list[tuple]:
    return normed(df.collect())


def sql_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(folder)
    rel = con.sql(sql)
    out = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    del rel
    return sorted((tuple(_norm(v) for v in r) for r in out), key=repr)


def assert_same(df, folder: str, sql: str):
    """The Spark result equals the SQL result as a multiset of rows."""
    cols = df.columns
    got = rows_of(df)
    want = sql_rows(folder, sql, [f'"{c}"' for c in cols])
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
