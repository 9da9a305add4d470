"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from kestrel.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(checkpoints),
                                   "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame holds exactly the rows of the SQL result (as a multiset)."""
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
