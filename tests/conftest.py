"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "roll_snapshots",
    "history_snapshots",
    "delivery_lines",
    "delivery_files",
    "code_lookups",
    "merge_log",
    "merge_runs",
    "action_log",
    "listing_pages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from rollbook.session import builder

    scratch = tempfile.mkdtemp(prefix="rollbook-tests-")
    b = builder(
        "local[4]",
        "rollbook-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session = b.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal", "int128"):
        return int(v)
    return v


def _key(row):
    return tuple((x is not None, x if x is not None else 0) if not isinstance(x, str) else (True, x) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def sort_rows(rows):
    def k(row):
        return tuple((0, "") if x is None else (1, str(type(x)), x) for x in row)

    return sorted(rows, key=k)


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    got = rows_of(df)
    want = sql_rows(tables_dir, sql)
    if not ordered:
        got, want = sort_rows(got), sort_rows(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
