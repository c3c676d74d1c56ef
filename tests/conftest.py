"""Shared fixtures: one Spark session, the data folders and a DuckDB comparison helper.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def odd_dir() -> str | None:
    """The small folder with NULLs, repeated rows and repeated keys, when present."""
    for candidate in (os.path.join(DATA_ROOT, "odd"), os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None


@pytest.fixture(scope="session")
def spark():
    from tripstar.session import build_session

    ckpt = tempfile.mkdtemp(prefix="tripstar-test-ckpt-")
    session = build_session("local[4]", 4, **{"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _canon(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("time", v.isoformat())
    if v is None:
        return ("null",)
    return ("str", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Equal as multisets of rows; floats compared with a small tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: tuple(_canon(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_canon(v) for v in r))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
