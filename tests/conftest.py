"""Shared fixtures: a local Spark session, the data folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerlight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL over the parquet tables of ``data_dir``, each registered as a view by name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, tol):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v / tol) * tol if tol else v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def assert_same_rows(spark_rows, duck, key_len: int | None = None, tol: float = 0.0, rel: float = 1e-9):
    """Compare two row sets regardless of order; floats compare with a relative tolerance."""
    a = sorted([tuple(r) for r in spark_rows], key=lambda r: tuple(str(x) for x in r))
    b = sorted([tuple(r) for r in duck], key=lambda r: tuple(str(x) for x in r))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) and math.isnan(y):
                    continue
                assert math.isclose(x, y, rel_tol=rel, abs_tol=tol), f"{ra} != {rb}"
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                assert x.isoformat() == y.isoformat(), f"{ra} != {rb}"
            else:
                assert x == y, f"{ra} != {rb}"
