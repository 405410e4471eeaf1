"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("viewpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


TABLES = ("view_events", "archive_lines", "ingest_batches", "count_envelopes", "blocklist_puts", "address_reviews",
          "item_catalog", "crash_csv", "run_log_inserts")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) is None \
            else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).isoformat()
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm_value(v.item())
    except ImportError:
        pass
    if isinstance(v, int):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                         for x in r))


def spark_rows(df, cols=None) -> list:
    cols = cols or df.columns
    data = [tuple(r[c] for c in cols) for r in df.collect()]
    pdf = pd.DataFrame(data, columns=cols)
    return rows_of(pdf, cols)


def assert_same_rows(df, data_dir: str, sql: str):
    cols = df.columns
    got = spark_rows(df, cols)
    want = rows_of(duckdb_frame(data_dir, sql), cols)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, diffs[:5]
