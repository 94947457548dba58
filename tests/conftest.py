"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB
connection with the tables registered as views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from affectflow.session import local_session

TABLES = ["posts", "rated_comments", "coded_texts", "predictions", "emotion_lexicon",
          "stop_words", "lemma_forms", "word_vectors", "label_maps"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, app="affectflow-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="affectflow-tests-")
        s.conf.set("spark.checkpoint.dir", path)
        s.sparkContext.setCheckpointDir(path)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables as views.  The label maps are promised to hold no row
    twice; the odd tables break that promise, so the view removes copies."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        body = f"read_parquet('{folder}/{t}.parquet')"
        select = "SELECT DISTINCT *" if t == "label_maps" else "SELECT *"
        con.execute(f"CREATE VIEW {t} AS {select} FROM {body}")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized_rows(rows, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return normalized_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def duck_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return normalized_rows(recs, columns)
