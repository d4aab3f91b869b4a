"""Every job with an independent DuckDB statement returns exactly its rows."""

import math
import os

import duckdb
import pandas as pd
import pytest

from sourcegauge.oracle import ORACLE_SQL
from sourcegauge.plans import jobs, streams

TABLES = ["url_messages", "url_list", "repo_files", "result_log"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle(spark, tables, name):
    folder, con = tables
    job = getattr(jobs, name, None) or getattr(streams, name)
    df = job(spark, folder)
    result = con.execute(ORACLE_SQL[name])
    assert df.columns == [d[0] for d in result.description]
    assert _rows(tuple(r) for r in df.collect()) == _rows(result.fetchall())
