"""Each query with expected-rows SQL returns the same rows as DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from clusterwatch import jobs
from clusterwatch.sql import oracle_queries

ORDERED = {"labels_by_cluster", "distances_by_cluster"}
SQL = oracle_queries()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


# sf0.01, and a small copy of the tables with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]
_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _connections:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _connections[folder] = con
    return _connections[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    duck = _duck(path)
    df = getattr(jobs, name)(spark, path)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = duck.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert cols == df.columns
    if name not in ORDERED:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]
