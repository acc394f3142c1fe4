"""Named queries against their SQL statements, evaluated by DuckDB."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from logmeter.plans import oracles, queries

TABLES = ("log_lines", "services", "users", "endpoints", "tokens", "pricing", "user_logs", "import_manifest",
          "service_config")


def norm(v):
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(r):
    return tuple((v is not None, v) for v in r)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracles.names())
def test_query_equals_sql(spark, data_dir, name, where):
    folder = os.path.join(data_dir, where)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(oracles.sql(name)).fetchall()), key=key)
    df = getattr(queries, name)(spark, folder)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)
    assert got == want
