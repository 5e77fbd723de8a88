"""Each query with reference SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from kinship.plans import catalog
from kinship.plans.reference_sql import REFERENCE_SQL

TABLES = ["adjacency_lines", "prior_adjacency_lines", "profile_lines", "saved_pair_counts", "saved_friend_ages"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables under {folder}")
    df = getattr(catalog, name)(spark, folder)
    expected, columns = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)
