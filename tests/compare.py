"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

LANDING_TABLES = ("source_files", "invoice_rows", "payment_rows")


def duckdb_over(data_dir: str, tables=LANDING_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() or True else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, limit=5):
    a, b = collections.Counter(spark_rows), collections.Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return only_spark, only_sql


def assert_same(df, con, sql):
    cols = [c[0] for c in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    only_spark, only_sql = diff(rows_of_spark(df), rows_of_sql(con, sql))
    assert not only_spark and not only_sql, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
