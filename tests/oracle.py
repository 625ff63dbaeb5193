"""Compare Spark results with DuckDB check SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("transactions_raw", "landing_files", "copy_history", "pipe_status", "events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, decimal.Decimal):
        return ("num", float(value)) if value != value.to_integral_value() else ("num", int(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan", None)
        if value == int(value) and abs(value) < 2**53:
            return ("num", int(value))
        return ("num", float(value))
    return ("v", value)


def _key(row):
    return tuple((t, "" if v is None else str(v)) for t, v in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num" and isinstance(a[1], float | int) and isinstance(b[1], float | int):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    spark_rows = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    cols, duck_rows = run_sql(tables_dir, sql)
    duck_rows = [tuple(norm(v) for v in r) for r in duck_rows]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    for s, d in zip(spark_rows, duck_rows):
        assert all(_close(a, b) for a, b in zip(s, d)), (s, d)
    return len(spark_rows)
