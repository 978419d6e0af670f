"""Helpers to compare a Spark result with a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

VIEW_TABLES = ("user_visit_action", "user_info", "product_info", "city_info",
               "ad_log_records", "task_conditions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit=5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)}\n only spark: {only_spark}\n only duck: {only_duck}"


def same(df, con, sql: str) -> tuple[bool, str]:
    s = rows_of_spark(df)
    cols, d = rows_of_duck(con, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: spark={df.columns} duck={cols}"
    if s == d:
        return True, f"{len(s)} rows"
    return False, diff(s, d)
