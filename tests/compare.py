"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["raw_games", "raw_batting", "raw_pitching", "schedule_files", "boxscore_files", "player_versions"]


def duck_rows(folder, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return ("num", repr(v + 0.0))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", repr(float(v)) if abs(v) < 2**53 else str(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_canon(x) for x in v))
    return ("v", v)


def canon_rows(rows):
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, folder, sql: str, limit: int = 5):
    """None when equal, else a short description of the difference."""
    cols, drows = duck_rows(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: duckdb {cols} spark {spark_df.columns}"
    a, b = canon_rows(spark_rows(spark_df)), canon_rows(drows)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
