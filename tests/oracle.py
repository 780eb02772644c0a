"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["prospects", "zip_distances", "household_scores", "zip_tdu", "landed_lines"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> int:
    cols_s, rows_s = rows_of_df(df)
    cols_d, rows_d = rows_of_sql(tables_dir, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    cs, cd = Counter(rows_s), Counter(rows_d)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert not only_s and not only_d, f"spark only: {only_s}\nduckdb only: {only_d}"
    return len(rows_s)
