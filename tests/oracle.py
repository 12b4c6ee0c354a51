"""Compare a Spark result with the rows of a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["transactions", "loads", "feed_records", "served_totals", "ingest_ledger", "served_snapshots"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in filter(lambda t: os.path.exists(f"{root}/{t}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(df, root: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = normalize(s_rows), normalize(d_rows)
    if ordered:
        assert s == d, _diff(s, d)
    else:
        assert Counter(s) == Counter(d), _diff(s, d)


def _diff(s, d) -> str:
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:10]
    only_d = list((cd - cs).elements())[:10]
    return f"spark rows {len(s)}, duckdb rows {len(d)}; only spark: {only_s}; only duckdb: {only_d}"
