"""Compare a Spark query with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "indicator_rows",
    "hospital_sheet_all",
    "hospital_sheet_amc",
    "hospital_quality_dirty",
    "hospital_quality_truth",
    "flight_reports",
    "flight_truth",
    "word_forms",
    "stop_words",
]


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, table_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(table_dir, sql)
    problems = []
    if s_names != d_names:
        problems.append(f"columns differ: spark {s_names} vs sql {d_names}")
        return problems
    a, b = normalized(s_rows, digits), normalized(d_rows, digits)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())
    only_d = list((cb - ca).elements())
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in spark, e.g. {only_s[:3]}")
        problems.append(f"{len(only_d)} rows only in sql, e.g. {only_d[:3]}")
    return problems
