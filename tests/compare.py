"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("log_lines", "change_lines", "route_rules", "rule_changes", "dim_user_prior")


def duck_views(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(x, json_cols: bool = False):
    if x is None:
        return None
    if isinstance(x, list):
        return tuple(_norm(v, json_cols) for v in x)
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return round(x, 9)
    if isinstance(x, decimal.Decimal):
        return round(float(x), 9)
    if isinstance(x, bool):
        return bool(x)
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        try:
            return _norm(x.item(), json_cols)
        except (ValueError, AttributeError):
            pass
    if isinstance(x, pd.Timestamp):
        if x is pd.NaT:
            return None
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.isoformat()
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    if json_cols and isinstance(x, str):
        try:
            parsed = json.loads(x, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
            return json.dumps(parsed, sort_keys=True, default=lambda d: format(d.normalize(), "f"))
        except ValueError:
            return x
    return x


def rows_of_pandas(pdf: pd.DataFrame, columns, json_columns=()) -> Counter:
    out = Counter()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(_norm(v, c in json_columns) for v, c in zip(rec, columns))] += 1
    return out


def spark_rows(df, json_columns=()) -> Counter:
    out = Counter()
    cols = df.columns
    for r in df.collect():
        out[tuple(_norm(r[c], c in json_columns) for c in cols)] += 1
    return out


def duck_rows(con, sql: str, columns, json_columns=()) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    out = Counter()
    for rec in cur.fetchall():
        out[tuple(_norm(rec[i], c in json_columns) for i, c in zip(idx, columns))] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in reference ({sum((b - a).values())}): {only_b}"
