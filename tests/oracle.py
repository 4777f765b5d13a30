"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratingkit.plans.reference import reference_sql

TABLES = ("rating_log", "rating_lines", "movies", "movie_lines")


def has_reference_sql(name: str) -> bool:
    return reference_sql(name) is not None


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return ("instant", round(v.timestamp(), 6))
        return ("wall", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    return v


def duck_rows(folder: str, sql: str, digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm_value(v, digits) for v in r) for r in cur.fetchall()]
    return names, rows


def spark_rows(df: DataFrame, digits: int = 6):
    fields = df.schema.fields
    out = []
    for r in df.collect():
        vals = []
        for f, v in zip(fields, r):
            if isinstance(f.dataType, T.TimestampType) and v is not None:
                vals.append(("instant", round(v.timestamp(), 6)))
            else:
                vals.append(_norm_value(v, digits))
        out.append(tuple(vals))
    return [f.name for f in fields], out


def assert_same(df: DataFrame, folder: str, sql: str, digits: int = 6):
    s_names, s_rows = spark_rows(df, digits)
    d_names, d_rows = duck_rows(folder, sql, digits)
    assert s_names == d_names, (s_names, d_names)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; spark only {only_s}; duckdb only {only_d}"
        )
