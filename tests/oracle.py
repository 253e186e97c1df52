"""Compare a Spark DataFrame with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["provincias", "padron_files", "municipios", "padron_rows", "padron_tabla", "padron_edades"]


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str) -> int:
    """Assert equal columns and equal row multisets; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=repr)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"rows differ: spark={len(a)} duckdb={len(b)}; only spark {list(sa - sb)[:3]}; only duckdb {list(sb - sa)[:3]}"
        )
    return len(a)
