"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

import collections
import datetime as dt
import math

import duckdb

TABLES = ("offer_snapshots", "offer_responses", "collector_log", "machine_quotes")


def duck(base: str):
    """A DuckDB connection in UTC with the source tables of ``base`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit=5):
    """Rows only in ``a`` and rows only in ``b`` (multiset difference), a few of each."""
    ca, cb = collections.Counter(a), collections.Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def same_rows(df_a, df_b) -> bool:
    """Whether two DataFrames hold the same multiset of rows (floats to 6 places)."""
    a, b = spark_rows(df_a), spark_rows(df_b)
    return collections.Counter(a) == collections.Counter(b)
