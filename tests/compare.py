"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = (
    "fund_snapshots",
    "listing_pages",
    "fund_listing_text",
    "stock_listing_text",
    "price_bars",
    "file_events",
)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places: int = 6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, places: int = 6):
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalize(spark_rows(df), places)
    exp = normalize(expected, places)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
