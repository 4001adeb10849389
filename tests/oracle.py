"""Compare a DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "listings", "calendar", "reviews", "ratings", "labelled_reviews", "preference_messages",
    "reply_messages", "accounts", "signups", "portal_pages",
    "listing_dump_files", "listing_dumps", "review_dumps",
]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def sql_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], sorted(
        (tuple(normalize(v) for v in r) for r in res.fetchall()), key=_key
    )


def frame_rows(df):
    return df.columns, sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_key)


def assert_same(df, sql: str, data_dir: str) -> None:
    cols, rows = frame_rows(df)
    sql_cols, expected = sql_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in sql_cols]
    assert len(rows) == len(expected)
    assert rows == expected
