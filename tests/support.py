"""Shared helpers: comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

from ledgerline.schema import INPUT_TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        if pd.isna(value):
            return None
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return round(float(value), 6)
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df, columns: list[str] | None = None) -> Counter:
    columns = columns or df.columns
    return rows_of(df.toPandas(), columns)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    # Plain Python values, so DATE values stay dates instead of becoming timestamps.
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    index = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in index) for row in cursor.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:2]}, unexpected {list(extra)[:2]}"
    )
