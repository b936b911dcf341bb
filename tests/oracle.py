"""Compare a Spark result with a DuckDB statement over the same tables.

Both sides are reduced to plain Python values before comparing: timestamps
become epoch microseconds and dates days since the epoch, so rows far outside
Python's datetime range compare too.
"""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "shop_actions", "action_lines", "access_lines", "marketing_events",
    "ad_clicks", "login_events", "order_events", "receipts", "gateway_logins", "order_lines",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _plain(value):
    if isinstance(value, list):
        return tuple(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(_plain(v) for v in r) for r in df.select(*cols).collect()]
    return df.columns, sorted(rows, key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.execute(sql).to_arrow_table()
    arrays = []
    for col in table.columns:
        typ = col.type
        if pa.types.is_timestamp(typ):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz=typ.tz)), pa.int64())
        elif pa.types.is_date(typ):
            col = pc.cast(pc.cast(col, pa.date32()), pa.int32())
        arrays.append(col)
    plain = pa.table(arrays, names=table.column_names).to_pylist()
    rows = [tuple(_plain(r[c]) for c in table.column_names) for r in plain]
    return table.column_names, sorted(rows, key=_key)


def assert_matches_sql(df, tables_dir: str, sql: str) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    cols, got = spark_rows(df)
    dcols, want = duck_rows(duck(tables_dir), sql)
    assert cols == dcols, (cols, dcols)
    if got != want:
        gs, ws = set(got), set(want)
        missing = sorted(ws - gs, key=str)[:5]
        extra = sorted(gs - ws, key=str)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
