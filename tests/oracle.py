"""Helpers that compare Spark query results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("internet_sales", "product_dim", "subcategory_dim", "category_dim", "customer_dim",
          "geography_dim", "date_dim", "sales_loads", "partner_customers")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the warehouse tables as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return rows_of([[r[i] for i in idx] for r in rel.fetchall()])


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree; otherwise a short description."""
    cols, got = spark_rows(spark_df)
    want = duck_rows(con, sql, cols)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"rows spark={len(got)} sql={len(want)}; only in spark: {sorted(gs - ws, key=_key)[:limit]}; "
            f"only in sql: {sorted(ws - gs, key=_key)[:limit]}")
