"""Runs reference SQL in DuckDB over the Parquet tables and compares with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "sites", "staff", "pay_methods", "product_extracts", "shopper_changes", "till_txns", "web_order_changes",
    "web_order_lines", "shipment_changes", "shipment_lines", "shelf_stock", "supply_docs", "suppliers", "small_masters",
    "customer_addresses",
)


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = run_sql(root, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    got = normalize(spark_df.collect())
    exp = normalize(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
