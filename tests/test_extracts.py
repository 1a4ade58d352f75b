"""Product history from full extracts: vanish and return, changes, undated and baseline files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aislehouse.operators.extracts import history_from_extracts, latest_extract_rows

SCHEMA = "product_id bigint, name string, base_cost decimal(10,2), updated_at timestamp, _source_file_path string"
D = dt.date
T = dt.datetime(2024, 1, 1)


def extract(path, *rows):
    return [(pid, name, Decimal(cost), T, path) for pid, name, cost in rows]


def test_history_across_extracts(spark):
    rows = (
        extract("landing/erp/prd/HIST_prd_full.csv", (1, "a", 1), (2, "b", 2))
        + extract("landing/erp/prd/2024-01-01_prd_full.csv", (1, "a", 1), (2, "B", 2), (3, "c", 3))
        + extract("landing/erp/prd/2024-02-01/prd_full.csv", (1, "a", 1), (3, "c", 3))  # 2 vanishes
        + extract("landing/erp/prd/2024-03-01_prd_full.csv", (1, "a", 5), (2, "B", 2), (3, "c", 3), (3, "c", 3))
        + extract("landing/erp/prd/prd_full_export.csv", (1, "zzz", 9))  # undated: skipped
    )
    df = spark.createDataFrame(rows, SCHEMA)
    h = history_from_extracts(df, ["product_id"], ["updated_at", "_source_file_path"], ["updated_at", "name"])
    got = sorted((r["product_id"], r["name"], int(r["base_cost"]), r["__START_AT"], r["__END_AT"]) for r in h.collect())
    assert got == [
        (1, "a", 1, D(2000, 1, 1), D(2024, 3, 1)),
        (1, "a", 5, D(2024, 3, 1), None),
        (2, "B", 2, D(2024, 1, 1), D(2024, 2, 1)),
        (2, "B", 2, D(2024, 3, 1), None),  # returns after missing one extract
        (2, "b", 2, D(2000, 1, 1), D(2024, 1, 1)),
        (3, "c", 3, D(2024, 1, 1), None),
    ]
    latest = {r["product_id"]: int(r["base_cost"]) for r in latest_extract_rows(df, ["product_id"], ["updated_at", "name"]).collect()}
    assert latest == {1: 5, 2: 2, 3: 3}


def test_differing_rows_in_one_extract_keep_latest_update_then_name(spark):
    rows = [
        (1, "a", Decimal(1), dt.datetime(2024, 1, 1), "x/2024-01-01_p.csv"),
        (1, "b", Decimal(2), dt.datetime(2024, 1, 1), "x/2024-01-01_p.csv"),
        (1, "a", Decimal(3), dt.datetime(2023, 1, 1), "x/2024-01-01_p.csv"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = latest_extract_rows(df, ["product_id"], ["updated_at", "name"]).collect()
    assert [(r["name"], int(r["base_cost"])) for r in got] == [("b", 2)]
