"""Dimensions from the master feeds, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from aislehouse.plans import dimensions as D
from aislehouse.sources.feeds import Feeds

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def test_categories_carry_their_parents_current_name(spark, scratch):
    rows = [
        (1, "Food", None, 1, T1, T1, T1, "p"),
        (1, "Groceries", None, 1, T1, T2, T2, "q"),
        (2, "Fruit", 1, 2, T1, T1, T1, "p"),
        (2, "Fruit", 1, 2, T1, T1, T1, "p"),
        (3, "Loose", 9, 4, T1, T1, T1, "p"),
    ]
    schema = (
        "category_id bigint, name string, parent_category_id bigint, level bigint, created_at timestamp, "
        "updated_at timestamp, last_update_dttm timestamp, _source_file_path string, path string"
    )
    spark.createDataFrame([(*r, None) for r in rows], schema).write.parquet(f"{scratch}/categories.parquet")
    found = D.dim_category(Feeds(spark, scratch)).orderBy("category_id", "effective_from").collect()
    assert [(r["category_name"], r["parent_category_name"], r["category_type"], r["is_current"]) for r in found] == [
        ("Food", None, "Department", False),
        ("Groceries", None, "Department", True),
        ("Fruit", "Groceries", "Category", True),
        ("Loose", None, "Item", True),
    ]


def test_suppliers_carry_the_current_payment_terms(spark, scratch):
    suppliers = [(7, "Acme", None, 1, "active"), (8, "Bolt", "t", 99, "active"), (9, "Crate", None, None, "inactive")]
    spark.createDataFrame(
        [(*r, T1, T1, T1, "p") for r in suppliers],
        "vendor_id bigint, name string, tax_id string, payment_terms_id bigint, status string, created_at timestamp, "
        "updated_at timestamp, last_update_dttm timestamp, _source_file_path string",
    ).write.parquet(f"{scratch}/suppliers.parquet")
    masters = [("Net 30", None, None, 1, 30, T1), ("Net 45", None, None, 1, 45, T2), (" Oak ", 4, None, None, None, T1)]
    spark.createDataFrame(
        [(*r, None, None, "active", T1, T1, "p") for r in masters],
        "name string, brand_id bigint, carrier_id bigint, payment_terms_id bigint, days bigint, last_update_dttm timestamp, "
        "description string, contact_info string, status string, created_at timestamp, updated_at timestamp, "
        "_source_file_path string",
    ).write.parquet(f"{scratch}/small_masters.parquet")
    feeds = Feeds(spark, scratch)
    found = D.dim_supplier(feeds).orderBy("supplier_id").collect()
    assert [(r["supplier_id"], r["payment_terms_name"], r["payment_terms_days"]) for r in found] == [
        (7, "Net 45", 45), (8, None, None), (9, None, None),
    ]
    assert [(r["brand_id"], r["brand_name"], r["is_current"]) for r in D.dim_brand(feeds).collect()] == [(4, "Oak", True)]
    assert D.dim_carrier(feeds).count() == 0
