"""Fact rules on hand-built feeds: stock status, fulfillment and shipment flags, transfer spans."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from aislehouse.plans import facts as FX
from aislehouse.sources.feeds import Feeds

T = dt.datetime(2024, 1, 1, 8, 0, 0)


@pytest.fixture()
def feeds_from(spark, odd_dir, scratch):
    """Feeds where the named tables are replaced by rows built in the test."""

    def make(**tables):
        for name in os.listdir(odd_dir):
            if name.endswith(".parquet") and name[: -len(".parquet")] not in tables:
                os.symlink(os.path.join(odd_dir, name), os.path.join(scratch, name))
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
        return Feeds(spark, scratch)

    return make


STOCK = (
    "store_inventory_id bigint, store_id bigint, product_id bigint, on_hand_qty bigint, reserved_qty bigint, "
    "safety_stock_qty bigint, reorder_point bigint, last_update_dttm timestamp, _source_file_path string"
)


def test_stock_status_first_match_and_nulls(feeds_from):
    rows = [
        (1, 101, 100001, 0, None, 5, 10, T, "p"),
        (2, 101, 100001, 8, 3, 5, 10, T, "p"),
        (3, 101, 100001, 8, None, 9, None, T, "p"),
        (4, 101, 100001, 8, None, None, None, T, "p"),
    ]
    f = feeds_from(shelf_stock=(rows, STOCK))
    got = {r["store_inventory_id"]: (r["stock_status"], r["available_qty"]) for r in FX.inventory_fact(f).collect()}
    assert got == {
        1: ("Out of Stock", 0),
        2: ("Reorder Needed", 5),
        3: ("Below Safety Stock", 8),
        4: ("In Stock", 8),
    }


ORDERS = (
    "order_id bigint, customer_id bigint, order_date timestamp, status string, fulfillment_status string, "
    "fulfillment_location_id bigint, estimated_delivery_date date, actual_delivery_date date, "
    "total_amount decimal(10,2), shipping_method string, updated_at timestamp, last_update_dttm timestamp, "
    "_source_file_path string"
)


def test_fulfillment_flags(feeds_from):
    d = dt.date
    rows = [
        (1, 1, T, "completed", "delivered", 901, d(2024, 1, 5), d(2024, 1, 4), Decimal("10.00"), "standard",
         T + dt.timedelta(hours=20), T, "p"),
        (2, 1, T, "shipped", "out_for_delivery", 901, d(2024, 12, 1), None, Decimal("5.00"), None,
         T + dt.timedelta(hours=30), T, "p"),
        (3, 1, T, "allocated", "picking", 901, None, None, Decimal("5.00"), None, T - dt.timedelta(hours=1), T, "p"),
        (4, 1, T, "shipped", "picking", 901, d(2025, 6, 1), None, Decimal("5.00"), None,
         T - dt.timedelta(hours=1), T, "p"),
    ]
    f = feeds_from(web_order_changes=(rows, ORDERS))
    got = {r["order_id"]: r for r in FX.fulfillment_fact(f, "2024-12-31").collect()}
    assert (got[1]["hours_to_ship"], got[1]["same_day"], got[1]["next_day"]) == (20.0, True, True)
    assert (got[1]["days_to_complete"], got[1]["is_successful"], got[1]["on_time"]) == (1, True, True)
    assert (got[2]["hours_to_ship"], got[2]["same_day"], got[2]["next_day"], got[2]["on_time"]) == (30.0, False, True, False)
    assert (got[3]["hours_to_ship"], got[3]["same_day"], got[3]["on_time"], got[3]["is_shipped"]) == (None, None, None, False)
    assert (got[4]["hours_to_ship"], got[4]["on_time"]) == (None, None)  # negative gap; estimate not yet due


def test_shipment_flags_never_null(spark, odd_dir):
    rows = FX.shipment_fact(Feeds(spark, odd_dir)).collect()
    assert rows and all(r["is_late"] is not None and r["is_delivered"] is not None and r["is_in_transit"] is not None for r in rows)
    assert all(r["on_time"] is None for r in rows if not r["is_delivered"])


SHOPPERS = (
    "customer_id bigint, external_ref string, first_name string, last_name string, email string, phone string, "
    "dob date, segment string, status string, created_at timestamp, updated_at timestamp, "
    "last_update_dttm timestamp, _source_file_path string"
)


def test_customer_age_bands_and_tenure(feeds_from):
    from aislehouse.plans.dimensions import dim_customer

    d = dt.date
    # Customers made up for the test.
    rows = [
        (1, None, "Ann", "Lee", "a@x.io", None, d(2007, 12, 31), "family", "active", T, T, T, "p"),
        (2, None, "Bo", None, "b@x.io", None, d(2006, 1, 1), "budget", "active", T, T, T, "p"),
        (3, None, "Cy", "Ng", "c@x.io", None, d(1959, 6, 1), None, "active", dt.datetime(2024, 12, 1, 9), T, T, "p"),
        (4, None, "Di", "Ho", "d@x.io", None, None, "premium", "active", T, T, T, "p"),
    ]
    f = feeds_from(shopper_changes=(rows, SHOPPERS))
    got = {r["customer_id"]: r for r in dim_customer(f, "2024-12-31").collect()}
    assert (got[1]["age"], got[1]["age_group"], got[1]["full_name"]) == (17, "Under 18", "Ann Lee")
    assert (got[2]["age"], got[2]["age_group"], got[2]["full_name"]) == (18, "18-24", None)
    assert (got[3]["age_group"], got[3]["tenure_days"], got[3]["tenure_months"], got[3]["tenure_years"]) == ("65+", 30, 1, 0)
    assert (got[4]["age"], got[4]["age_group"]) == (None, "Unknown")
    assert got[1]["tenure_days"] == (d(2024, 12, 31) - T.date()).days


STAFF = (
    "user_id bigint, store_id bigint, username string, first_name string, last_name string, email string, "
    "role string, status string, created_at timestamp, updated_at timestamp, last_update_dttm timestamp, "
    "_source_file_path string"
)


def test_employee_departments_and_store_names(feeds_from):
    from aislehouse.plans.dimensions import dim_employee

    # Staff rows made up for the test.
    rows = [
        (1, 101, "u1", "A", "B", "e1", "manager", "active", T, T, T, "p"),
        (2, 101, "u2", "C", "D", "e2", "Manager ", "active", T, T, T, "p"),
        (3, 999, "u3", "E", "F", "e3", None, "active", T, T, T, "p"),
        (4, 101, "u4", "G", "H", "e4", "picker", "active", T, T, T, "p"),
        (4, 101, "u4", "G", "H", "e4", "cashier", "active", T, T, T + dt.timedelta(days=30), "p"),
    ]
    f = feeds_from(staff=(rows, STAFF))
    current = {r["user_id"]: r for r in dim_employee(f, "2024-12-31").where("is_current").collect()}
    assert [current[i]["department"] for i in (1, 2, 3, 4)] == ["Management", "Other", "Other", "Sales"]
    assert current[1]["store_name"] is not None and current[3]["store_name"] is None
    assert current[4]["tenure_days"] == (dt.date(2024, 12, 31) - T.date()).days


SITES = (
    "location_id bigint, location_type string, name string, address_line1 string, address_line2 string, "
    "city string, state string, zip_code string, country string, status string, last_update_dttm timestamp, "
    "_source_file_path string"
)


def test_site_regions_compare_state_exactly(feeds_from):
    from aislehouse.plans.dimensions import dim_location, dim_warehouse

    # Sites made up for the test.
    rows = [
        (101, "Store", "North", "1 A St", None, "X", "WA", "1", "US", "active", T, "p"),
        (102, "store", "South", "2 B St", None, "Y", "co", "2", "US", "active", T, "p"),
        (103, "STORE", "East", "3 C St", None, "Z", "QLD", "3", "AU", "active", T, "p"),
        (901, "Warehouse", "DC", "9 D St", None, "W", "TX", "9", "US", "active", T, "p"),
    ]
    f = feeds_from(sites=(rows, SITES))
    got = {r["location_id"]: r for r in dim_location(f).collect()}
    assert [(got[i]["region"], got[i]["sub_region"]) for i in (101, 102, 103, 901)] == [
        ("West", "Pacific"), ("Other", "Other"), ("Other", "Other"), ("Southwest", "South Central"),
    ]
    assert {got[i]["location_type"] for i in (101, 102, 103)} == {"store"}
    assert [(r["location_id"], r["region"]) for r in dim_warehouse(f).collect()] == [(901, "Other")]


PAY = "method_id bigint, code string, name string, is_active boolean, last_update_dttm timestamp, _source_file_path string"


def test_payment_categories_from_trimmed_upper_codes(feeds_from):
    from aislehouse.plans.dimensions import dim_payment_method

    codes = [" Debit", "credit", "CHEQUE", "APPLE_PAY", "GIFT_CARD", "CASH", "BNPL", "STORE_CREDIT", None]
    rows = [(i, c, f"m{i}", True, T, "p") for i, c in enumerate(codes)]
    f = feeds_from(pay_methods=(rows, PAY))
    got = {r["method_id"]: r["payment_type_category"] for r in dim_payment_method(f).collect()}
    assert [got[i] for i in range(len(codes))] == [
        "Card", "Card", "Check", "Digital Wallet", "Gift Card", "Cash", "Other", "Other", "Other",
    ]


PRODUCTS = (
    "product_id bigint, sku string, upc string, name string, brand_id bigint, category_id bigint, uom_id bigint, "
    "open_food_facts_code string, quantity string, packaging string, nutrition_data string, "
    "base_cost decimal(10,2), base_price decimal(10,2), reorder_quantity bigint, shelf_life_days bigint, "
    "status string, created_at timestamp, updated_at timestamp, last_update_dttm timestamp, _source_file_path string"
)


def test_product_margins(feeds_from):
    from aislehouse.plans.dimensions import dim_product

    def row(pid, cost, price, nutrition=None):
        c = None if cost is None else Decimal(cost)
        return (pid, "s", None, "n", 1, 1, 1, None, None, None, nutrition, c, Decimal(price), 1, 1, "active", T, T, T,
                "landing/erp/prd/2024-01-01_prd_full.csv")

    rows = [row(1, "2.00", "3.00"), row(2, None, "3.00"), row(3, "1.00", "0.00"), row(4, "1.005", "3.335", "{}")]
    f = feeds_from(product_extracts=(rows, PRODUCTS))
    got = {r["product_id"]: r for r in dim_product(f).collect()}
    assert (got[1]["unit_margin"], got[1]["margin_pct"]) == (Decimal("1.00"), Decimal("33.33"))
    assert (got[2]["unit_margin"], got[2]["margin_pct"]) == (None, None)
    assert (got[3]["unit_margin"], got[3]["margin_pct"]) == (None, None)
    assert got[4]["has_nutrition"] and not got[1]["has_nutrition"]
    assert all(r["is_current"] for r in got.values())
