"""Growth by period, customer profiles, versions in force and replenishment, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from aislehouse.plans import reports as RP
from aislehouse.plans import sales_reports as SR

SALES = (
    "channel_key int, transaction_id bigint, line_id bigint, order_date timestamp, customer_id bigint, product_id bigint, "
    "location_id bigint, quantity bigint, total_amount decimal(18,2), cost_amount decimal(18,2), "
    "gross_profit decimal(18,2), is_cancelled boolean"
)


@pytest.fixture()
def sales(spark):
    def make(*rows):
        full = [
            (ch, txn, i, dt.datetime(*day, 12), customer, product, 101, qty, Decimal(total), Decimal(4), Decimal(total) - 4, off)
            for i, (ch, txn, day, customer, product, qty, total, off) in enumerate(rows)
        ]
        return spark.createDataFrame(full, SALES)

    return make


def test_growth_by_week_quarter_and_year(sales):
    lines = sales(
        (1, 1, (2023, 1, 2), 1, 5, 1, 80, False),
        (1, 2, (2024, 1, 7), 1, 5, 1, 100, False),
        (2, 2, (2024, 1, 1), 1, 5, 1, 300, False),
        (1, 3, (2024, 1, 8), 1, 5, 1, 150, False),
        (1, 4, (2024, 1, 22), 1, 5, 1, 10, False),
    )
    found = {
        (r["period"], str(r["period_start"]), r["channel_key"]): (r["channel_share"], r["growth"], r["yoy_growth"])
        for r in SR.sales_growth_by_period(lines).collect()
    }
    assert found["week", "2024-01-01", 1] == (25.0, None, 25.0)
    assert found["week", "2024-01-08", 1] == (100.0, 50.0, None)
    assert found["week", "2024-01-22", 1] == (100.0, None, None)
    assert found["quarter", "2024-01-01", 1][1:] == (None, 225.0)
    assert found["year", "2024-01-01", 1][1:] == (225.0, 225.0)
    assert len(found) == 5 + 3 + 3


def test_customer_profiles(spark, sales):
    lines = sales(
        (1, 1, (2024, 1, 1), 1, 5, 1, 10, False),
        (2, 1, (2024, 12, 1), 1, 5, 1, 30, False),
        (1, 2, (2024, 10, 2), 2, 5, 1, 10, False),
        (1, 3, (2025, 1, 1), 3, 5, 1, 10, False),
        (1, 4, (2024, 1, 1), None, 5, 1, 10, False),
    )
    customers = spark.createDataFrame([(1, "family"), (3, None)], "customer_id bigint, segment string")
    found = {r["customer_id"]: tuple(r)[1:] for r in SR.customer_profile(lines, customers, "2024-12-31").collect()}
    assert found == {
        1: ("family", dt.date(2024, 1, 1), dt.date(2024, 12, 1), 2, Decimal(40), Decimal(32), 20.0, True, True, True),
        2: (None, dt.date(2024, 10, 2), dt.date(2024, 10, 2), 1, Decimal(10), Decimal(6), 10.0, False, False, False),
        3: (None, None, None, 0, Decimal(0), None, None, False, False, False),
    }


def test_sales_take_the_versions_in_force(spark, sales):
    lines = sales((1, 1, (2024, 1, 5), 1, 5, 2, 10, False), (1, 2, (2024, 2, 1), 1, 5, 2, 10, False), (1, 3, (2023, 1, 1), None, 6, 1, 10, False))
    a, b = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    products = spark.createDataFrame(
        [(5, Decimal("1.50"), a.date(), b.date()), (5, Decimal("2.00"), b.date(), None)],
        "product_id bigint, base_cost decimal(10,2), __START_AT date, __END_AT date",
    )
    customers = spark.createDataFrame([(1, "family", b, None)], "customer_id bigint, segment string, __START_AT timestamp, __END_AT timestamp")
    sites = spark.createDataFrame([(101, "open", a, None)], "location_id bigint, status string, __START_AT timestamp, __END_AT timestamp")
    found = SR.sales_at_valid_versions(lines, products, customers, sites).orderBy("line_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        (a.date(), Decimal(3), Decimal(7), Decimal(1), None, "open"),
        (b.date(), Decimal(4), Decimal(6), Decimal(0), "family", "open"),
        (None, None, None, None, None, None),
    ]


def test_replenishment_sums_do_not_multiply(spark, sales):
    lines = sales(
        (1, 1, (2024, 6, 1), 1, 5, 365, 10, False), (1, 2, (2024, 6, 2), 1, 5, 365, 10, False), (2, 3, (2024, 6, 2), 1, 5, 9, 10, True)
    )
    stock = spark.createDataFrame(
        [(101, 5, 6, 5, "Reorder Needed", True), (101, 5, 4, 4, "In Stock", True), (101, 5, 0, 0, "Out of Stock", False),
         (101, 6, 0, 0, "Out of Stock", True), (101, 7, 9, 9, "In Stock", True)],
        "store_id bigint, product_id bigint, on_hand_qty bigint, available_qty bigint, stock_status string, is_current boolean",
    )
    moves = spark.createDataFrame(
        [(101, 5, 3, False), (101, 5, 4, False), (101, 5, 50, True)],
        "dest_location_id bigint, product_id bigint, qty bigint, is_received boolean",
    )
    found = RP.replenishment_needs(stock, moves, lines, "2024-12-31").orderBy("product_id").collect()
    assert [tuple(r)[1:] for r in found] == [(5, 1, 10, 9, 7, 2.0, 5.0), (6, 1, 0, 0, 0, 0.0, None)]
