"""Stock value over months, sales gaps, payables, addresses and perfect orders, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislehouse.plans.addresses import customer_shipping_address
from aislehouse.plans.orders import perfect_orders
from aislehouse.plans.payables import payables_schedule
from aislehouse.plans.reconciliation import reconcile_sales_totals
from aislehouse.plans.stock_return import inventory_return

D = Decimal
VERSIONS = "store_id long, cost_value decimal(18,2), effective_from timestamp, effective_to timestamp"
SALES = "location_id long, order_date timestamp, total_amount decimal(18,2), cost_amount decimal(18,2), gross_profit decimal(18,2)"


def test_stock_value_is_averaged_over_each_months_time(spark):
    at = dt.datetime
    versions = [
        (1, D(310), at(2024, 1, 16), at(2024, 3, 11)),  # across three months
        (1, D(620), at(2024, 3, 11), at(2024, 4, 1)),  # ends with the month
        (1, None, at(2024, 6, 10), None),  # after a gap; without a known value
        (1, D(99), at(2024, 8, 1), None),  # after the last day
        (2, D(10), at(2024, 7, 1), at(2024, 7, 5)),
        (2, D(30), at(2024, 7, 3), None),
    ]
    sales = [
        (1, at(2024, 2, 29, 23), D(100), D(31), D(69)),
        (1, at(2024, 2, 1), None, None, None),
        (1, at(2024, 5, 1), D(5), D(1), D(4)),  # no stock in that month
        (2, at(2024, 7, 10, 23, 59), D(60), D(12), D(48)),
        (2, at(2024, 7, 11), D(60), D(12), D(48)),  # after the last day
        (None, at(2024, 7, 1), D(1), D(1), D(0)),
    ]
    found = inventory_return(spark.createDataFrame(versions, VERSIONS), spark.createDataFrame(sales, SALES), "2024-07-10")
    rows = {(r.store_id, r.month.month): r for r in found.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (1, 3), (1, 6), (1, 7), (2, 7)]
    average = {key: row.avg_stock_value for key, row in rows.items()}
    assert average == pytest.approx({(1, 1): 160, (1, 2): 310, (1, 3): 520, (1, 6): 0, (1, 7): 0, (2, 7): 28})
    assert {k: r.closing_stock_value for k, r in rows.items()} == {
        (1, 1): 310, (1, 2): 310, (1, 3): 620, (1, 6): 0, (1, 7): 0, (2, 7): 30,
    }
    february, july = rows[1, 2], rows[2, 7]
    assert february[4:] == pytest.approx((D(100), D(31), D(69), 0.1, 290.0, 100 * 69 / 310, 3.1))
    assert july[4:] == pytest.approx((D(60), D(12), D(48), 12 / 28, 10 * 28 / 12, 100 * 48 / 28, 0.5))
    assert rows[1, 6][4:] == (0, 0, 0, None, None, None, None)


TILLS = """txn_id long, total_net decimal(10,2), total_tax decimal(10,2), last_update_dttm timestamp, _source_file_path string,
transaction_lines array<struct<line_total: decimal(10,2)>>, payments array<struct<amount: decimal(10,2)>>"""


def test_each_kind_of_gap_is_found_once(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    good, paid = [(D(6),), (D(4),)], [(D(11),)]
    tills = [
        (1, D(10), D(1), new, "a", good, paid),
        (2, D(10), D(1), new, "a", good, None),  # unpaid
        (2, D(10), D(1), new, "b", good, paid),  # landed again under a later path
        (3, D(10), D(1), old, "a", [], paid),
        (3, D(10), D(1), new, "b", [(D(10),), (None,)], paid),  # mended by an update
        (4, D(10), D(1), new, "a", [], [(D("11.01"),)]),  # paid within a cent, but without lines
    ]
    orders = [(1, D(9), D(1)), (2, D(9), D(1)), (3, D(9), D(1))]
    lines = [(1, 1, D(10)), (1, 1, D(10)), (2, 2, D(12)), (3, 9, D(5)), (4, 9, None)]
    found = reconcile_sales_totals(
        spark.createDataFrame(tills, TILLS),
        spark.createDataFrame(orders, "order_id long, subtotal decimal(10,2), tax_amount decimal(10,2)"),
        spark.createDataFrame(lines, "line_id long, order_id long, line_total decimal(10,2)"),
    )
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == [
        (1, 2, D(10), D(10), D(0), D(-11)),
        (1, 4, D(10), D(0), D(-10), D("0.01")),
        (2, 2, D(10), D(12), D(2), None),
        (2, 3, D(10), D(0), D(-10), None),  # a header without lines
        (2, 9, None, D(5), None, None),  # lines without a header
    ]


def test_receipts_are_owed_at_the_price_of_their_own_order(spark):
    now, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)
    day = dt.date(2024, 1, 10)

    def table(rows, schema):
        return spark.createDataFrame(rows, f"doc_path string, landed_at timestamp, po_id long, {schema}")

    tables = {
        "purchase_order_headers": table(
            [("a", now, 1, 7, "USD", now), ("b", later, 1, 7, "USD", later), ("c", now, 2, 7, "AUD", now), ("d", now, 3, 8, "USD", now)],
            "vendor_id long, currency string, last_update_dttm timestamp",
        ),
        "purchase_order_lines": table(
            [("a", now, 1, 10, D(99), None), ("b", later, 1, 10, D("1.15"), D(10)), ("b", later, 1, 11, None, D(10)),
             ("c", now, 2, 10, D(2), None), ("d", now, 3, 10, D(3), D(0))],
            "po_line_id long, unit_price decimal(10,2), tax_rate decimal(5,2)",
        ),
        "receipt_headers": table(
            [("a", now, 1, 50, day), ("b", later, 1, 50, day), ("b", later, 1, 51, day), ("c", now, 2, 52, day), ("d", now, 3, 53, day)],
            "grn_id long, receipt_date date",
        ),
        "receipt_lines": table(
            [("a", now, 1, 50, 10, 5, 0), ("b", later, 1, 50, 10, 5, 2), ("b", later, 1, 51, 11, 5, 0),
             ("b", later, 1, 51, 12, 5, 0), ("c", now, 2, 52, 10, 4, 0), ("d", now, 3, 53, 10, 1, 0)],
            "grn_id long, po_line_id long, received_qty long, rejected_qty long",
        ),
    }
    vendors = spark.createDataFrame([(7, "Vendor", 30)], "vendor_id long, supplier_name string, payment_terms_days long")
    due = dt.date(2024, 2, 9)
    assert {tuple(r) for r in payables_schedule(tables, vendors).collect()} == {
        (7, "USD", due, "Vendor", 2, D("3.80"), 2),  # 3 × 1.15 with tax is 3.795
        (7, "AUD", due, "Vendor", 1, D(8), 0),
        (8, "USD", None, None, 1, D(3), 0),  # an unknown vendor
    }


def test_newest_of_several_default_addresses(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    addresses = [(5, 1, True, old), (4, 1, True, new), (3, 1, True, new), (2, 1, False, new), (6, 2, False, new), (7, 9, True, new)]
    landed = spark.createDataFrame(addresses, "address_id long, customer_id long, is_default_shipping boolean, last_update_dttm timestamp")
    parts = landed.selectExpr("*", "'1 Road' line1", "string(null) line2", "'Town' city", "'TX' state", "'1' postcode", "'US' country")
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id long")
    found = customer_shipping_address(customers, parts).orderBy("customer_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 3, "1 Road", None, "Town", "TX", "1", "US", "1 Road, Town, TX, 1", 3),
        (2, *[None] * 8, 0),
    ]


def test_a_surplus_never_makes_up_for_a_short_line(spark):
    day = dt.date(2024, 1, 5)
    orders = spark.createDataFrame([(1, day), (2, day), (3, day), (4, day)], "order_id long, estimated_delivery_date date")
    lines = spark.createDataFrame(
        [(10, 1, 2, 0), (11, 1, 2, 1), (11, 1, 2, 1), (20, 2, 2, 0), (21, 2, 2, None), (30, 3, 1, 1)],
        "line_id long, order_id long, qty long, cancelled_qty long",
    )
    shipments = spark.createDataFrame(
        [(1, "delivered", day), (2, "delivered", dt.date(2024, 1, 6)), (3, "in_transit", None)],
        "shipment_id long, status string, actual_delivery_date date",
    )
    shipped = spark.createDataFrame(
        [(1, 1, 10, 2), (2, 1, 11, 1), (2, 1, 11, 1), (3, 1, 20, 3), (4, 2, 21, 1), (5, 3, 21, 1)],
        "shipment_line_id long, shipment_id long, order_line_id long, qty long",
    )
    found = perfect_orders(orders, lines, shipments, shipped).orderBy(F.col("order_id")).collect()
    assert [tuple(r) for r in found] == [
        (1, 3, 3, 0, day, True, True, True),
        (2, 4, 4, 1, dt.date(2024, 1, 6), False, False, False),
        (3, 0, 0, 0, None, False, False, False),
        (4, 0, 0, 0, None, False, False, False),
    ]
