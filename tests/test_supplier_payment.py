"""Supplier lead time and payment mix against direct Python computations over the same inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from aislehouse import jobs
from aislehouse.plans import dimensions as D
from aislehouse.plans import facts as FX
from aislehouse.plans.sales import sales_fact
from aislehouse.sources.feeds import Feeds


def test_supplier_lead_time(spark, sf001):
    f = Feeds(spark, sf001)
    tables = FX.supply_tables(f)
    purchases = [r.asDict() for r in FX.purchase_fact(f, tables).collect()]
    receipts = {(r["doc_path"], r["grn_id"]): r["receipt_date"] for r in tables["receipt_headers"].collect()}
    last_receipt = {}
    for r in tables["receipt_lines"].collect():
        key = (r["doc_path"], r["po_line_id"])
        day = receipts.get((r["doc_path"], r["grn_id"]))
        if day is not None:
            last_receipt[key] = max(last_receipt.get(key, day), day)
    by_vendor = defaultdict(list)
    for p in purchases:
        by_vendor[p["vendor_id"]].append(p)
    got = {r["vendor_id"]: r for r in jobs.supplier_lead_time(spark, sf001).collect()}
    assert set(got) == set(by_vendor)
    for vendor, lines in by_vendor.items():
        lead = [(last_receipt[(p["doc_path"], p["po_line_id"])] - p["order_date"]).days
                for p in lines if (p["doc_path"], p["po_line_id"]) in last_receipt]
        late = [(last_receipt[(p["doc_path"], p["po_line_id"])] - p["expected_date"]).days
                for p in lines if (p["doc_path"], p["po_line_id"]) in last_receipt]
        g = got[vendor]
        assert g["lines"] == len(lines) and g["received_lines"] == len(lead)
        if lead:
            assert abs(g["actual_lead_days"] - sum(lead) / len(lead)) < 1e-9
            assert abs(g["on_time_pct"] - 100.0 * sum(1 for d in late if d <= 0) / len(late)) < 1e-9
        else:
            assert g["actual_lead_days"] is None and g["on_time_pct"] is None


def test_payment_method_mix(spark, odd_dir):
    f = Feeds(spark, odd_dir)
    category = {r["method_id"]: r["payment_type_category"] for r in D.dim_payment_method(f, current_only=True).collect()}
    groups = defaultdict(lambda: [set(), Decimal(0)])
    month_total = defaultdict(Decimal)
    for r in sales_fact(f).collect():
        month = r["order_date"].date().replace(day=1)
        key = (month, r["channel_key"], category.get(r["payment_method_id"], "Unknown"))
        groups[key][0].add(r["transaction_id"])
        groups[key][1] += r["total_amount"] or 0
        month_total[(month, r["channel_key"])] += r["total_amount"] or 0
    got = {(r["month"], r["channel_key"], r["payment_type_category"]): r for r in jobs.payment_method_mix(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for key, (txns, revenue) in groups.items():
        assert got[key]["transactions"] == len(txns) and got[key]["revenue"] == revenue
        total = month_total[key[:2]]
        if total:
            assert abs(got[key]["revenue_share"] - float(revenue) * 100 / float(total)) < 1e-6


def test_stockout_days(spark, odd_dir):
    from aislehouse.plans import histories as H

    history = [r.asDict() for r in H.stock_level_history(Feeds(spark, odd_dir)).collect()]
    as_of = dt.datetime(2024, 12, 31)
    expected = defaultdict(float)
    positions = set()
    for r in history:
        if r["__START_AT"] > as_of:
            continue
        positions.add(r["store_inventory_id"])
        if r["on_hand_qty"] == 0:
            end = min(r["__END_AT"] or as_of, as_of)
            expected[r["store_inventory_id"]] += max((end - r["__START_AT"]).total_seconds(), 0)
    got = {r["store_inventory_id"]: r["stockout_days"] for r in jobs.stockout_days(spark, odd_dir).collect()}
    assert set(got) == positions
    for pos in positions:
        assert abs(got[pos] - round(expected[pos] / 86400.0, 2)) < 0.006


def test_calendar_audit_and_listing(spark, odd_dir):
    days = {r[0].date() for r in sales_fact(Feeds(spark, odd_dir)).select("order_date").collect() if r[0]}
    first, last = dt.date(2020, 1, 1), dt.date(2030, 12, 31)
    (audit,) = jobs.audit_calendar(spark, odd_dir).collect()
    assert (audit["first_day"], audit["last_day"]) == (first, last)
    assert audit["days"] == (last - first).days + 1 and audit["years"] == 11
    assert audit["missing_days"] == sum(not first <= day <= last for day in days)
    listing = [(r["location_type"], r["region"], r["location_name"]) for r in jobs.dimension_listing(spark, odd_dir).collect()]
    assert listing == sorted(listing)
