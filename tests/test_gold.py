"""Reports over stored gold facts equal the same reports built from the raw feeds."""

from __future__ import annotations

from aislehouse import jobs
from aislehouse.plans import gold as G
from aislehouse.plans import reports as RP
from aislehouse.plans import sales_reports as SR


def test_reports_on_stored_gold(spark, odd_dir):
    G.build_gold(spark, odd_dir)
    gold = G.load_gold(spark, odd_dir)
    pairs = [
        (SR.sales_by_month_channel(gold["fact_sales"], 2024), jobs.sales_by_month_channel(spark, odd_dir, 2024)),
        (SR.daily_revenue(gold["fact_sales"], 2023), jobs.daily_revenue(spark, odd_dir, 2023)),
        (RP.inventory_by_status(gold["fact_inventory"]), jobs.inventory_by_status(spark, odd_dir)),
        (RP.transfer_summary(gold["fact_transfers"]), jobs.transfer_summary(spark, odd_dir)),
    ]
    for stored, raw in pairs:
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    assert sorted(G.sales_columns(gold["fact_sales"]).columns) == sorted(jobs.build_sales_fact(spark, odd_dir).columns)
