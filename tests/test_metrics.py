"""Metric views against a brute-force evaluation over the same joined rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from aislehouse import jobs
from aislehouse.plans import metrics as M
from aislehouse.sources.feeds import Feeds


def test_omnichannel_measures_match_brute_force(spark, odd_dir):
    star = M.sales_star(Feeds(spark, odd_dir))
    rows = [
        r.asDict()
        for r in star.select(
            "month", "channel_key", "customer_id", "transaction_id", "total_amount", "has_customer", "has_location"
        ).collect()
    ]
    all_channels = defaultdict(set)
    for r in rows:
        if r["customer_id"] is not None:
            all_channels[r["customer_id"]].add(r["channel_key"])
    both = {c for c, chans in all_channels.items() if len(chans) > 1}
    groups = defaultdict(list)
    for r in rows:
        if r["has_customer"] and r["has_location"]:
            groups[(r["month"], r["channel_key"])].append(r)
    got = {(r["month"], r["channel_key"]): r for r in jobs.omnichannel_performance(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        g = got[key]
        revenue = sum((r["total_amount"] for r in rs if r["total_amount"] is not None), Decimal(0))
        cross = {r["customer_id"] for r in rs if r["customer_id"] in both}
        customers = {r["customer_id"] for r in rs if r["customer_id"] is not None}
        assert g["total_revenue"] == revenue
        assert g["cross_channel_customers"] == len(cross)
        assert g["unique_customers"] == len(customers)
        assert g["transactions"] == len({r["transaction_id"] for r in rs})
        omni = sum((r["total_amount"] for r in rs if r["customer_id"] in both and r["total_amount"] is not None), Decimal(0))
        assert g["omnichannel_revenue"] == omni


def test_any_grain_and_grand_total(spark, odd_dir):
    view = M.mv_profitability(M.sales_star(Feeds(spark, odd_dir)))
    total = view.query([], ["Total Revenue", "Units Sold"]).collect()[0]
    by_channel = view.query(["Sales Channel"], ["Total Revenue", "Units Sold"]).collect()
    assert sum(r["total_revenue"] for r in by_channel) == total["total_revenue"]
    assert sum(r["units_sold"] for r in by_channel) == total["units_sold"]


def test_layered_and_joined_views(spark, odd_dir):
    from pyspark.sql import functions as F

    view = M.mv_profitability(M.sales_star(Feeds(spark, odd_dir)))
    pos_only = view.filtered("pos_profitability", F.col("channel_key") == 1)
    (row,) = pos_only.query([], ["Total Revenue"]).collect()
    (whole,) = view.query([], ["POS Channel Revenue"]).collect()
    assert row["total_revenue"] == whole["pos_channel_revenue"]
    stores = spark.createDataFrame([(101, "flagship")], "location_id bigint, store_tier string")
    tiered = view.joined("tiered", stores, ["location_id"], {"Store Tier": F.col("store_tier")})
    total = sum(r["total_revenue"] for r in tiered.query(["Store Tier"], ["Total Revenue"]).collect())
    assert total == view.query([], ["Total Revenue"]).collect()[0]["total_revenue"]


def test_keep_unmatched_counts_every_sale(spark, odd_dir):
    from aislehouse.plans.sales import sales_fact

    f = Feeds(spark, odd_dir)
    strict = M.sales_view(f, "mv_financial_planning").query([], ["Total Revenue"]).collect()[0][0]
    kept = M.sales_view(f, "mv_financial_planning", keep_unmatched=True).query([], ["Total Revenue"]).collect()[0][0]
    everything = sales_fact(f).agg({"total_amount": "sum"}).collect()[0][0]
    assert kept == everything and strict < kept
