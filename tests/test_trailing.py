"""Trailing seven-day distinct customers against a direct count."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aislehouse import jobs
from aislehouse.plans.sales import sales_fact
from aislehouse.plans.sales_reports import trailing_7day_customers
from aislehouse.sources.feeds import Feeds


def brute(rows):
    days = sorted({r[0] for r in rows})
    out = {}
    d = days[0]
    while d <= days[-1]:
        lo = d - dt.timedelta(days=6)
        window = [r for r in rows if lo <= r[0] <= d]
        out[d] = (len({r[1] for r in window if r[1] is not None}), sum((r[2] for r in window), Decimal(0)))
        d += dt.timedelta(days=1)
    return out


def test_matches_direct_count_on_built_rows(spark):
    t = dt.datetime(2024, 1, 1, 12)
    sales = [(t, 1, "1.00"), (t, 1, "2.00"), (t + dt.timedelta(days=3), 1, "1.00"), (t + dt.timedelta(days=12), 1, "1.00"),
             (t + dt.timedelta(days=2), 2, "5.00"), (t + dt.timedelta(days=2), None, "7.00"), (t + dt.timedelta(days=20), 3, "1.00")]
    df = spark.createDataFrame(
        [(a, c, Decimal(v)) for a, c, v in sales], "order_date timestamp, customer_id bigint, total_amount decimal(18,2)"
    )
    got = {r["day"]: (r["customers_7d"], r["revenue_7d"]) for r in trailing_7day_customers(df).collect()}
    exp = brute([(a.date(), c, Decimal(v)) for a, c, v in sales])
    assert got == exp


def test_matches_direct_count_on_feeds(spark, odd_dir):
    rows = [(r[0].date(), r[1], r[2]) for r in sales_fact(Feeds(spark, odd_dir)).select("order_date", "customer_id", "total_amount").collect()]
    got = {r["day"]: (r["customers_7d"], r["revenue_7d"]) for r in jobs.trailing_7day_customers(spark, odd_dir).collect()}
    assert got == brute(rows)
