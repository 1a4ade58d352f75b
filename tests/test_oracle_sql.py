"""Sales jobs against reference SQL evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from oracle import assert_same

from aislehouse import jobs
from aislehouse.plans import sales_sql as Q

CASES = [
    (jobs.sales_by_month_channel, Q.SALES_BY_MONTH_CHANNEL_SQL),
    (jobs.sales_by_channel, Q.SALES_BY_CHANNEL_SQL),
    (jobs.daily_revenue, Q.DAILY_REVENUE_SQL),
    (jobs.audit_sales_counts, Q.AUDIT_SALES_COUNTS_SQL),
    (jobs.customer_retention, Q.CUSTOMER_RETENTION_SQL),
    (jobs.basket_metrics, Q.BASKET_METRICS_SQL),
    (jobs.order_fill_rate, Q.ORDER_FILL_RATE_SQL),
    (jobs.audit_time_order, Q.AUDIT_TIME_ORDER_SQL),
    (jobs.trailing_7day_customers, Q.TRAILING_7DAY_CUSTOMERS_SQL),
    (jobs.top_products_by_revenue, Q.TOP_PRODUCTS_BY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_sales_fact_rows_match_reference_sql(spark, sf001):
    assert_same(jobs.build_sales_fact(spark, sf001), sf001, Q.BUILD_SALES_FACT_SQL)
