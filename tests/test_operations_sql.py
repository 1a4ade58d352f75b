"""Reconciliation, stock return, payables, addresses and perfect orders against reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same

from aislehouse import jobs
from aislehouse.plans import operations_sql as Q

CASES = [
    (jobs.reconcile_sales_totals, Q.RECONCILE_SALES_TOTALS_SQL),
    (jobs.inventory_return, Q.INVENTORY_RETURN_SQL),
    (jobs.payables_schedule, Q.PAYABLES_SCHEDULE_SQL),
    (jobs.customer_shipping_address, Q.CUSTOMER_SHIPPING_ADDRESS_SQL),
    (jobs.perfect_orders, Q.PERFECT_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
