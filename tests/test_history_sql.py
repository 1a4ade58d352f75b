"""History jobs and reports over them against reference SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest
from oracle import assert_same

from aislehouse import jobs
from aislehouse.plans import history_sql as Q

CASES = [
    (jobs.customer_history, Q.CUSTOMER_HISTORY_SQL),
    (jobs.site_history, Q.SITE_HISTORY_SQL),
    (jobs.staff_history, Q.STAFF_HISTORY_SQL),
    (jobs.pay_method_history, Q.PAY_METHOD_HISTORY_SQL),
    (jobs.stock_level_history, Q.STOCK_LEVEL_HISTORY_SQL),
    (jobs.web_order_status_history, Q.WEB_ORDER_STATUS_HISTORY_SQL),
    (jobs.shipment_status_history, Q.SHIPMENT_STATUS_HISTORY_SQL),
    (jobs.fulfillment_by_status, Q.FULFILLMENT_BY_STATUS_SQL),
    (jobs.segment_migration, Q.SEGMENT_MIGRATION_SQL),
    (jobs.inventory_summary, Q.INVENTORY_SUMMARY_SQL),
    (jobs.inventory_by_status, Q.INVENTORY_BY_STATUS_SQL),
    (jobs.audit_duplicate_keys, Q.AUDIT_DUPLICATE_KEYS_SQL),
    (jobs.dim_payment_method, Q.DIM_PAYMENT_METHOD_SQL),
    (jobs.dim_location, Q.DIM_LOCATION_SQL),
    (jobs.shipment_summary, Q.SHIPMENT_SUMMARY_SQL),
    (jobs.carrier_performance, Q.CARRIER_PERFORMANCE_SQL),
    (jobs.shipments_by_status, Q.SHIPMENTS_BY_STATUS_SQL),
    (jobs.build_inventory_fact, Q.BUILD_INVENTORY_FACT_SQL),
    (jobs.build_fulfillment_fact, Q.BUILD_FULFILLMENT_FACT_SQL),
    (jobs.build_shipment_fact, Q.BUILD_SHIPMENT_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
