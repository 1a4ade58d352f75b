"""Metric-view queries with fixed outputs against reference SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest
from oracle import assert_same

from aislehouse import jobs
from aislehouse.plans import metrics_sql as Q

CASES = [
    (jobs.omnichannel_performance, Q.OMNICHANNEL_PERFORMANCE_SQL),
    (jobs.store_network, Q.STORE_NETWORK_SQL),
    (jobs.ecommerce_fulfillment_metrics, Q.ECOMMERCE_FULFILLMENT_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
