"""Purchase and transfer facts against reference SQL that parses the documents in DuckDB."""

from __future__ import annotations

import pytest
from oracle import assert_same

from aislehouse import jobs
from aislehouse.plans import documents_sql as Q

CASES = [
    (jobs.build_purchase_fact, Q.BUILD_PURCHASE_FACT_SQL),
    (jobs.build_transfer_fact, Q.BUILD_TRANSFER_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
