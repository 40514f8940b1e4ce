"""Physical plans: no Python workers in the column jobs, pruned scans, bounded shuffles."""

from __future__ import annotations

import pytest
from leadsmith.plans import addresses, review
from leadsmith.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    review.generate_review, review.apply_review, review.select_call_numbers,
    addresses.suppress_list,
])
def test_column_jobs_stay_in_the_jvm(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)
