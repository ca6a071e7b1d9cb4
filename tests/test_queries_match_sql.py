"""Every query expressible in SQL must return the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql
from wearline.catalog import discover_jobs

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check(job, session, data_dir):
    result_df = job(session, data_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def outcomes(request):
    """Run a scenario's selected checks concurrently, since small queries are latency-bound."""
    session, data_dir = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(check, JOBS_WITH_SQL[name], session, data_dir)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
