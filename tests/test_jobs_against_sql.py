"""Tests that every job with a reference SQL query returns the same rows as that query.

On the edge-case dataset, the plans of the result and of every written table are also checked.
"""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from pitchframe.operators.timeline import SLICE_ROWS_SETTING
from pitchframe.plans import sql
from pitchframe.plans.catalogue import discover_jobs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_scalable_plan,
    checking_written_plans,
)

# Force the edge-case dataset through the large-data code paths, in a time zone that observes DST.
CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {
        **NO_BROADCAST_CONF,
        SLICE_ROWS_SETTING: "3",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a small job leaves most cores idle."""

    def compare_with_sql(job, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        result = discover_jobs()[job](session, data_dir)
        if conf:
            assert_scalable_plan(result)
        assert_matches_sql(result, job, data_dir)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(5)
    with checking_written_plans():
        yield {
            (job, dataset): pool.submit(
                compare_with_sql,
                job,
                request.getfixturevalue(dataset),
                CONF_BY_DATASET[dataset],
            )
            for job, dataset in map(itemgetter("job", "tables"), cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
