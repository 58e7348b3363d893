"""Test that every query with reference SQL returns exactly the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rainledger.queries.catalog import all_queries
from tests.comparing import assert_matches_sql, is_single_step, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
CASES = [("awkward", name) for name in QUERIES]
CASES += [
    ("sample", name) for name, query in QUERIES.items() if not is_single_step(query)
]

# Results must not depend on session config, so the edge-case dataset runs with unusual settings.
SESSION_SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since query planning dominates on small data."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(data: str, name: str) -> None:
        session = spark.newSession()
        for setting, value in SESSION_SETTINGS[data].items():
            session.conf.set(setting, value)
        assert_matches_sql(session, QUERIES[name], data_dirs[data])

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node.nodeid].result()
