"""Tests that queries handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from rainledger.queries.catalog import all_queries
from tests.comparing import is_single_step
from tests.rows import write_dataset


def test_empty_tables_give_empty_results(spark, tmp_path):
    empty_dir = write_dataset(tmp_path)
    queries = {
        name: query
        for name, query in all_queries().items()
        if not is_single_step(query)
    }

    def count_rows(query) -> int:
        return query(spark.newSession(), empty_dir).count()

    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(queries, pool.map(count_rows, queries.values()), strict=True)
        )
    # Runs and their attempts are recorded even if there is nothing to load.
    assert row_counts == dict.fromkeys(queries, 0) | {
        "daily_run_retry": 1,
        "run_figures": 1 + 61,
    }
