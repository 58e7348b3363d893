"""Fixtures that load the sample corpus as plain Python objects."""

import pyarrow.parquet as pq
import pytest

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Return a function that reads a sample table's rows, sorted by its first column."""

    def read_rows(name: str) -> list[dict]:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    return read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_table) -> list[str]:
    return [row["text"] for row in sample_table("documents")]
