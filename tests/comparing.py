"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

import importlib
import importlib.util
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainledger.queries.catalog import Query


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if absent."""
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


def is_single_step(query: Query) -> bool:
    """Return whether the query is a single job step, also covered by the job's end-to-end tests."""
    return query.__module__.endswith("_steps")


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return conn


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(spark, query: Query, data_dir: Path | str) -> None:
    """Assert that a query and its reference SQL return the same result on ``data_dir``."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(get_reference_sql(query)).to_arrow_table()
    assert expected.num_rows > 0, "the data gives this query nothing to get right"
    assert_same_table(query(spark, str(data_dir)), expected)
