"""Test helpers for running reference SQL, comparing results and inspecting query plans."""

import math
from pathlib import Path

import duckdb
import pytest

from tests.made_up import make_arrow_table


def make_df(spark, table_name, rows):
    """Create a DataFrame from test rows using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.collect()))


def _sort_rows(rows):
    """Sort by non-float values first, so floating-point error cannot misalign compared rows."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        exact_values = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            math.inf if math.isnan(value) else value for value in floats
        ]

    return sorted(rows, key=sort_key)


def assert_rows(df, expected, tolerance=2e-9):
    """Assert that ``df`` has the expected rows in any order, comparing floats within a tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, (row.values() for row in expected.to_pylist()))


def count_scanned_rows(df):
    """Execute a query with exactly one Parquet scan and return the number of rows it read."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    (scan,) = (source for source in sources if "parquet" in source.nodeName())
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df):
    """Execute a query and return the total shuffle records written. Requires AQE to be disabled."""

    def sum_shuffle_records(node):
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        is_shuffle = node.nodeName() == "Exchange"
        return child_records + (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
