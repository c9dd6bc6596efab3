"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pytest

from hirelake import equivalent_sql


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples. Timestamps are in UTC rather than the local time zone."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df, column):
    return [value for (value,) in rows(df, column)]


def run_sql(job_name, data_dir):
    """Run a job's equivalent SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(equivalent_sql.statement(job_name)).to_arrow_table()


def assert_equals_sql(df, job_name, data_dir):
    assert_same_table(df.toArrow(), run_sql(job_name, data_dir))


def assert_same_table(actual, expected):
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def _column_types(table):
    with duckdb.connect() as conn:
        return list(
            zip(table.column_names, map(str, conn.from_arrow(table).types), strict=True)
        )


def _sorted_rows(table):
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )
