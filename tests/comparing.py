"""Compare DataFrames with DuckDB and with expected rows."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return _sort_nulls_first(map(tuple, df.collect()))


def read_report_files(folder: Path | str) -> list[list[str]]:
    """Return the lines of each part file in a report directory."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        [line.decode() for line in part.read_bytes().splitlines()] for part in parts
    ]


def report_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all part files in a report directory."""
    return sorted(line for part in read_report_files(folder) for line in part)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats only."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra_rows = _sort_nulls_first((actual - expected).elements())
    missing_rows = _sort_nulls_first((expected - actual).elements())
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:5]}, lacking {missing_rows[:5]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same column names and rows as a DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(rows(df), expected.fetchall())


def run_parallel_subtests(
    subtests, check: Callable[[str], None], names: Iterable[str]
) -> None:
    """Run one subtest per name concurrently, since planning dominates small queries."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        for name, future in [(name, pool.submit(check, name)) for name in names]:
            with subtests.test(name):
                future.result()


def _sort_nulls_first(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
