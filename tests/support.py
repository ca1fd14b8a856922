"""Helpers for comparing results and creating small test inputs."""

import datetime
import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyworks.operators.joins import BROADCAST_LIMIT_SETTING

Rows = DataFrame | pa.Table

# Disable broadcast joins so that every join uses the code path for large tables.
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: Rows) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | None)]
    return repr(exact_values), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(
    actual: Rows, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that ``actual`` has the ``expected`` rows, comparing floats with a tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for index, (row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        assert _values_match(
            row, expected_row
        ), f"row {index} is {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: Rows, data_dir: str | Path, sql: str, ordered=False
) -> None:
    """Assert that ``actual`` has the same columns and rows as ``sql`` run on ``data_dir``."""
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert_rows(actual, collect_rows(expected), ordered)


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as text, with downstream operators above upstream ones."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching :func:`collect_rows`."""
    return datetime.datetime.fromisoformat(text)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read the rows of a standard table without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_file_atomically(
    directory: Path, name: str, lines: Iterable[str], encoding: str = "utf-8"
) -> str:
    """Atomically write a text file to ``directory`` and return the directory path."""
    directory.mkdir(exist_ok=True)
    temp_file = directory / f".{name}"
    temp_file.write_bytes("".join(line + "\n" for line in lines).encode(encoding))
    temp_file.rename(directory / name)
    return str(directory)


def export_table_as_text(data_dir: str | Path, name: str, output_dir: Path) -> str:
    """Export a standard table of raw lines as its original text files."""
    lines_by_file = defaultdict(list)
    for row in sorted(read_rows(data_dir, name), key=lambda row: row["line_id"]):
        lines_by_file[row["file_name"]].append(row["raw_line"])
    for file_name, lines in lines_by_file.items():
        write_file_atomically(output_dir, file_name, lines)
    return str(output_dir)


class Crash(RuntimeError):
    """Raised to simulate a job crash."""


@contextmanager
def crash_before_publishing() -> Iterator[None]:
    """Make every commit in this context fail after writing its data, before publishing."""
    with mock.patch("tallyworks.storage.files.publish_text", side_effect=Crash):
        yield
