"""Helpers for building small tables and comparing results."""

import csv
import io
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.schemas import SCHEMAS
from ringledger.storage.files import Location

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def arrow_table(rows: Iterable[Sequence | Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is a source table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, resolved_schema), resolved_schema)


def write_tables(directory: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every source table to `directory` as Parquet. Tables not provided are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(table_name, []), schema),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


@contextmanager
def connect(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        yield connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_visible_paths(directory: Path | str) -> list[Path]:
    """Return the sorted entries visible to consumers, skipping names that start with `.` or `_`."""
    return sorted(
        path for path in Path(directory).iterdir() if path.name[0] not in "._"
    )


def read_delivery(path: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read a CSV file or directory of parts with `csv.reader` as (header, records). All parts need the same header."""
    headers, records = set(), []
    for part in list_visible_paths(path) if Path(path).is_dir() else [Path(path)]:
        header, *rows = csv.reader(io.StringIO(part.read_bytes().decode(), newline=""))
        headers.add(tuple(header))
        records += rows
    [header] = headers
    return list(header), records


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing or being killed."""


@contextmanager
def stop_at_publication(number: int, just_after: bool = False) -> Iterator[None]:
    """Let the job publish `number` outputs, inject a crash just before or after the next, and assert that it fails."""
    original_move_to = Location.move_to
    publish_counter = itertools.count()

    def move_or_crash(source, target):
        should_crash = "_staging" not in str(target) and next(publish_counter) == number
        if just_after or not should_crash:
            original_move_to(source, target)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Location, "move_to", move_or_crash), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "stopped on purpose" in f"{exc_info.value} {exc_info.value!r}"


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.execute(query).fetchall()
        expected_columns = [
            (name, str(dtype)) for name, dtype, *_ in connection.description
        ]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_columns
    assert_same_rows(collect_rows(df), expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
