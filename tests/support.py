"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from delaylake import schemas
from delaylake.queries.sql import statement
from delaylake.schemas import Schema
from delaylake.storage.folders import Folder
from delaylake.storage.tables import KeyedTable, Table

ts = datetime.fromisoformat

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def create_arrow_table(schema: Schema, rows: Sequence) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: Schema, rows: Sequence) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), schemas.to_ddl(schema)
    )


def write_archive(folder: Path, **tables: Sequence) -> str:
    """Write a Parquet archive with the given rows and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.ARCHIVE.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def run_reference_sql(query_name: str, archive: str | Path) -> pa.Table:
    """Run one of the library's SQL statements against an archive in DuckDB."""
    with duckdb.connect() as connection:
        for table in schemas.ARCHIVE:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{archive}/{table}.parquet'"
            )
        return connection.sql(statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert multiset equality on the expected columns, with a float tolerance for differences in summation order."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = collect_sorted_rows(actual, *columns)
    expected_rows = collect_sorted_rows(expected, *columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{columns}: {actual_row} != {expected_row}"


def with_canonical_json(table: pa.Table, column: str) -> pa.Table:
    """Return the table with a JSON column normalized so that equivalent values compare equal as strings."""
    values = [json.loads(text, parse_int=float) for text in table[column].to_pylist()]
    json_strings = [json.dumps(value, sort_keys=True) for value in values]
    return table.set_column(
        table.column_names.index(column), column, pa.array(json_strings, pa.string())
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def failing_write(table: Table | KeyedTable) -> Iterator[None]:
    """Simulate a job crash by failing every write to ``table`` just before it commits."""
    folder = (table.revisions if isinstance(table, KeyedTable) else table).folder
    original_rename = Folder.rename

    def rename_or_fail(source: Folder, target: Folder) -> None:
        if target.path.startswith(f"{folder.path}/"):
            raise OSError("crash made up for the test")
        original_rename(source, target)

    with mock.patch.object(Folder, "rename", rename_or_fail):
        yield


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    rounded_values = (
        round(value, 7) if isinstance(value, float) else value for value in row
    )
    return tuple((value is not None, value) for value in rounded_values)


def _approx_equal(actual, expected) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    return False
