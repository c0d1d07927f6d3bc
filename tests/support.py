"""Shared test helpers for sample extracts, DuckDB queries and result comparison."""

import fnmatch
import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.queries import load_equivalent_sql
from ghg_ledger.schemas import DELIVERY_SCHEMAS, TABLES
from ghg_ledger.session import setting
from ghg_ledger.sources.tables import create_literal_df
from ghg_ledger.warehouse import Warehouse


def get_sample_extract_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in an extract."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_equivalent_sql(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    return connection.sql(load_equivalent_sql(name)).to_arrow_table()


def uid(number: int) -> str:
    """Return a synthetic canonical UID that contains letters, so tests can vary its case."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def create_table_df(
    spark: SparkSession, name: str, rows: Iterable[dict], **defaults: object
) -> DataFrame:
    """Build a DataFrame for a known table; IDs increment from 1, and other omitted columns use ``defaults`` or null."""
    ddl = DELIVERY_SCHEMAS.get(name) or TABLES[name].ddl
    columns = [column.split()[0] for column in ddl.split(", ")]
    filled_rows = (
        {columns[0]: row_id} | defaults | row for row_id, row in enumerate(rows, 1)
    )
    return create_literal_df(
        spark, [[row.get(column) for column in columns] for row in filled_rows], ddl
    )


def _sort_key(row: tuple) -> tuple:
    """Return a null-safe sort key that compares non-float values first, so rounding errors don't affect the order."""
    return tuple(
        (value is not None, value)
        for value in (0.0 if isinstance(v, float) else v for v in row)
    ), str(row)


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    table = (
        result.select(*columns or result.columns).toArrow()
        if isinstance(result, DataFrame)
        else result
    )
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected and type(found) is type(expected)


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small tolerance for doubles."""
    found, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (found, expected)
    )
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    for found_row, expected_row in zip(
        collect_rows(found), collect_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"


def get_physical_plan(rows: DataFrame) -> str:
    with setting(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffling_under(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block writes fewer than ``limit`` shuffle bytes, with automatic broadcast joins disabled."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[str, int]:
        sizes = {}
        for parent, _, names in (
            entry for local_dir in local_dirs for entry in os.walk(local_dir)
        ):
            for name in fnmatch.filter(names, "shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[name] = Path(parent, name).stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    bytes_written = sum(
        size
        for name, size in get_shuffle_file_sizes().items()
        if name not in sizes_before
    )
    assert bytes_written < limit, f"{bytes_written:,} bytes were shuffled"


def reported(warehouse: Warehouse, report_name: str, *columns: str) -> list[tuple]:
    """Return the rows of all Parquet reports written under ``report_name``."""
    return collect_rows(
        pq.read_table(Path(warehouse.root.path, "reports", report_name)), *columns
    )


def read_audit_rows(warehouse: Warehouse) -> list[dict]:
    """Return audit log rows ordered by ``log_id``, each merged with the counters in its ``detalle`` JSON."""
    rows = warehouse.read("log_etapas").orderBy("log_id").collect()
    return [row.asDict() | json.loads(row.detalle) for row in rows]


@contextmanager
def stop_at(target: object, method: str, first_argument: object) -> Iterator[None]:
    """Inject an ``InterruptedError`` when ``method`` is called with ``first_argument`` and assert the block raises it."""
    original = getattr(target, method)

    def interrupt_on_match(first: object, *args: object, **kwargs: object) -> object:
        if first == first_argument:
            raise InterruptedError("stopped")
        return original(first, *args, **kwargs)

    with patch.object(target, method, interrupt_on_match), pytest.raises(
        InterruptedError
    ):
        yield
