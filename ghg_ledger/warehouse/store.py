"""Read and write access to the warehouse tables."""

import getpass
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import run_concurrently
from ghg_ledger.operators.versions import active_version
from ghg_ledger.schemas import TABLES, WORKING_TABLES, RunDefault, Table
from ghg_ledger.sources.folders import Folder
from ghg_ledger.table_names import VERSIONS, YEARS
from ghg_ledger.vocabulary import INVENTORY_YEARS, RELEASE
from ghg_ledger.warehouse.buckets import BucketedTable
from ghg_ledger.warehouse.folder_tables import (
    FolderTable,
    PartitionValues,
    PartitionedTable,
)
from ghg_ledger.warehouse.footers import get_max_value
from ghg_ledger.warehouse.sql_catalog import SqlCatalog

_DECLARED_TABLES = TABLES | WORKING_TABLES
# Approximate minimum rows per write task. Each task writes one file per partition, so this avoids small files.
_ROWS_PER_WRITER = 500_000


@dataclass(frozen=True)
class Run:
    """Run metadata: user, timestamp and catalogue release. A restart with the same ``name`` is the same run."""

    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    time: datetime = field(default_factory=lambda: datetime.now(UTC))
    user: str = field(default_factory=getpass.getuser)
    release: str = RELEASE

    @property
    def batch_id(self) -> str:
        """The batch id shared by all rows staged by this run."""
        return str(uuid.uuid5(uuid.NAMESPACE_OID, self.name))


def with_defaults(rows: DataFrame, table: Table, run: Run) -> DataFrame:
    """Add missing ``table`` columns with their defaults and fill in derived columns; other nulls are preserved."""
    input_columns = set(rows.columns)
    defaults = {
        column: (
            getattr(run, column.default.value)
            if isinstance(column.default, RunDefault)
            else column.default
        )
        for column in table.fields
        if column.name not in input_columns
    }
    filled_df = rows.withColumns(
        {
            column.name: F.lit(value).cast(column.type)
            for column, value in defaults.items()
        }
    )
    derived_columns = [column for column in table.fields if column.derived]
    return filled_df.withColumns(
        {
            column.name: F.coalesce(column.name, F.expr(column.derived))
            for column in derived_columns
        }
    )


class Warehouse:
    """Reads and writes the tables under ``root`` for a single ``run``.

    Every write is atomic, and missing columns get their defaults. Constraints
    are not checked here: the load jobs validate their own rows, and
    :func:`ghg_ledger.plans.tables.append_checked` validates any others.
    """

    def __init__(
        self, spark: SparkSession, root: str, run: Run | None = None, prefix: str = ""
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.run = run or Run()
        self.catalog = SqlCatalog(spark, self.root, prefix)
        self._tables = {
            name: self._open(table) for name, table in _DECLARED_TABLES.items()
        }
        self._active_versions: dict[frozenset[str], Row | None] = {}

    def _open(self, table: Table) -> FolderTable:
        folder = self.root / f"{table.namespace}/{table.name}"
        if bucket_columns := [
            column for column in table.fields if column.name in table.bucket_key
        ]:
            return BucketedTable(folder, table.ddl, table.sliced_by, bucket_columns)
        return (
            PartitionedTable(folder, table.ddl, table.sliced_by)
            if table.sliced_by
            else FolderTable(folder, table.ddl)
        )

    def table(self, name: str) -> FolderTable:
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def active_version(self) -> Row | None:
        versions_df = self.read(VERSIONS)
        # Data files are immutable, so the set of input files is a safe cache key.
        input_files = frozenset(versions_df.inputFiles())
        if input_files not in self._active_versions:
            self._active_versions[input_files] = active_version(versions_df)
        return self._active_versions[input_files]

    def years(self) -> Collection[int]:
        """Return the reporting years from the year dimension, or the defaults if it has never been written."""
        if self.table(YEARS).is_new():
            return INVENTORY_YEARS
        return {
            row.anho for row in self.read(YEARS).filter("anho IS NOT NULL").collect()
        }

    def count_rows(self, *names: str) -> list[int]:
        return run_concurrently(self.spark, *[self.read(name).count for name in names])

    def next_id(self, name: str) -> int:
        """Return the table's maximum id plus one, or 1 if it is empty. Only Parquet footers are read."""
        paths = self.table(name).paths()
        max_id = (
            get_max_value(self.spark, paths, _DECLARED_TABLES[name].fields[0])
            if paths
            else None
        )
        return 1 if max_id is None else max_id + 1

    def replace(self, name: str, rows: DataFrame) -> None:
        self.table(name).replace(with_defaults(rows, _DECLARED_TABLES[name], self.run))
        self._announce(name)

    def append(
        self, name: str, rows: DataFrame, load: str | None = None, **write_options: bool
    ) -> None:
        """Append rows that already have ids; a named ``load`` is idempotent. Partitioned tables accept ``regroup``."""
        self.table(name).append(
            with_defaults(rows, _DECLARED_TABLES[name], self.run), load, **write_options
        )
        self._announce(name)

    def extend(self, name: str, rows: DataFrame, load: str, max_row_count: int) -> None:
        """Append to a partitioned working table, once per ``load``, without rewriting existing rows.

        ``max_row_count`` is an upper bound on the input size, used to choose the number of write tasks.
        Only bucketed tables have enough partitions to justify a shuffle.
        """
        table = self.table(name)
        rows = with_defaults(rows, WORKING_TABLES[name], self.run)
        table.extend(
            rows.coalesce(max_row_count // _ROWS_PER_WRITER + 1),
            load,
            regroup=table.buckets() > 1,
        )

    def replace_slices(
        self,
        name: str,
        partitions: Collection[PartitionValues],
        rows: DataFrame,
        load: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically overwrite the given partitions, such as selected years of one version in a fact table."""
        self.table(name).replace_slices(
            partitions,
            with_defaults(rows, _DECLARED_TABLES[name], self.run),
            load,
            regroup,
        )
        self._announce(name)

    def rebucket(self, name: str, num_buckets: int) -> None:
        """Rebucket each version and year of a fact table by key; aim for a few hundred MB per bucket."""
        self.table(name).rebucket(num_buckets)
        self.catalog.forget_table(_DECLARED_TABLES[name])
        self._announce(name)

    def truncate(self, name: str) -> None:
        self.table(name).truncate()
        self._announce(name)

    def new_folder(self, parent: str) -> Folder:
        """Return a unique folder for job output; folder names sort by run timestamp."""
        return (
            self.root / f"{parent}/{self.run.time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def report_path(self, name: str) -> str:
        """Return a unique path under ``reports/<name>``."""
        return self.new_folder(f"reports/{name}").path

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a Parquet report and return a DataFrame backed by the written files."""
        path = self.report_path(name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def set_aside(self, name: str, rows: DataFrame) -> int:
        """Write ``rows`` as a Parquet report and return the row count."""
        return self._report_counting(name, rows, F.count("*").alias("rows"))["rows"]

    def set_aside_by_reason(
        self, name: str, rows: DataFrame, reasons: Collection[str]
    ) -> dict[str, int]:
        """Write ``rows`` as a Parquet report and return the non-zero row counts per ``motivo`` in ``reasons``."""
        metrics = (
            F.count_if(F.col("motivo") == reason).alias(reason) for reason in reasons
        )
        return {
            reason: count
            for reason, count in self._report_counting(name, rows, *metrics).items()
            if count
        }

    def _report_counting(
        self, name: str, rows: DataFrame, *metrics: Column
    ) -> dict[str, int]:
        """Write a report and return the metrics observed during the write. Retried tasks are counted only once."""
        observation = Observation()
        rows.observe(observation, *metrics).write.parquet(self.report_path(name))
        return observation.get

    def _announce(self, name: str) -> None:
        """Refresh the table in the SQL catalog, if the warehouse is registered."""
        if name in TABLES and self.catalog.has_namespace(TABLES[name].namespace):
            self.catalog.add_table(
                TABLES[name], self.table(name), last_change_only=True
            )
