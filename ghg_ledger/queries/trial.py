"""Temporary sandbox warehouses and inboxes for queries that write data."""

import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import run_in_background, new_scratch_path
from ghg_ledger.sources.folders import restore_inbox
from ghg_ledger.sources.tables import read_table
from ghg_ledger.table_names import INBOX
from ghg_ledger.warehouse import Run, Warehouse
from ghg_ledger.warehouse.folder_tables import FolderTable


class SandboxWarehouse(Warehouse):
    """A temporary warehouse in the shared directory that reads ``borrowed`` tables directly from an extract.

    The ``copied`` tables are written in the background; accessing one blocks until its copy completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        copied: Collection[str],
        borrowed: Collection[str],
        run: Run | None,
    ):
        super().__init__(
            spark,
            new_scratch_path(spark, "warehouse"),
            run,
            prefix=f"trial_{uuid.uuid4().hex[:12]}_",
        )
        self.data_dir = data_dir
        self.borrowed = borrowed
        self._copies = {}
        for name in copied:
            copy_table = partial(
                self.table(name).replace, read_table(spark, data_dir, name)
            )
            self._copies[name] = run_in_background(spark, copy_table)

    def table(self, name: str) -> FolderTable:
        if name in self._copies:
            self._copies[name].result()
        return super().table(name)

    def read(self, name: str) -> DataFrame:
        return (
            read_table(self.spark, self.data_dir, name)
            if name in self.borrowed
            else super().read(name)
        )


def create_sandbox_warehouse(
    spark: SparkSession,
    data_dir: str,
    copied: Collection[str] = (),
    borrowed: Collection[str] = (),
    run: Run | None = None,
) -> Warehouse:
    """Create a sandbox warehouse; list tables the job modifies in ``copied`` and read-only ones in ``borrowed``."""
    return SandboxWarehouse(spark, data_dir, copied, borrowed, run)


def restore_sandbox_inbox(
    spark: SparkSession, data_dir: str, suffix: str = ""
) -> DataFrame:
    """Restore the extract's archived files, optionally filtered by suffix, to a scratch directory and read them."""
    archive = read_table(spark, data_dir, INBOX).filter(F.col("ruta").endswith(suffix))
    return restore_inbox(archive, new_scratch_path(spark, "inbox"))
