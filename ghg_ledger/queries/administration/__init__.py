"""Warehouse administration queries: setup, pipeline runs, versions and the audit log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.operators import audit
from ghg_ledger.plans import inventory_run
from ghg_ledger.queries.trial import restore_sandbox_inbox, create_sandbox_warehouse
from ghg_ledger.sources.sector_json import VALUE_COLUMNS
from ghg_ledger.sources.tables import read_table
from ghg_ledger.table_names import (
    AUDIT_LOG,
    DEPARTMENTS,
    STAGED_DOCUMENTS,
    VALUES,
    VARIABLES,
    VERSIONS,
)
from ghg_ledger.warehouse import Run, Warehouse


def inventory_run_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first two inventory stages, resume the run to completion, and return its progress."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    inventory_run.run_inventory(
        warehouse, data_dir, stages=list(inventory_run.STAGES)[:2]
    )
    reopened = Warehouse(
        spark, warehouse.root.path, Run(warehouse.run.name), warehouse.catalog.prefix
    )
    inventory_run.run_inventory(reopened, data_dir)
    return inventory_run.get_run_progress(reopened)


def audit_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit log per stage and month."""
    return audit.monthly_summary(read_table(spark, data_dir, AUDIT_LOG))


def audit_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed stage runs with no subsequent successful run."""
    return audit.find_unresolved_failures(read_table(spark, data_dir, AUDIT_LOG))
