"""Streaming queries: each replays one table from the extract through a job until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.execution import new_scratch_path, repartition_if_small
from ghg_ledger.queries.trial import create_sandbox_warehouse
from ghg_ledger.sources.folders import write_files
from ghg_ledger.sources.tables import read_table, read_tables
from ghg_ledger.streaming import jobs
from ghg_ledger.streaming.arrivals import replay_table
from ghg_ledger.streaming.sector_inbox import SectorFileIngestor
from ghg_ledger.table_names import (
    AUDIT_LOG,
    CATALOG_RECORDS,
    INBOX,
    STAGED_ACTIVITY,
    STAGED_DOCUMENTS,
    VALUES,
    VARIABLES,
    VERSIONS,
)


def _backfill(
    job_cls: type[jobs.StreamJob],
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    *static_tables: str,
) -> DataFrame:
    work_dir = new_scratch_path(spark, "stream")
    source_stream = replay_table(
        read_table(spark, data_dir, source_table).select(*job_cls.columns),
        f"{work_dir}/arrivals",
    )
    return job_cls(
        spark, work_dir, *read_tables(spark, data_dir, *static_tables)
    ).catch_up(source_stream)


def stream_sector_values_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reported values from a stream of sector documents and their corrections."""
    return _backfill(
        jobs.CurrentValuesJob, spark, data_dir, STAGED_DOCUMENTS, VARIABLES
    )


def stream_sector_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sector documents to a monitored directory, ingest each file once, and report on all files."""
    inbox = new_scratch_path(spark, "inbox")
    sector_expr = "replace(replace(url_encode(sector), '+', '%20'), '.', '%2E')"
    documents = repartition_if_small(read_table(spark, data_dir, STAGED_DOCUMENTS))
    write_files(
        documents.selectExpr(
            f"concat_ws('.', {sector_expr}, string(id), 'json') AS nombre", "contenido"
        ),
        inbox,
    )
    job = SectorFileIngestor(
        create_sandbox_warehouse(spark, data_dir, borrowed=[VARIABLES]), inbox
    )
    return job.catch_up(job.arrivals())


def stream_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the activity rows of each incoming workbook once, and return row counts per file."""
    return _backfill(jobs.WorkbookInboxJob, spark, data_dir, INBOX)


def stream_catalog_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each new catalogue variable once as records arrive."""
    return _backfill(jobs.NewVariablesJob, spark, data_dir, CATALOG_RECORDS, VARIABLES)


def stream_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per category and year from a stream of activity rows and their corrections."""
    return _backfill(jobs.ActivityTotalsJob, spark, data_dir, STAGED_ACTIVITY)


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain coverage per version and sector from a stream of reported values."""
    return _backfill(jobs.CoverageJob, spark, data_dir, VALUES, VERSIONS, VARIABLES)


def stream_audit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage runs and failures per day as audit rows arrive."""
    return _backfill(jobs.DailyAuditJob, spark, data_dir, AUDIT_LOG)
