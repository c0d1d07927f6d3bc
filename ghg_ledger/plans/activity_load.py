"""Load activity data from workbooks into staging, and from staging into the fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import run_concurrently, checkpoint_to_shared_dir
from ghg_ledger.operators.activity import (
    REJECT_REASONS,
    aggregate_facts,
    get_rejected_rows,
    validate_activity,
)
from ghg_ledger.operators.numbering import with_row_number
from ghg_ledger.operators.versions import filter_by_version
from ghg_ledger.plans.auditing import Outcome, audited, warning_if
from ghg_ledger.plans.tables import prepare_updates, upsert_facts
from ghg_ledger.schemas import ACTIVITY_KEY
from ghg_ledger.sources.workbooks import (
    ACTIVITY_SHEET,
    Sheet,
    scan_workbooks,
    sheet_rows,
    workbook_status,
)
from ghg_ledger.table_names import ACTIVITY, CATEGORIES, DEPARTMENTS
from ghg_ledger.vocabulary import LAND_SUBMISSION
from ghg_ledger.warehouse import Warehouse


def stage_sheet(warehouse: Warehouse, files: DataFrame, sheet: Sheet) -> DataFrame:
    """Stage the valid rows of ``sheet`` from every workbook and return the workbook scan.

    Ids are assigned in file and row order. Invalid rows and unreadable workbooks are reported separately.
    Staging is idempotent within a run, so a restart adds no duplicates.
    """
    scan = checkpoint_to_shared_dir(scan_workbooks(files, sheet))
    rows = sheet_rows(scan)

    def stage_valid_rows() -> None:
        fingerprint = rows.selectExpr("bit_xor(xxhash64(*))").first()[0]
        first_id = warehouse.next_id(sheet.staging_table)
        numbered = with_row_number(
            rows.filter("motivo IS NULL"), ["archivo_origen", "fila"], "id", first_id
        )
        warehouse.append(
            sheet.staging_table,
            numbered,
            load=f"{warehouse.run.batch_id}.{fingerprint}",
        )

    run_concurrently(
        warehouse.spark,
        stage_valid_rows,
        lambda: warehouse.report(
            f"{sheet.staging_table}_faults", rows.filter("motivo IS NOT NULL")
        ),
        lambda: warehouse.report(
            "workbooks_unreadable",
            workbook_status(scan).filter("NOT legible").select("ruta"),
        ),
    )
    return scan


def _load_facts(warehouse: Warehouse, staged: DataFrame) -> Outcome:
    version = warehouse.active_version()
    validated = validate_activity(
        staged,
        warehouse.read(DEPARTMENTS),
        warehouse.read(CATEGORIES),
        warehouse.years(),
    )
    # Reset the source and splice method, since they describe the overwritten value rather than the new one.
    null_cols = {
        column: F.lit(None).cast("string") for column in ("fuente", "metodo_empalme")
    }
    updates = prepare_updates(
        aggregate_facts(validated).drop("fact").withColumns(null_cols), "motivo IS NULL"
    )

    def report_rejects() -> dict[str, int]:
        rejects = get_rejected_rows(validated, updates.held_back)
        return warehouse.set_aside_by_reason(
            "activity_rejects", rejects, REJECT_REASONS
        )

    upserted_count, reject_counts = run_concurrently(
        warehouse.spark,
        lambda: upsert_facts(warehouse, ACTIVITY, version, updates, ACTIVITY_KEY),
        report_rejects,
    )
    counters = {
        "total_insertadas": upserted_count,
        "filas_con_error_insercion": sum(reject_counts.values()),
        "por_motivo": reject_counts,
        "filas": filter_by_version(warehouse.read(ACTIVITY), version).count(),
    }
    error_reasons = reject_counts.keys() - {"superseded"}
    return Outcome(
        f"{upserted_count:,} datos de actividad cargados",
        counters,
        warning_if(error_reasons or not upserted_count),
    )


@audited("transform", LAND_SUBMISSION, of_active_version=True)
def load_activity_facts(
    warehouse: Warehouse, staged: DataFrame | None = None
) -> Outcome:
    """Transform staged rows (by default the whole staging table) into facts and upsert them into the active version."""
    return _load_facts(
        warehouse,
        warehouse.read(ACTIVITY_SHEET.staging_table) if staged is None else staged,
    )


@audited("ingest_excel", LAND_SUBMISSION, of_active_version=True)
def load_workbooks(
    warehouse: Warehouse, files: DataFrame, sheet: Sheet = ACTIVITY_SHEET
) -> Outcome:
    """Stage the activity sheets in ``files`` as one batch and load only that batch into the fact table."""
    scan = stage_sheet(warehouse, files, sheet)
    batch = warehouse.read(sheet.staging_table).filter(
        F.col("id_lote_carga") == warehouse.run.batch_id
    )
    error_summary = scan.selectExpr(
        "count_if(NOT legible) AS archivos_ilegibles",
        "count(motivo) AS filas_en_cuarentena",
    )
    outcome, error_counts = run_concurrently(
        warehouse.spark, lambda: _load_facts(warehouse, batch), error_summary.first
    )
    result = "warning" if any(error_counts) else outcome.result
    return replace(
        outcome, counters={**outcome.counters, **error_counts.asDict()}, result=result
    )
