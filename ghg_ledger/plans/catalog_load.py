"""Load the variable catalogue: full load of the land sectors, incremental load of the others, and release upgrades."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import run_concurrently, checkpoint_to_shared_dir
from ghg_ledger.operators.catalog import (
    PARSED_COLUMNS,
    build_dimension_rows,
    parse_variables,
    classify_variables,
    upsert_dimension,
)
from ghg_ledger.operators.catalog_profile import load_counters, sector_counts
from ghg_ledger.plans.auditing import Outcome, audited, log_outcome, warning_if
from ghg_ledger.plans.tables import reload_dimension, require_empty
from ghg_ledger.sources.catalog_files import (
    read_catalogs,
    records_from_files,
    find_unreadable_catalogs,
)
from ghg_ledger.sources.csv_files import write_csv
from ghg_ledger.table_names import VALUES, VARIABLES
from ghg_ledger.vocabulary import LAND_SECTORS, OTHER_SECTORS, RELEASE
from ghg_ledger.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadConfig:
    """Catalogue load settings: audit stage name, message template, sectors and whether to keep existing variables."""

    stage: str
    message: str
    sectors: tuple[str, ...]
    keeps_stored: bool

    def screen(
        self,
        records: DataFrame,
        existing: DataFrame | None = None,
        release: str = RELEASE,
    ) -> DataFrame:
        parsed = parse_variables(records, self.sectors, release)
        return checkpoint_to_shared_dir(
            classify_variables(parsed, existing if self.keeps_stored else None)
        )

    def outcome(
        self,
        counters: Mapping[str, int],
        counts_by_sector: Mapping[str, int],
        release: str,
    ) -> Outcome:
        """Build the job outcome from the load counters and the resulting dimension's row counts by sector.

        The valid count includes rejected records, so any reject causes a mismatch with the stored count.
        """
        loaded_count = counters["total_insertadas"]
        rejected_count = counters["filas_con_error_insercion"]
        stored_count = (
            loaded_count if self.keeps_stored else sum(counts_by_sector.values())
        )
        valid_count = loaded_count + rejected_count
        if stored_count != valid_count:
            logger.warning(
                "%s: %d records are valid, but %d are stored",
                self.stage,
                valid_count,
                stored_count,
            )
        detail = {
            "metadata_ver": release,
            **counters,
            "conteo_coincide": stored_count == valid_count,
            # Rows are validated before a single write, so batches are never retried.
            "batches_con_retry": 0,
            **{sector: counts_by_sector.get(sector, 0) for sector in self.sectors},
            "por_sector": dict(sorted(counts_by_sector.items())),
            "filas": sum(counts_by_sector.values()),
        }
        return Outcome(
            self.message.format(loaded_count), detail, warning_if(rejected_count)
        )


# These stage names and messages identify the two loads in the audit log.
FULL_LOAD = LoadConfig(
    "ETL_02_dim_variables_etf",
    "dim_variables_etf poblada: {:,} variables AFOLU cargadas",
    LAND_SECTORS,
    keeps_stored=False,
)
INCREMENTAL_LOAD = LoadConfig(
    "ETL_02b_dim_variables_etf_otros_sectores",
    "dim_variables_etf ampliada con Energy/IPPU/Waste: {:,} variables cargadas",
    OTHER_SECTORS,
    keeps_stored=True,
)


def report_unreadable(warehouse: Warehouse, catalogs: DataFrame) -> int:
    """Report unreadable catalogue files and return their count."""
    return warehouse.set_aside("catalog_unreadable", find_unreadable_catalogs(catalogs))


def _write_quarantined_and_rejected(
    warehouse: Warehouse, classified: DataFrame
) -> dict[str, int]:
    """Write any quarantined and rejected records to CSV and return the load counters."""
    counters = load_counters(classified).collect()[0].asDict()
    if counters["filas_en_cuarentena"]:
        quarantined = classified.filter("en_cuarentena").select(
            *PARSED_COLUMNS, F.col("resultado").alias("motivo")
        )
        write_csv(quarantined, warehouse.report_path("catalog_quarantine"))
    if counters["filas_con_error_insercion"]:
        error_expr = "concat('variable_uid ', uid_canonico, ' is not unique') AS error"
        rejected = classified.filter("resultado = 'rejected'").selectExpr(
            "variable_uid", "nombre_completo", error_expr
        )
        write_csv(rejected, warehouse.report_path("catalog_rejects"))
    return counters


def _collect_sector_counts(variables: DataFrame) -> dict[str, int]:
    return dict(sector_counts(variables).collect())


@audited(FULL_LOAD.stage)
def load_land_variables(
    warehouse: Warehouse, files: DataFrame, replace: bool = False
) -> Outcome:
    """Run a full load of the variable dimension from the agriculture and land-use variables in ``files``.

    Overwriting a non-empty dimension requires ``replace``, which also truncates the reported
    values. Valid records are backed up to CSV as they were written.
    """
    if not replace:
        require_empty(warehouse, VARIABLES)
    catalogs = read_catalogs(files)
    classified = FULL_LOAD.screen(
        records_from_files(catalogs), release=warehouse.run.release
    )
    valid = classified.filter("NOT en_cuarentena").select(*PARSED_COLUMNS)
    unreadable_count, counters, _, variables = run_concurrently(
        warehouse.spark,
        lambda: report_unreadable(warehouse, catalogs),
        lambda: _write_quarantined_and_rejected(warehouse, classified),
        lambda: write_csv(valid, warehouse.report_path("catalog_backup")),
        lambda: build_dimension_rows(classified),
    )
    reload_dimension(warehouse, VARIABLES, variables, replace)
    counts_by_sector = _collect_sector_counts(warehouse.read(VARIABLES))
    return FULL_LOAD.outcome(
        counters | {"archivos_ilegibles": unreadable_count},
        counts_by_sector,
        warehouse.run.release,
    )


@audited(INCREMENTAL_LOAD.stage)
def add_other_variables(warehouse: Warehouse, files: DataFrame) -> Outcome:
    """Append the energy, industry and waste variables in ``files`` that are not already in the dimension."""
    catalogs = read_catalogs(files)
    classified = INCREMENTAL_LOAD.screen(
        records_from_files(catalogs), warehouse.read(VARIABLES), warehouse.run.release
    )
    unreadable_count, counters, variables = run_concurrently(
        warehouse.spark,
        lambda: report_unreadable(warehouse, catalogs),
        lambda: _write_quarantined_and_rejected(warehouse, classified),
        lambda: build_dimension_rows(classified, warehouse.next_id(VARIABLES)),
    )
    if counters["total_insertadas"]:
        warehouse.append(VARIABLES, variables)
    counts_by_sector = _collect_sector_counts(warehouse.read(VARIABLES))
    return INCREMENTAL_LOAD.outcome(
        counters | {"archivos_ilegibles": unreadable_count},
        counts_by_sector,
        warehouse.run.release,
    )


def audit_loads(warehouse: Warehouse, records: DataFrame, existing: DataFrame) -> None:
    """Dry-run a full and an incremental load of ``records``, writing audit rows without modifying the dimension."""

    def dry_run(config: LoadConfig) -> tuple[Outcome, float]:
        start_time = time.monotonic()
        classified = config.screen(records, existing)
        loaded = classified.filter("resultado = 'loaded'").select("sector")
        dimension_rows = (
            loaded.union(existing.select("sector")) if config.keeps_stored else loaded
        )
        counters = load_counters(classified).collect()[0].asDict()
        return (
            config.outcome(
                counters, _collect_sector_counts(dimension_rows), warehouse.run.release
            ),
            time.monotonic() - start_time,
        )

    full, incremental = run_concurrently(
        warehouse.spark, lambda: dry_run(FULL_LOAD), lambda: dry_run(INCREMENTAL_LOAD)
    )
    log_outcome(warehouse, FULL_LOAD.stage, *full)
    log_outcome(warehouse, INCREMENTAL_LOAD.stage, *incremental)


@dataclass(frozen=True, kw_only=True)
class UpgradeResult(Outcome):
    """Upgrade outcome; ``changes`` holds each variable's id, change type (``cambio``) and reported value count."""

    changes: DataFrame


@audited("load_catalog")
def upgrade_catalog(warehouse: Warehouse, records: DataFrame) -> UpgradeResult:
    """Upgrade the catalogue to the run's release in a single write, preserving variable ids and reported values.

    Records are deduplicated by canonical uid, keeping the first. Those with a null, invalid or duplicate
    uid are reported.
    """
    classified = checkpoint_to_shared_dir(
        classify_variables(parse_variables(records, release=warehouse.run.release))
    )
    upgraded = checkpoint_to_shared_dir(
        upsert_dimension(
            classified, warehouse.read(VARIABLES), warehouse.next_id(VARIABLES)
        )
    )
    reason_expr = "if(resultado = 'rejected', 'repeat', resultado) AS motivo"
    skipped = classified.filter("resultado != 'loaded'").selectExpr(
        "orden", *PARSED_COLUMNS, reason_expr
    )
    value_counts = warehouse.read(VALUES).groupBy("variable_etf_id").count()
    changes = upgraded.join(value_counts, "variable_etf_id", "left").selectExpr(
        "variable_etf_id",
        "cambio",
        "if(cambio = 'added', 0, coalesce(count, 0)) AS valores",
    )
    changes, skipped_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("catalog_upgrade", changes),
        lambda: warehouse.set_aside("catalog_upgrade_unused", skipped),
    )
    warehouse.replace(VARIABLES, upgraded)
    change_counts = dict(sorted(changes.groupBy("cambio").count().collect()))
    counters = {
        "metadata_ver": warehouse.run.release,
        "total_insertadas": change_counts.get("added", 0),
        "filas_en_cuarentena": skipped_count,
        "por_cambio": change_counts,
        "filas": sum(change_counts.values()),
    }
    return UpgradeResult(
        f"catálogo actualizado a la versión {warehouse.run.release}",
        counters,
        changes=changes,
    )
