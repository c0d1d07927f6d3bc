"""Export annual emissions tables for manual review before a submission is uploaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ghg_ledger.execution import materialize
from ghg_ledger.operators.reporting_tables import (
    pivot_by_gas,
    aggregate_emissions_by_category,
)
from ghg_ledger.plans.auditing import Outcome, audited, warning_if
from ghg_ledger.sources.csv_files import write_csv
from ghg_ledger.table_names import VALUES, VARIABLES
from ghg_ledger.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class ReportingTables(Outcome):
    """Job outcome with the ``cells`` of all tables and the CSV output ``folder``, partitioned as ``anho=<year>``."""

    cells: DataFrame
    folder: str


@audited("reporting_tables", of_active_version=True)
def build_reporting_tables(warehouse: Warehouse) -> ReportingTables:
    """Write one table per year of the active version, sorted by IPCC code and with the same gas columns in each."""
    cells = aggregate_emissions_by_category(
        warehouse.read(VALUES), warehouse.read(VARIABLES), warehouse.active_version()
    )
    observation = Observation()
    output_dir = warehouse.report_path("reporting_tables")
    observed = cells.observe(
        observation,
        F.count("*").alias("filas"),
        F.collect_set("gas_codigo").alias("gases"),
    )
    cells = materialize(observed, "cells")
    cell_count = observation.get["filas"]
    gases = sorted(observation.get["gases"])
    write_csv(
        pivot_by_gas(cells, gases).orderBy("anho", "codigo_ipcc"), output_dir, "anho"
    )
    counters = {"carpeta": output_dir, "filas": cell_count, "gases": gases}
    return ReportingTables(
        f"{cell_count:,} celdas",
        counters,
        warning_if(not cell_count),
        cells=cells,
        folder=output_dir,
    )
