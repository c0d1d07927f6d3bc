"""Entry point for the end-to-end inventory pipeline, resumable after an interruption."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.plans.activity_load import load_activity_facts
from ghg_ledger.plans.auditing import Outcome
from ghg_ledger.plans.catalog_load import add_other_variables
from ghg_ledger.plans.setup import create_warehouse, verify_warehouse
from ghg_ledger.plans.submissions import build_land_submission, merge_submissions
from ghg_ledger.plans.values_load import load_sector_values
from ghg_ledger.schemas import TABLES
from ghg_ledger.sources.tables import (
    has_table,
    create_literal_df,
    read_table,
    read_tables,
)
from ghg_ledger.table_names import AUDIT_LOG, INBOX, STAGED_DOCUMENTS
from ghg_ledger.warehouse import Warehouse


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its job and the input tables (``deliveries``) it reads from the extract."""

    job: Callable[..., Outcome]
    deliveries: tuple[str, ...] = ()


STAGES = {
    "catalog_incremental_load": Stage(add_other_variables, (INBOX,)),
    "sector_values_load": Stage(load_sector_values, (STAGED_DOCUMENTS,)),
    "activity_facts_load": Stage(load_activity_facts),
    "afolu_submission_build": Stage(build_land_submission),
    "unified_submission_merge": Stage(merge_submissions),
}


def get_run_progress(warehouse: Warehouse) -> DataFrame:
    """Return each stage's position, latest row count and number of completions in the current run."""
    stages = [
        (name, position, stage.job.__name__)
        for position, (name, stage) in enumerate(STAGES.items(), 1)
    ]
    completions = (
        warehouse.read(AUDIT_LOG)
        .filter("resultado != 'error'")
        .filter(F.get_json_object("detalle", "$.ejecucion") == warehouse.run.name)
        .groupBy(F.get_json_object("detalle", "$.trabajo").alias("trabajo"))
        .agg(
            F.expr(
                "bigint(max_by(get_json_object(detalle, '$.filas'), log_id)) AS filas"
            ),
            F.count("*").alias("terminada"),
        )
    )
    planned_stages = create_literal_df(
        warehouse.spark, stages, "etapa string, orden int, trabajo string"
    )
    return (
        planned_stages.join(completions, "trabajo", "left")
        .drop("trabajo")
        .fillna({"terminada": 0})
    )


def run_inventory(
    warehouse: Warehouse, data_dir: str, stages: Collection[str] = tuple(STAGES)
) -> None:
    """Create and verify the warehouse, then run the selected stages that this run has not yet completed.

    New tables are seeded from the extract in ``data_dir``, except for the audit tables, which
    start empty. Stages run in a fixed order. A stage failure is logged as an error and aborts
    the pipeline. To resume, call this again with a warehouse that has the same run name.
    """
    if unknown_stages := set(stages) - STAGES.keys():
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
    spark = warehouse.spark
    seed_tables = [
        name
        for name, table in TABLES.items()
        if table.namespace != "auditoria" and has_table(spark, data_dir, name)
    ]
    create_warehouse(
        warehouse, {name: read_table(spark, data_dir, name) for name in seed_tables}
    )
    verify_warehouse(warehouse)

    completed_stages = {
        row.etapa
        for row in get_run_progress(warehouse).filter("terminada > 0").collect()
    }
    for name, stage in STAGES.items():
        if name in stages and name not in completed_stages:
            stage.job(warehouse, *read_tables(spark, data_dir, *stage.deliveries))
