"""Compute and store data quality scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.operators.quality import (
    SCORE_KEY,
    THRESHOLDS,
    score_accuracy_and_timeliness,
    score_completeness_and_consistency,
)
from ghg_ledger.operators.upsert import upsert
from ghg_ledger.plans.auditing import Outcome, audited, warning_if
from ghg_ledger.table_names import (
    ACTIVITY,
    AUDIT_LOG,
    CATEGORIES,
    CONTROLS,
    VALUES,
    VARIABLES,
    VERSIONS,
)
from ghg_ledger.warehouse import Warehouse


def upsert_scores(warehouse: Warehouse, scores: DataFrame) -> None:
    """Upsert scores into the quality-control table, preserving the ids of existing rows."""
    updates = checkpoint_to_shared_dir(
        scores.withColumn("evaluado_en", F.lit(warehouse.run.time))
    )
    existing = warehouse.read(CONTROLS)
    warehouse.replace(
        CONTROLS,
        upsert(existing, updates, SCORE_KEY, "control_id", warehouse.next_id(CONTROLS)),
    )


@audited("quality_control")
def score_warehouse(
    warehouse: Warehouse, thresholds: Mapping[str, float] = THRESHOLDS
) -> Outcome:
    """Evaluate all four data quality indicators on the stored facts and record the results."""
    inputs = [warehouse.read(name) for name in (VALUES, VARIABLES, ACTIVITY)]
    completeness_consistency = score_completeness_and_consistency(
        *inputs, warehouse.read(CATEGORIES), thresholds
    )
    accuracy_timeliness = score_accuracy_and_timeliness(
        *inputs, warehouse.read(VERSIONS), warehouse.read(AUDIT_LOG), thresholds
    )
    upsert_scores(warehouse, completeness_consistency.unionByName(accuracy_timeliness))
    total, failed = (
        warehouse.read(CONTROLS)
        .selectExpr("count(*)", "count_if(NOT aprobado)")
        .first()
    )
    return Outcome(
        f"{failed:,} de {total:,} controles no aprobados",
        {"filas": total, "no_aprobados": failed},
        warning_if(failed),
    )
