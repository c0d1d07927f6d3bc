"""Validate staged municipal activity rows and aggregate them into departmental facts and national totals."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import materialize
from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.functions.text import is_blank
from ghg_ledger.operators.departments import with_department_id
from ghg_ledger.operators.key_filter import join_sparse, split_repeated
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.schemas import ACTIVITY_KEY
from ghg_ledger.vocabulary import INVENTORY_YEARS

# The staging columns that populate the fact table's required columns.
REQUIRED_STAGING_COLUMNS = (
    "anho",
    "codigo_ipcc",
    "tipo_dato_actividad",
    "unidad_actividad",
)
# All reject reasons for staged rows, in evaluation order.
REJECT_REASONS = (
    "bad_year",
    "unknown_department",
    "unknown_category",
    "no_type_or_unit",
    "superseded",
    "mixed_units",
    "factor_conflict",
)

# Deduplication key: a municipality contributes at most one row to a fact.
MUNICIPALITY_KEY = (*ACTIVITY_KEY, "municipio")


def resolve_dimensions(
    staged: DataFrame,
    departments: DataFrame,
    categories: DataFrame,
    years: Collection[int],
) -> DataFrame:
    """Map staged rows to the fact table's columns, with the first failed row-level check as ``motivo``."""
    category_ids = categories.groupBy("codigo_ipcc").agg(
        F.min("categoria_id").alias("categoria_id")
    )
    with_department = with_department_id(staged, departments).withColumn(
        "codigo_ipcc", F.trim("codigo_ipcc")
    )
    reject_reason = (
        F.when(~in_inventory_years(years), "bad_year")
        .when(
            F.col("departamento_id").isNull() & ~is_blank(F.col("departamento")),
            "unknown_department",
        )
        .when(F.col("categoria_id").isNull(), "unknown_category")
        .when(
            is_blank(F.col("tipo_dato_actividad"))
            | is_blank(F.col("unidad_actividad")),
            "no_type_or_unit",
        )
    )
    return (
        null_safe_join(with_department, category_ids, ["codigo_ipcc"], "left")
        .withColumn("motivo", reject_reason)
        .withColumnsRenamed(
            {
                "tipo_dato_actividad": "tipo_dato",
                "dato_actividad": "valor",
                "unidad_actividad": "unidad",
                "tier1_2": "tier",
            }
        )
        .select(
            "id",
            "motivo",
            *ACTIVITY_KEY,
            "municipio",
            "valor",
            "unidad",
            "tier",
            "id_lote_carga",
        )
    )


def validate_activity(
    staged: DataFrame,
    departments: DataFrame,
    categories: DataFrame,
    years: Collection[int] = INVENTORY_YEARS,
) -> DataFrame:
    """Map staged rows to the fact table's columns, setting ``motivo`` on invalid or superseded rows.

    A valid row has an inventory year, a known department (blank means national), a known category, a type
    and a unit. Among a municipality's valid rows for one fact, the highest id supersedes the others.
    ``staged`` is read once, and only rows with duplicate keys are compared.
    """
    return mark_superseded(
        materialize(
            resolve_dimensions(staged, departments, categories, years), "activity-rows"
        )
    )


def mark_superseded(resolved: DataFrame) -> DataFrame:
    """Mark all but the highest-id valid row per ``MUNICIPALITY_KEY`` as superseded. Expects materialized input."""
    duplicates, unique = split_repeated(resolved, MUNICIPALITY_KEY)
    latest_ids = (
        duplicates.filter("motivo IS NULL")
        .groupBy(*MUNICIPALITY_KEY)
        .agg(F.max("id").alias("last_id"))
    )
    reason = F.coalesce("motivo", F.expr("if(id < last_id, 'superseded', NULL)"))
    marked = (
        null_safe_join(duplicates, latest_ids, MUNICIPALITY_KEY, "left")
        .withColumn("motivo", reason)
        .drop("municipio", "last_id")
    )
    return unique.drop("municipio").union(materialize(marked, "resent-rows"))


def fact_key_struct() -> Column:
    """Return ``ACTIVITY_KEY`` as the struct ``fact``, a null-safe join key that lets a join reuse a shuffle on it."""
    return F.struct(*reversed(ACTIVITY_KEY)).alias("fact")


def aggregate_facts(validated: DataFrame) -> DataFrame:
    """Aggregate valid rows into one fact per key, setting ``motivo`` if the rows conflict.

    Values are summed over municipalities and must share a unit; emission factors are not summed and must be equal.
    The key is returned both as separate columns and as :func:`fact_key_struct`.
    """
    valid = validated.filter("motivo IS NULL").select("*", fact_key_struct())
    aggregated = valid.groupBy("fact").agg(
        F.expr(
            "coalesce(sum(valor) FILTER (WHERE tipo_dato != 'factor_emision'), max(valor)) AS valor"
        ),
        F.expr("max(unidad) AS unidad"),
        F.expr("max_by(tier, id) AS tier"),
        F.expr("max_by(id_lote_carga, id) AS id_lote_carga"),
        F.expr("""CASE WHEN min(unidad) != max(unidad) THEN 'mixed_units'
                    WHEN fact.tipo_dato = 'factor_emision' AND min(valor) != max(valor) THEN 'factor_conflict'
               END AS motivo"""),
    )
    return aggregated.select(*(f"fact.{column}" for column in ACTIVITY_KEY), "*")


def get_rejected_rows(validated: DataFrame, aggregated: DataFrame) -> DataFrame:
    """Return ``id`` and ``motivo`` for each staged row that is invalid, superseded or in a conflicting group."""
    conflicts = aggregated.filter("motivo IS NOT NULL").selectExpr(
        *ACTIVITY_KEY, "motivo AS contradiction"
    )
    joined = join_sparse(validated, conflicts, ACTIVITY_KEY, "left")
    return joined.selectExpr("id", "coalesce(motivo, contradiction) AS motivo").filter(
        "motivo IS NOT NULL"
    )


def aggregate_by_geographic_level(facts: DataFrame, *keys: str) -> DataFrame:
    """Return the latest national value and the sum and count of departmental values, grouped by ``keys``."""
    return facts.groupBy(*keys).agg(
        F.expr(
            "max_by(valor, dato_actividad_id) FILTER (WHERE departamento_id IS NULL AND valor IS NOT NULL)"
        ).alias("total_nacional"),
        F.expr(
            "sum(valor) FILTER (WHERE departamento_id IS NOT NULL AND tipo_dato != 'factor_emision')"
        ).alias("suma_departamental"),
        F.expr("count(valor) FILTER (WHERE departamento_id IS NOT NULL)").alias(
            "departamentos"
        ),
    )


def national_totals(facts: DataFrame) -> DataFrame:
    """Return one national value per version, year, category, type and unit.

    A reported national value takes precedence over the departmental sum, and emission factors are never summed.
    ``metodo`` records which method was used.
    """
    keys = ("version_id", "anho", "categoria_id", "tipo_dato", "unidad")
    return aggregate_by_geographic_level(facts, *keys).selectExpr(
        *keys,
        "coalesce(total_nacional, suma_departamental) AS valor",
        """CASE WHEN total_nacional IS NOT NULL THEN 'national'
                WHEN suma_departamental IS NOT NULL THEN 'summed'
                ELSE 'none' END AS metodo""",
        "departamentos",
    )


def summarize_batch_lineage(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staging counts, fact counts and lineage status of each load batch."""
    staging_stats = (
        staged.filter("id_lote_carga IS NOT NULL")
        .groupBy("id_lote_carga")
        .agg(
            F.count("*").alias("filas_staging"),
            F.count_distinct("archivo_origen").alias("archivos"),
            F.min("cargado_en").alias("primera_carga"),
        )
    )
    fact_stats = (
        facts.filter("id_lote_carga IS NOT NULL")
        .groupBy("id_lote_carga")
        .agg(
            F.count("*").alias("hechos"),
            F.count_distinct("version_id").alias("versiones"),
        )
    )
    status = F.expr(
        "CASE WHEN hechos IS NULL THEN 'staged_only' WHEN filas_staging IS NULL THEN 'facts_only' ELSE 'traced' END"
    )
    return (
        staging_stats.join(fact_stats, "id_lote_carga", "full")
        .withColumn("estado", status)
        .fillna(0)
    )
