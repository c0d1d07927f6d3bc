"""Profiling metrics and spot checks for a catalogue, before and after it is loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.functions.uids import is_malformed_uid, is_valid_uid
from ghg_ledger.operators.catalog import with_exists_flag
from ghg_ledger.vocabulary import KEY_CATEGORY_CODES, SECTORS

# Maps each catalogue load counter to the SQL predicate it counts over the classified variables.
LOAD_COUNTERS = {
    "total_insertadas": "resultado = 'loaded'",
    "filas_en_cuarentena": "en_cuarentena",
    "filas_con_error_insercion": "resultado = 'rejected'",
    "filas_con_medida_fallback": "medida_fallback",
    "con_codigo_ipcc": "NOT en_cuarentena AND codigo_ipcc IS NOT NULL",
    "node_uid_normalizados_a_null": "NOT en_cuarentena AND bad_node",
}

_SPOT_CHECK_COLUMNS = (
    "codigo_ipcc",
    "sector",
    "medida",
    "gas_codigo",
    "unidad",
    "es_editable",
)


def integrity_report(parsed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Count the parsed variables that fail each uid check; one variable can fail several."""
    uid_counts = parsed.groupBy("variable_uid").agg(
        F.count("*").alias("copies"),
        F.count_if(is_malformed_uid(F.col("node_uid"))).alias("bad_nodes"),
    )
    occurrences = F.col("copies")
    checks = {
        "null_uid": F.when(F.col("variable_uid").isNull(), occurrences),
        "invalid_uid": F.when(~is_valid_uid(F.col("variable_uid")), occurrences),
        "invalid_node_uid": F.col("bad_nodes"),
        "repeat": occurrences - 1,
        "already_loaded": F.when(F.col("stored"), occurrences),
    }
    totals = [
        F.zeroifnull(F.sum(row_count)).alias(name) for name, row_count in checks.items()
    ]
    failure_counts = with_exists_flag(uid_counts, existing).agg(*totals)
    return failure_counts.unpivot([], list(checks), "problema", "filas")


def load_counters(classified: DataFrame) -> DataFrame:
    """Return a single row of catalogue load counters for the audit log."""
    counters = [
        f"count_if({condition}) AS {name}" for name, condition in LOAD_COUNTERS.items()
    ]
    return classified.withColumn(
        "bad_node", is_malformed_uid(F.col("node_uid"))
    ).selectExpr(*counters)


def sector_counts(variables: DataFrame) -> DataFrame:
    """Count variables per sector in at most six rows; unknown sectors are grouped as ``otros``."""
    sector = F.when(F.col("sector").isin(*SECTORS), F.col("sector")).otherwise("otros")
    return variables.groupBy(sector.alias("sector")).agg(F.count("*").alias("filas"))


def parse_profile(parsed: DataFrame) -> DataFrame:
    """Return parsing metrics per sector, plus a ``total`` row that is present even for empty input."""
    counters = {
        "filas": "count(*)",
        "con_codigo_ipcc": "count(codigo_ipcc)",
        "sin_codigo_ipcc": "count_if(codigo_ipcc IS NULL)",
        "editables": "count_if(es_editable)",
        "calculadas": "count_if(es_calculada)",
        "con_fallback": "count_if(medida_fallback)",
    }
    by_sector = parsed.groupBy("sector").agg(
        *[F.expr(counter).alias(name) for name, counter in counters.items()]
    )
    return by_sector.union(
        by_sector.selectExpr(
            "'total'", *[f"coalesce(sum({name}), 0)" for name in counters]
        )
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for each string column, including nulls, in a single pass."""
    values = df.unpivot([], list(columns), "columna", "valor")
    return values.groupBy("columna", "valor").agg(F.count("*").alias("filas"))


def top_measures(variables: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most frequent measures with their rank, breaking ties by name."""
    order_by = [F.desc("filas"), "medida"]
    top = (
        variables.groupBy("medida")
        .agg(F.count("*").alias("filas"))
        .orderBy(*order_by)
        .limit(limit)
    )
    return top.withColumn("puesto", F.row_number().over(Window.orderBy(*order_by)))


def sample_coded_variables(parsed: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` parsed variables that have a category code."""
    coded = parsed.filter("codigo_ipcc IS NOT NULL").select(
        "orden", *_SPOT_CHECK_COLUMNS, "variable_uid"
    )
    return coded.orderBy("orden").limit(limit)


def sector_summary(variables: DataFrame) -> DataFrame:
    """Summarise the stored catalogue per sector."""
    return variables.groupBy("sector").agg(
        F.count("*").alias("total_vars"),
        F.count("codigo_ipcc").alias("con_codigo_ipcc"),
        F.count_if("es_editable").alias("editables"),
        F.count_if("es_calculada").alias("calculadas"),
        F.count_distinct("gas_codigo").alias("gases_distintos"),
    )


def sample_emission_variables(
    variables: DataFrame, codes: Sequence[str] = KEY_CATEGORY_CODES, limit: int = 25
) -> DataFrame:
    """Return the first ``limit`` stored emission variables for ``codes``, ordered by code, gas and uid."""
    emission_variables = variables.filter(
        "medida = 'Emissions' AND gas_codigo IS NOT NULL"
    ).filter(F.col("codigo_ipcc").isin(*codes))
    sample = emission_variables.orderBy(
        "codigo_ipcc", "gas_codigo", "variable_uid"
    ).limit(limit)
    return sample.select("variable_uid", *_SPOT_CHECK_COLUMNS)
