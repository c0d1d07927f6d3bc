"""Data quality indicators in four dimensions, and a scorecard that checks them against thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.functions.numbers import exact_difference, ratio, ratio_at_most
from ghg_ledger.functions.values import has_payload, submission_sector
from ghg_ledger.operators.activity import aggregate_by_geographic_level
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.operators.series import find_value_outliers, filter_numeric_values
from ghg_ledger.vocabulary import LAND_SUBMISSION

SCORE_KEY = ("indicador", "version_id", "anho", "sector")
SCORE_COUNTS = ("evaluados", "afectados")
SCORE_COLUMNS = (
    *SCORE_KEY,
    "dimension_calidad",
    *SCORE_COUNTS,
    "valor_obtenido",
    "umbral_aceptable",
    "aprobado",
)

# The quality dimension of each indicator, and the highest value that passes by default.
DIMENSIONS = {
    "pct_valores_nulos": "completitud",
    "sum_ha_vs_total": "consistencia",
    "pct_valores_atipicos": "exactitud",
    "pct_carga_tardia": "actualidad",
}
THRESHOLDS = {
    "pct_valores_nulos": 5.0,
    "sum_ha_vs_total": 0.05,
    "pct_valores_atipicos": 1.0,
    "pct_carga_tardia": 0.0,
}

_GROUP_KEY = ("version_id", "anho", "sector")


def completeness(values: DataFrame, variables: DataFrame) -> DataFrame:
    """Return the percentage of reported values without a payload, per version, year and catalogue sector."""
    return (
        values.select(
            "version_id", "anho", "variable_etf_id", has_payload().alias("reported")
        )
        .join(variables.select("variable_etf_id", "sector"), "variable_etf_id")
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("valores"), F.count_if(~F.col("reported")).alias("nulos")
        )
        .withColumn("pct_valores_nulos", F.expr("100 * nulos / valores"))
    )


def _area_gap() -> Column:
    total_columns = ("suma_departamental", "total_nacional")
    return exact_difference(F.greatest(*total_columns), F.least(*total_columns))


def area_consistency(facts: DataFrame) -> DataFrame:
    """Return the relative difference between summed departmental hectares and the national total, where both exist."""
    keys = ("version_id", "anho", "categoria_id")
    areas = facts.filter(
        "tipo_dato = 'dato_actividad' AND unidad = 'ha' AND valor IS NOT NULL"
    )
    totals = aggregate_by_geographic_level(areas, *keys).filter(
        "departamentos > 0 AND total_nacional IS NOT NULL"
    )
    relative_diff = ratio(_area_gap(), F.abs("total_nacional")).alias("sum_ha_vs_total")
    return totals.select(*keys, "suma_departamental", "total_nacional", relative_diff)


def _score_against_threshold(
    metrics: DataFrame, indicator: str, thresholds: Mapping[str, float]
) -> DataFrame:
    """Check each group's ``part / whole`` ratio against the indicator's threshold, before any rounding."""
    threshold = float({**THRESHOLDS, **thresholds}[indicator])
    numerator = F.col("part")
    denominator = F.col("whole")
    return metrics.select(
        F.lit(indicator).alias("indicador"),
        *_GROUP_KEY,
        F.lit(DIMENSIONS[indicator]).alias("dimension_calidad"),
        *(
            (
                column
                if column in metrics.columns
                else F.lit(None).cast("bigint").alias(column)
            )
            for column in SCORE_COUNTS
        ),
        ratio(numerator, denominator).alias("valor_obtenido"),
        F.lit(threshold).alias("umbral_aceptable"),
        ratio_at_most(numerator, denominator, threshold).alias("aprobado"),
    )


def _as_percentage(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("*", "100 * afectados AS part", "evaluados AS whole")


def score_completeness_and_consistency(
    values: DataFrame,
    variables: DataFrame,
    facts: DataFrame,
    categories: DataFrame,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Score null rates and area discrepancies per version, year and sector; discrepancies are weighted by area."""
    null_rates = _as_percentage(
        completeness(values, variables).selectExpr(
            *_GROUP_KEY, "valores evaluados", "nulos afectados"
        )
    )
    area_diffs = (
        area_consistency(facts)
        .join(categories.select("categoria_id", "sector"), "categoria_id")
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum(_area_gap()).alias("part"),
            F.sum(F.abs("total_nacional")).alias("whole"),
        )
    )
    return _score_against_threshold(
        null_rates, "pct_valores_nulos", thresholds
    ).unionByName(_score_against_threshold(area_diffs, "sum_ha_vs_total", thresholds))


def _count_outliers(values: DataFrame, sectors: DataFrame) -> DataFrame:
    """Count numeric values and outliers per version, year and sector; outliers are detected over the full series."""

    def count_by_group(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.join(sectors, "variable_etf_id")
            .groupBy(*_GROUP_KEY)
            .agg(F.count("*").alias(alias))
        )

    value_counts = count_by_group(filter_numeric_values(values), "evaluados")
    outlier_counts = count_by_group(find_value_outliers(values), "afectados")
    return null_safe_join(value_counts, outlier_counts, _GROUP_KEY, "left").fillna(
        {"afectados": 0}
    )


def _count_late_loads(records: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count timestamped records per group and, if the sector was ever built, those loaded after its last build."""
    builds = run_log.filter(
        "etapa = 'generate_json' AND resultado IN ('ok', 'warning')"
    )
    last_builds = builds.groupBy("version_id", "sector").agg(
        F.max("ejecutado_en").alias("built_at")
    )
    timestamped = records.filter("cargado_en IS NOT NULL").join(
        last_builds, ["version_id", "sector"], "left"
    )
    is_late = F.expr("int(cargado_en > built_at)")
    return timestamped.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("evaluados"), F.sum(is_late).alias("afectados")
    )


def score_accuracy_and_timeliness(
    values: DataFrame,
    variables: DataFrame,
    facts: DataFrame,
    versions: DataFrame,
    run_log: DataFrame,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Score the records of known versions and variables per version, year and sector, without filtering by year.

    Activity facts and the land sectors' values are grouped under ``afolu``, other values under their variable's sector,
    even if null. Accuracy is the percentage of numeric values that are outliers in their own series. Timeliness
    is the percentage of timestamped records loaded after the last successful ``generate_json`` run for exactly
    their version and sector. If there is no such run, its value and pass/fail result are null.
    """
    values, facts = (
        df.join(versions, "version_id", "left_semi") for df in (values, facts)
    )
    sector = F.coalesce(submission_sector(F.col("sector")), "sector").alias("sector")
    sectors = variables.select("variable_etf_id", sector)
    reported = values.join(sectors, "variable_etf_id").select(*_GROUP_KEY, "cargado_en")
    records = reported.union(
        facts.withColumn("sector", F.lit(LAND_SUBMISSION)).select(reported.columns)
    )
    accuracy = _score_against_threshold(
        _as_percentage(_count_outliers(values, sectors)),
        "pct_valores_atipicos",
        thresholds,
    )
    return accuracy.unionByName(
        _score_against_threshold(
            _as_percentage(_count_late_loads(records, run_log)),
            "pct_carga_tardia",
            thresholds,
        )
    )
