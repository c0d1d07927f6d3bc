"""Reports on the audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.functions.dates import to_utc_date
from ghg_ledger.functions.json_fields import json_integer, parse_json
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.vocabulary import RUN_RESULTS

_TASK_KEY = ("etapa", "version_id", "sector", "json_id")


def _result_counts() -> list[Column]:
    return [
        F.count("*").alias("ejecuciones"),
        F.expr("count_if(resultado = 'warning') AS avisos"),
        F.expr("count_if(resultado = 'error') AS errores"),
    ]


def monthly_summary(log: DataFrame) -> DataFrame:
    """Return result counts, run durations and rows loaded or quarantined, per stage and UTC month."""
    counters = {
        "insertadas": "total_insertadas",
        "en_cuarentena": "filas_en_cuarentena",
    }
    detail_schema = (
        f"struct<{', '.join(f'{key}: variant' for key in counters.values())}>"
    )
    runs = log.withColumns(
        {
            "mes": F.date_format(to_utc_date(F.col("ejecutado_en")), "yyyy-MM"),
            "detail": parse_json(F.col("detalle"), detail_schema),
        }
    )
    return runs.groupBy("etapa", "mes").agg(
        *_result_counts(),
        F.avg("duracion_ms").alias("duracion_media_ms"),
        F.max("duracion_ms").alias("duracion_max_ms"),
        *[
            F.zeroifnull(F.sum(json_integer(F.col("detail")[key], "bigint"))).alias(
                name
            )
            for name, key in counters.items()
        ],
    )


def daily_summary(log: DataFrame) -> DataFrame:
    """Return result counts and total duration per stage and UTC day, for a batch or streaming DataFrame."""
    runs = log.filter("ejecutado_en IS NOT NULL").withColumn(
        "dia", to_utc_date(F.col("ejecutado_en"))
    )
    total_duration = F.zeroifnull(F.sum("duracion_ms")).alias("duracion_total_ms")
    return runs.groupBy("etapa", "dia").agg(*_result_counts(), total_duration)


def find_unresolved_failures(log: DataFrame) -> DataFrame:
    """Return the latest error of each task that is still failing, with the count and start time of its failures.

    A task is a stage for one version, sector and document. Runs with a null timestamp sort first.
    """
    runs = log.filter(F.col("resultado").isin(*RUN_RESULTS)).withColumn(
        "turn", F.struct("ejecutado_en", "log_id")
    )
    successes = (
        runs.filter("resultado != 'error'")
        .groupBy(*_TASK_KEY)
        .agg(F.max("turn").alias("last_success"))
    )
    errors = null_safe_join(
        runs.filter("resultado = 'error'"), successes, _TASK_KEY, "left"
    )
    unresolved = (
        errors.filter("last_success IS NULL OR turn > last_success")
        .groupBy(*_TASK_KEY)
        .agg(
            F.max("turn")["log_id"].alias("log_id"),
            F.max_by("mensaje", "turn").alias("mensaje"),
            F.count("*").alias("fallos"),
            F.min("ejecutado_en").alias("falla_desde"),
        )
    )
    return unresolved.select("log_id", *_TASK_KEY, "mensaje", "fallos", "falla_desde")
