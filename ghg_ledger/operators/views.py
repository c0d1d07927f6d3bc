"""Analytical views of the fact tables (activity, reported values, coverage) and notation key decoding.

The views exclude facts with an unknown version, year, variable or category.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.functions.values import (
    notation_labels,
    unknown_notation_bits,
    value_display,
)
from ghg_ledger.vocabulary import FIRST_YEAR, INVENTORY_YEARS

# Maps each coverage bitmask (one bit per year) to its first year. Together they span the year dimension's allowed range.
_YEAR_MASKS = {"anhos": FIRST_YEAR, "anhos_tardios": FIRST_YEAR + 64}

COVERAGE_COUNTERS_DDL = (
    "nombre_version string, sector string, anho_desde int, anho_hasta int, anhos bigint, "
    "anhos_tardios bigint, valores_numericos bigint, valores_nk bigint, ultima_carga timestamp"
)


def with_version_name(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``nombre_version``, dropping facts with an unknown version."""
    return facts.join(versions.select("version_id", "nombre_version"), "version_id")


def denormalize_activity(
    facts: DataFrame, versions: DataFrame, departments: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrich activity facts with their version, category and (optional) department names."""
    return (
        with_version_name(facts.filter(in_inventory_years()), versions)
        .join(
            departments.select("departamento_id", "nombre"), "departamento_id", "left"
        )
        .join(
            categories.select("categoria_id", "codigo_ipcc", "nombre_es", "sector"),
            "categoria_id",
        )
        .selectExpr(
            "dato_actividad_id",
            "nombre_version",
            f"anho - {FIRST_YEAR - 1} AS anho_id",
            "anho",
            "nombre AS departamento",
            "codigo_ipcc",
            "nombre_es AS categoria",
            "sector",
            "tipo_dato",
            "valor",
            "unidad",
            "tier",
            "fuente",
        )
    )


def decode_values(
    values: DataFrame, versions: DataFrame, variables: DataFrame
) -> DataFrame:
    """Enrich reported values with their version name, variable attributes and payload formatted as text."""
    variable_cols = ["codigo_ipcc", "medida", "gas_codigo", "unidad"]
    return (
        with_version_name(values.filter(in_inventory_years()), versions)
        .join(variables.select("variable_etf_id", *variable_cols), "variable_etf_id")
        .select(
            "valor_etf_id",
            "nombre_version",
            "anho",
            *variable_cols,
            "valor_tipo",
            value_display().alias("valor_display"),
            "valor_numerico",
            "origen",
        )
    )


def decode_notation_keys(values: DataFrame) -> DataFrame:
    """Decode each notation key bitmask into its labels and any unknown bits."""
    mask = F.col("valor_nk")
    return values.filter("valor_tipo = 'NK'").select(
        "valor_etf_id",
        mask,
        notation_labels(mask).alias("etiquetas"),
        unknown_notation_bits(mask).alias("bits_desconocidos"),
    )


def merge_coverage(counters: DataFrame, *keys: str) -> DataFrame:
    """Merge coverage counters by ``keys``; year bitmasks are ORed so that no year is counted twice."""
    return counters.groupBy(*keys).agg(
        F.min("anho_desde").alias("anho_desde"),
        F.max("anho_hasta").alias("anho_hasta"),
        *(F.bit_or(F.zeroifnull(mask)).alias(mask) for mask in _YEAR_MASKS),
        F.sum("valores_numericos").alias("valores_numericos"),
        F.sum("valores_nk").alias("valores_nk"),
        F.max("ultima_carga").alias("ultima_carga"),
    )


def coverage_counters(
    values: DataFrame,
    versions: DataFrame,
    variables: DataFrame,
    years: Collection[int] = INVENTORY_YEARS,
) -> DataFrame:
    """Return mergeable coverage counters with version name and sector, one row per time series.

    Facts are pre-aggregated by version and variable before the catalogue join. This avoids shuffling
    the full fact table, even if the catalogue is too large to broadcast or the variable key is skewed.
    """
    row_counters = values.filter(in_inventory_years(years)).selectExpr(
        "version_id",
        "variable_etf_id",
        "anho AS anho_desde",
        "anho AS anho_hasta",
        *(
            f"if(anho BETWEEN {base_year} AND {base_year + 63}, shiftleft(1L, anho - {base_year}), 0) AS {mask}"
            for mask, base_year in _YEAR_MASKS.items()
        ),
        "int(valor_tipo <=> 'numeric') AS valores_numericos",
        "int(valor_tipo <=> 'NK') AS valores_nk",
        "cargado_en AS ultima_carga",
    )
    series_counters = with_version_name(
        merge_coverage(row_counters, "version_id", "variable_etf_id"), versions
    )
    sectors = variables.select("variable_etf_id", "sector")
    return series_counters.join(sectors, "variable_etf_id").drop(
        "version_id", "variable_etf_id"
    )


def summarize_coverage(counters: DataFrame) -> DataFrame:
    """Aggregate coverage counters by version and sector, converting the bitmasks to a distinct year count."""
    merged = merge_coverage(counters, "nombre_version", "sector")
    year_count = sum(map(F.bit_count, _YEAR_MASKS)).cast("bigint")
    return (
        merged.withColumn("anhos", year_count)
        .withColumnRenamed("anhos", "anhos_cubiertos")
        .drop(*_YEAR_MASKS)
    )


def coverage(
    values: DataFrame,
    versions: DataFrame,
    variables: DataFrame,
    years: Collection[int] = INVENTORY_YEARS,
) -> DataFrame:
    """Return year coverage, numeric and notation key counts, and the latest load time per version and sector."""
    return summarize_coverage(coverage_counters(values, versions, variables, years))
