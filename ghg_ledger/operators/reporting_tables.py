"""Expected reporting tables for a submission: emissions by category and gas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ghg_ledger.functions.numbers import plain_digits
from ghg_ledger.functions.values import has_payload, notation_labels
from ghg_ledger.operators.series import filter_emission_variables
from ghg_ledger.operators.versions import filter_by_version

_ROW_KEY = ("anho", "codigo_ipcc")


def _code_and_prefixes(code: Column) -> Column:
    """Return a category code and its ancestors, e.g. ``3``, ``3.A`` and ``3.A.1`` for ``3.A.1.``."""
    levels = F.split(F.rtrim(code, F.lit(".")), r"\.")
    return F.transform(
        levels, lambda _, level: F.array_join(F.slice(levels, 1, level + 1), ".")
    )


def _add_up(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_ROW_KEY, "gas_codigo").agg(
        F.sum("valores").alias("valores"),
        F.sum("total_kt").alias("total_kt"),
        F.bit_or("mask").alias("mask"),
    )


def aggregate_emissions_by_category(
    values: DataFrame, variables: DataFrame, version: Row | None
) -> DataFrame:
    """Sum a version's reported emissions per year, gas and category code, and roll them up to all ancestor codes.

    ``valores`` counts the numeric values in a cell. If there are none, ``claves`` lists all the notation keys
    reported for it. Emissions are never summed across gases. Facts are pre-aggregated by their own code, so only
    the subtotals are exploded to the ancestor levels.
    """
    in_year_range = (
        F.col("anho").between(version.anho_base_desde, version.anho_base_hasta)
        if version
        else F.lit(False)
    )
    reported = filter_by_version(values, version).filter(
        in_year_range & F.col("valor_tipo").isin("numeric", "NK") & has_payload()
    )
    facts = reported.join(
        filter_emission_variables(variables).filter("codigo_ipcc IS NOT NULL"),
        "variable_etf_id",
    )
    measures = facts.selectExpr(
        *_ROW_KEY,
        "gas_codigo",
        "int(valor_tipo = 'numeric') AS valores",
        "if(valor_tipo = 'numeric', valor_numerico, NULL) AS total_kt",
        "if(valor_tipo = 'NK', valor_nk, NULL) AS mask",
    )
    cells = _add_up(
        _add_up(measures).withColumn(
            "codigo_ipcc", F.explode(_code_and_prefixes(F.col("codigo_ipcc")))
        )
    )
    return cells.withColumn(
        "claves", F.when(F.col("valores") == 0, notation_labels(F.col("mask")))
    ).drop("mask")


def pivot_by_gas(cells: DataFrame, gases: Sequence[str]) -> DataFrame:
    """Pivot to one row per year and code and one column per gas, showing the total or else the notation keys.

    Column names are case-insensitive, so colliding gas names are suffixed with underscores.
    """
    display_value = F.coalesce(plain_digits(F.col("total_kt")), "claves")
    column_names = list(_ROW_KEY)
    for column_name in gases:
        while column_name.lower() in map(str.lower, column_names):
            column_name += "_"
        column_names.append(column_name)
    gas_index = F.array_position(
        F.lit(list(gases)).cast("array<string>"), F.col("gas_codigo")
    )
    pivoted = (
        cells.withColumn("gas", gas_index)
        .groupBy(*_ROW_KEY)
        .pivot("gas", list(range(1, len(gases) + 1)))
    )
    return pivoted.agg(F.max(display_value)).toDF(*column_names)
