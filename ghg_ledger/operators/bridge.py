"""Map activity data to reporting variables by category code, measure and gas.

This join key is not unique in the catalogue, so the catalogue is always aggregated to one row per
key before joining. This prevents fan-out on codes with thousands of variables.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.functions.text import recode
from ghg_ledger.operators.activity import national_totals
from ghg_ledger.operators.keyed import null_safe_join, keep_first, disable_broadcast
from ghg_ledger.operators.tree import transitive_closure
from ghg_ledger.vocabulary import INVENTORY_YEARS, DATA_TYPE_MEASURES

BRIDGE_KEY = ("codigo_ipcc", "medida", "gas_codigo")
MAPPING_DDL = "codigo_ipcc string, tipo_dato string, medida string, gas_codigo string"


def _default_gas_for_sector() -> Column:
    """Return the gas under which a category's ``sector`` reports its emissions."""
    return F.expr("if(sector = 'Agricultura', 'CH4', 'CO2')")


def _candidate_variables(variables: DataFrame) -> DataFrame:
    """Count the variables per bridge key, including the variable's uid and id when there is exactly one."""
    return (
        variables.filter("codigo_ipcc IS NOT NULL")
        .groupBy(*BRIDGE_KEY)
        .agg(
            F.count("*").alias("candidatos"),
            F.expr("if(count(*) = 1, min(variable_uid), NULL) AS variable_uid"),
            F.expr("if(count(*) = 1, min(variable_etf_id), NULL) AS variable_etf_id"),
        )
    )


def find_key_collisions(variables: DataFrame) -> DataFrame:
    """Return the bridge keys that match more than one variable."""
    return (
        variables.filter("codigo_ipcc IS NOT NULL")
        .groupBy(*BRIDGE_KEY)
        .agg(
            F.count("*").alias("variables"),
            F.count_if("es_editable").alias("editables"),
            F.count_distinct("unidad").alias("unidades"),
            F.min("variable_uid").alias("primer_uid"),
        )
        .filter("variables > 1")
    )


def _resolve_mapping_targets(categories: DataFrame, mapping: DataFrame) -> DataFrame:
    """Resolve each category code and data type to a ``mapped`` struct of measure and gas by longest prefix match."""
    duplicate = (
        mapping.groupBy("codigo_ipcc", "tipo_dato").count().filter("count > 1").first()
    )
    if duplicate:
        raise ValueError(
            f"the mapping repeats code {duplicate.codigo_ipcc} for {duplicate.tipo_dato}"
        )
    codes = categories.select("codigo_ipcc").distinct()
    levels = codes.selectExpr(
        "codigo_ipcc", "explode(sequence(1, size(split(codigo_ipcc, '[.]')))) AS depth"
    )
    prefixes = levels.withColumn(
        "prefix", F.expr("substring_index(codigo_ipcc, '.', depth)")
    )
    entries = mapping.selectExpr(
        "codigo_ipcc AS prefix", "tipo_dato", "struct(medida, gas_codigo) AS mapped"
    )
    longest_matches = keep_first(
        prefixes.join(entries, "prefix"), ["codigo_ipcc", "tipo_dato"], F.desc("depth")
    )
    return longest_matches.select("codigo_ipcc", "tipo_dato", "mapped")


def map_totals_to_variables(
    facts: DataFrame,
    categories: DataFrame,
    variables: DataFrame,
    mapping: DataFrame | None = None,
    years: Collection[int] = INVENTORY_YEARS,
) -> DataFrame:
    """Return the national totals of one version's activity facts, each with its reporting variable.

    The measure is derived from the data type and the gas from the category's sector, unless overridden by
    ``mapping`` (schema ``MAPPING_DDL``). An entry matches its own code and any dot-separated subcodes. The
    longest prefix takes precedence, and entries must be unique by code and data type. ``estado`` is
    ``matched``, ``unmatched`` or ``ambiguous``; only matched totals reference a variable.
    """
    totals = national_totals(facts.filter(in_inventory_years(years)))
    keyed = totals.join(
        categories.select("categoria_id", "codigo_ipcc", "sector"), "categoria_id"
    ).withColumns(
        {
            "medida": recode(F.col("tipo_dato"), DATA_TYPE_MEASURES),
            "gas_codigo": F.when(
                F.col("tipo_dato").isin("factor_emision", "emision"),
                _default_gas_for_sector(),
            ),
        }
    )
    if mapping is None:
        candidates = _candidate_variables(
            variables.filter(F.col("medida").isin(*DATA_TYPE_MEASURES.values()))
        )
    else:
        overrides = {
            column: F.expr(f"nvl2(mapped, mapped.{column}, {column})")
            for column in ("medida", "gas_codigo")
        }
        keyed = keyed.join(
            _resolve_mapping_targets(categories, mapping),
            ["codigo_ipcc", "tipo_dato"],
            "left",
        )
        keyed = keyed.withColumns(overrides)
        candidates = _candidate_variables(variables.filter("medida IS NOT NULL"))
    return null_safe_join(keyed, candidates, BRIDGE_KEY, "left").selectExpr(
        "codigo_ipcc",
        "anho",
        "tipo_dato",
        "unidad",
        "valor",
        "medida",
        "gas_codigo",
        "coalesce(candidatos, 0) AS candidatos",
        "CASE WHEN candidatos = 1 THEN 'matched' WHEN candidatos > 1 THEN 'ambiguous' ELSE 'unmatched' END AS estado",
        "variable_uid",
        "variable_etf_id",
    )


def to_reported_values(mapped_totals: DataFrame) -> DataFrame:
    """Convert mapped totals to numeric reported values.

    A variable and year with multiple totals in different units is excluded.
    """
    return (
        mapped_totals.filter("estado = 'matched' AND valor IS NOT NULL")
        .groupBy("variable_etf_id", "variable_uid", "anho")
        .agg(F.count("*").alias("totales"), F.max("valor").alias("valor_numerico"))
        .filter("totales = 1")
        .selectExpr(
            "variable_etf_id",
            "variable_uid",
            "anho",
            "'numeric' AS valor_tipo",
            "valor_numerico",
            "int(NULL) AS valor_nk",
            "string(NULL) AS valor_dropdown",
            "string(NULL) AS descripcion",
        )
    )


def find_unreported_totals(mapped_totals: DataFrame, reported: DataFrame) -> DataFrame:
    """Return the mapped totals that produced no ``reported`` value, with the reason in ``motivo``."""
    reason = "CASE WHEN estado != 'matched' THEN estado WHEN valor IS NULL THEN 'no_value' ELSE 'several_units' END"
    keys = ["variable_etf_id", "anho"]
    with_reason = mapped_totals.withColumn("motivo", F.expr(reason))
    unit_conflicts = with_reason.filter("motivo = 'several_units'").join(
        disable_broadcast(reported), keys, "left_anti"
    )
    return with_reason.filter("motivo != 'several_units'").unionByName(unit_conflicts)


def find_nearest_reporting_level(
    categories: DataFrame, variables: DataFrame
) -> DataFrame:
    """Return each category's nearest ancestor (including itself) that has emission variables."""
    candidates = _candidate_variables(
        variables.filter("medida = 'Emissions'")
    ).withColumnRenamed("codigo_ipcc", "ancestro")
    ancestors = transitive_closure(
        categories.withColumn("gas_codigo", _default_gas_for_sector()),
        "categoria_id",
        "gas_codigo",
    )
    joined = null_safe_join(ancestors, candidates, ["ancestro", "gas_codigo"], "left")
    return keep_first(
        joined, ["categoria_id"], F.isnull("candidatos"), "distancia"
    ).selectExpr(
        "codigo_ipcc",
        "gas_codigo",
        "nvl2(candidatos, ancestro, NULL) AS codigo_reporte",
        "nvl2(candidatos, distancia, NULL) AS distancia",
        "coalesce(candidatos, 0) AS candidatos",
        "variable_uid",
    )
