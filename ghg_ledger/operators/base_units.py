"""Validate activity data against the reference table of data types and their base units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.table_names import ACTIVITY, STAGED_ACTIVITY

_ACTIVITY_UNIT_COLUMNS = ("tabla", "fila_id", "tipo_dato", "unidad", "categoria")


def union_activity_units(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the source table, id, ``tipo_dato``, unit and category of every staged row and stored fact."""
    staged_units = staged.select(
        F.lit(STAGED_ACTIVITY),
        "id",
        "tipo_dato_actividad",
        "unidad_actividad",
        "codigo_ipcc",
    )
    category = F.col("categoria_id").cast("string")
    fact_units = facts.select(
        F.lit(ACTIVITY), "dato_actividad_id", "tipo_dato", "unidad", category
    )
    return staged_units.union(fact_units).toDF(*_ACTIVITY_UNIT_COLUMNS)


def _most_frequent_types(activity: DataFrame, units: DataFrame) -> DataFrame:
    """Return the most frequent type per table, ``tipo_dato`` and category as ``usual``; ties go to the lowest code."""
    group_keys = ["tabla", "tipo_dato", "categoria"]
    counts = (
        activity.filter("categoria IS NOT NULL").groupBy(*group_keys, "unidad").count()
    )
    type_counts = counts.join(units, ["tipo_dato", "unidad"])
    return type_counts.groupBy(*group_keys).agg(
        F.min(F.struct(-F.col("count"), "type"))["type"].alias("usual")
    )


def find_unit_mismatches(activity: DataFrame, data_types: DataFrame) -> DataFrame:
    """Return the rows whose ``tipo_dato`` and unit match no data type, with the ``motivo`` and the expected type.

    The expected type is the only one defined for that ``tipo_dato``, or else the most frequent one for the row's
    category in the same table, if any. Strings are compared exactly, and units are not converted.
    """
    min_type = F.min(F.struct(F.col("codigo").alias("codigo_tipo"), "unidad_base"))
    units = data_types.groupBy("tipo_dato", F.col("unidad_base").alias("unidad")).agg(
        min_type.alias("type")
    )
    candidates = data_types.groupBy("tipo_dato").agg(
        F.count("*").alias("choices"), min_type.alias("first")
    )
    unmatched = activity.join(units, ["tipo_dato", "unidad"], "left_anti").join(
        candidates, "tipo_dato", "left"
    )
    joined = null_safe_join(
        unmatched,
        _most_frequent_types(activity, units),
        ["tabla", "tipo_dato", "categoria"],
        "left",
    )
    return joined.withColumn(
        "expected", F.expr("if(choices = 1, first, usual)")
    ).selectExpr(
        *_ACTIVITY_UNIT_COLUMNS[:-1],
        """CASE WHEN choices IS NULL THEN 'unknown_type'
                WHEN unidad IS NULL THEN 'no_unit'
                ELSE 'wrong_unit' END AS motivo""",
        "expected.*",
    )
