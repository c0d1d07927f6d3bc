"""Approximate profiling of staged activity rows using mergeable sketches, whose size does not grow with row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.operators.numbering import rank_within
from ghg_ledger.schemas import DECIMAL

PROFILED_COLUMNS = (
    "departamento",
    "municipio",
    "categoria_nivel1",
    "codigo_ipcc",
    "unidad_actividad",
)

# 2**14 HyperLogLog buckets have a standard error of 0.8%.
_HLL_BITS = 14
# Quantile rank error is at most 1/1000 of a group's row count; frequency error is lower still.
_QUANTILE_ACCURACY = 1000
_TRACKED_VALUES = 10_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_KEY = ("codigo_ipcc", "tipo_dato_actividad", "unidad_actividad")


def estimate_distinct_coverage(staged: DataFrame) -> DataFrame:
    """Estimate distinct counts of municipalities and categories per inventory year and in ``total``."""
    # Hash the values so that empty strings, which the sketch would skip, are counted.
    hash_exprs = {
        "municipios": "if(departamento IS NULL OR municipio IS NULL, NULL, xxhash64(departamento, municipio))",
        "categorias": "if(codigo_ipcc IS NULL, NULL, xxhash64(codigo_ipcc))",
    }
    sketches = [
        F.hll_sketch_agg(F.expr(hash_expr), _HLL_BITS).alias(name)
        for name, hash_expr in hash_exprs.items()
    ]
    yearly_sketches = (
        staged.filter(in_inventory_years())
        .groupBy("anho")
        .agg(F.count("*").alias("filas"), *sketches)
    )
    total = yearly_sketches.selectExpr(
        "'total'",
        "coalesce(sum(filas), 0)",
        *[f"hll_union_agg({name})" for name in hash_exprs],
    )
    periods = yearly_sketches.selectExpr(
        "string(anho) AS periodo", "filas", *hash_exprs
    ).union(total)
    return periods.withColumns(
        {name: F.hll_sketch_estimate(name) for name in hash_exprs}
    )


def _exact_quantiles(values: DataFrame) -> DataFrame:
    """Compute each group's exact quantiles using a distributed sort."""
    ranked = rank_within(values, _QUANTILE_KEY, ["dato_actividad", "id"])
    quantile_aggs = [
        F.expr(
            f"max(dato_actividad) FILTER (WHERE position = ceil({probability} * group_size)) AS {name}"
        )
        for name, probability in _QUANTILES.items()
    ]
    return ranked.groupBy(*_QUANTILE_KEY).agg(*quantile_aggs)


def estimate_value_quantiles(staged: DataFrame) -> DataFrame:
    """Return the minimum, maximum and approximate 5%, 50% and 95% quantiles per category, type and unit.

    Each quantile is an actual value from its group at full precision. The sketch stores doubles, so the
    rare group with a value that would lose precision as a double falls back to exact ranking.
    """
    value = F.col("dato_actividad")
    values = staged.select("id", *_QUANTILE_KEY, "dato_actividad").dropna()
    group_stats = checkpoint_to_shared_dir(
        values.groupBy(*_QUANTILE_KEY).agg(
            F.count("*").alias("filas"),
            F.min(value).alias("minimo"),
            F.max(value).alias("maximo"),
            F.percentile_approx(
                value.cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
            F.bool_and(value.cast("double").try_cast(DECIMAL).eqNullSafe(value)).alias(
                "fits_double"
            ),
        )
    )
    estimates = {
        name: F.col("estimates")[index].cast(DECIMAL)
        for index, name in enumerate(_QUANTILES)
    }
    quantiles = group_stats.filter("fits_double").withColumns(estimates)
    high_precision_groups = group_stats.filter("NOT fits_double")
    if not high_precision_groups.isEmpty():
        exact = _exact_quantiles(
            values.join(high_precision_groups, list(_QUANTILE_KEY), "left_semi")
        )
        quantiles = quantiles.unionByName(
            high_precision_groups.join(exact, list(_QUANTILE_KEY))
        )
    return quantiles.drop("estimates", "fits_double")


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, min_support: float = 0.01
) -> DataFrame:
    """Return every value that occurs in at least ``min_support`` of its string column's non-null rows, in one pass.

    Values below half that fraction are never returned; those in between may be.
    """
    top_k = int(2 / min_support) + 1
    profile_exprs = [
        f"struct('{column}' AS columna, count({column}) AS total, "
        f"approx_top_k({column}, {top_k}, {max(_TRACKED_VALUES, 50 * top_k)}) FILTER (WHERE {column} IS NOT NULL) AS top)"
        for column in columns
    ]
    profiles = df.selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles"
    ).selectExpr("inline(profiles)")
    value_counts = profiles.selectExpr(
        "columna", "inline(top) AS (valor, filas)", "total"
    )
    return value_counts.filter(F.col("filas") >= 0.75 * min_support * F.col("total"))
