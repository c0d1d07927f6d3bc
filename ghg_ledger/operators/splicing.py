"""Imputation of missing years in activity series.

Facts are first deduplicated to one point per series and inventory year, which bounds every window partition here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.operators.keyed import null_safe_join

SERIES_KEY = ("version_id", "departamento_id", "categoria_id", "tipo_dato", "unidad")

# Peers are series with the same measure in other departments or at national level.
PEER_KEY = ("version_id", "categoria_id", "tipo_dato", "unidad")

# A peer index whose standard deviation is within this tolerance is constant apart from floating-point noise.
_SPREAD_TOLERANCE = 1e-9


def known_points(facts: DataFrame) -> DataFrame:
    """Return each series' latest non-null value per inventory year, with its splice method."""
    latest = F.max_by(F.struct("valor", "metodo_empalme"), "dato_actividad_id").alias(
        "latest"
    )
    points = (
        facts.filter("valor IS NOT NULL")
        .filter(in_inventory_years())
        .groupBy(*SERIES_KEY, "anho")
        .agg(latest)
    )
    return points.selectExpr(
        *SERIES_KEY, "anho", "double(latest.valor) AS valor", "latest.metodo_empalme"
    )


def interpolate(points: DataFrame) -> DataFrame:
    """Return every year between a series' first and last observation, filling gaps by linear interpolation."""
    next_point = F.lead(F.struct("anho", "valor")).over(
        Window.partitionBy(*SERIES_KEY).orderBy("anho")
    )
    years = points.withColumn("next", next_point).selectExpr(
        "*", "explode(sequence(0, coalesce(next.anho - anho - 1, 0))) AS step"
    )
    return years.selectExpr(
        *SERIES_KEY,
        "anho + step AS anho",
        "if(step = 0, valor, valor + (next.valor - valor) * step / (next.anho - anho)) AS valor",
        "if(step = 0, metodo_empalme, 'interpolacion') AS metodo_empalme",
        "step > 0 AS rellenado",
    )


def _with_peer_index(interpolated: DataFrame) -> DataFrame:
    """Add ``peers``, the leave-one-out average of the mean-normalized peer series, for every year they cover.

    Aggregating per year and then subtracting each series' own contribution avoids a pairwise self-join.
    """
    observed_value = F.when(~F.col("rellenado"), F.col("valor"))
    normalized = checkpoint_to_shared_dir(
        interpolated.withColumn(
            "level",
            F.try_divide(
                observed_value,
                F.avg(observed_value).over(Window.partitionBy(*SERIES_KEY)),
            ),
        )
    )
    peer_totals = normalized.groupBy(*PEER_KEY, "anho").agg(
        F.sum("level").alias("pooled"), F.count("level").alias("members")
    )
    series_peer_totals = null_safe_join(
        normalized.select(*SERIES_KEY).distinct(), peer_totals, PEER_KEY
    )
    merged = normalized.unionByName(
        series_peer_totals, allowMissingColumns=True
    ).repartition(*SERIES_KEY)
    value_columns = [
        column for column in merged.columns if column not in (*SERIES_KEY, "anho")
    ]
    years = merged.groupBy(*SERIES_KEY, "anho").agg(
        *[F.max(column).alias(column) for column in value_columns]
    )
    return years.withColumn(
        "peers",
        F.expr("try_divide(pooled - coalesce(level, 0), members - nvl2(level, 1, 0))"),
    )


def splice_by_variance(
    points: DataFrame, min_overlap: int = 5, min_correlation: float = 0.8
) -> DataFrame:
    """Impute each series from its peer index, preserving the series' mean and variance.

    This is maintenance-of-variance extension (Hirsch, 1982): the peer index is shifted and scaled to
    match the series over the years in which both are observed, then used to impute missing years,
    including leading and trailing ones. The method, labelled ``varianza``, requires at least
    ``min_overlap`` overlapping years and a correlation of at least ``min_correlation``, and never
    imputes negative values for a non-negative series. Remaining interior gaps are interpolated.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    in_overlap = ~F.col("rellenado") & F.col("peers").isNotNull()
    series_value = F.when(in_overlap, F.col("valor"))
    peer_index = F.when(in_overlap, F.col("peers"))
    stats = {
        "overlap": F.count(series_value),
        "own_mean": F.avg(series_value),
        "own_spread": F.stddev_pop(series_value),
        "peer_mean": F.avg(peer_index),
        "peer_spread": F.stddev_pop(peer_index),
        "covariance": F.covar_pop(series_value, peer_index),
        "lowest": F.min("valor"),
    }
    fitted = (
        _with_peer_index(interpolate(points))
        .withColumns({name: agg.over(series_window) for name, agg in stats.items()})
        .withColumns(
            {
                "correlation": F.expr(
                    "try_divide(covariance, own_spread * peer_spread)"
                ),
                "estimate": F.expr(
                    "own_mean + (peers - peer_mean) * try_divide(own_spread, peer_spread)"
                ),
            }
        )
    )
    splice_condition = f"""rellenado IS NOT FALSE AND overlap >= {min_overlap} AND peer_spread > {_SPREAD_TOLERANCE}
                  AND correlation >= {min_correlation} AND estimate IS NOT NULL AND (estimate >= 0 OR lowest < 0)"""
    spliced = fitted.withColumn("applies", F.expr(splice_condition)).filter(
        "applies OR valor IS NOT NULL"
    )
    return spliced.selectExpr(
        *SERIES_KEY,
        "anho",
        "if(applies, estimate, valor) AS valor",
        "if(applies, 'varianza', metodo_empalme) AS metodo_empalme",
        "rellenado IS NOT FALSE AS rellenado",
        "if(applies, correlation, NULL) AS correlacion",
    )
