"""Climate aggregates by department, and regression of activity data on rainfall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.functions.numbers import ratio
from ghg_ledger.operators.departments import with_department_id
from ghg_ledger.operators.keyed import keep_last

_MEASURES = {
    "temperatura": "temperatura_media_anual",
    "precipitacion": "precipitacion_anual",
    "evapotranspiracion": "evapotranspiracion_potencial",
}

# Relative floating-point tolerance for detecting rainfall that is constant or collinear with the year.
_EPSILON = 1e-12


def aggregate_climate_by_department(
    climate_rows: DataFrame, departments: DataFrame
) -> DataFrame:
    """Average the valid climate sheet rows per department and year, using the last row for each municipality."""
    valid = with_department_id(
        climate_rows.filter("motivo IS NULL").filter(in_inventory_years()), departments
    )
    keys = ["departamento_id", "anho"]
    latest = keep_last(
        valid.filter("departamento_id IS NOT NULL"),
        [*keys, "municipio"],
        "archivo_origen",
        "fila",
    )
    # Summing decimals, not doubles, makes the means independent of row order.
    means = [
        ratio(F.sum(column), F.count(column)).alias(name)
        for name, column in _MEASURES.items()
    ]
    return latest.groupBy(*keys).agg(F.count("*").alias("municipios"), *means)


def fit_rainfall_regression(
    facts: DataFrame, climate: DataFrame, min_points: int = 8
) -> DataFrame:
    """Regress each departmental activity series of one version on year and rainfall by ordinary least squares.

    The closed-form solution uses each series' covariances, so the fit takes a single aggregation. Series
    that are too short or constant, or whose rainfall is constant or collinear with the year, are excluded.
    """
    series_keys = ["departamento_id", "categoria_id", "unidad"]
    observations = (
        facts.filter(
            "tipo_dato = 'dato_actividad' AND departamento_id IS NOT NULL AND valor IS NOT NULL"
        )
        .groupBy(*series_keys, "anho")
        .agg(F.max_by("valor", "dato_actividad_id").cast("double").alias("valor"))
        .join(climate.filter("precipitacion IS NOT NULL"), ["departamento_id", "anho"])
    )
    moments = observations.groupBy(*series_keys).agg(
        F.count("*").alias("puntos"),
        F.var_pop("anho").alias("year_year"),
        F.var_pop("precipitacion").alias("rain_rain"),
        F.var_pop("valor").alias("value_value"),
        F.covar_pop("anho", "precipitacion").alias("year_rain"),
        F.covar_pop("anho", "valor").alias("year_value"),
        F.covar_pop("precipitacion", "valor").alias("rain_value"),
        F.expr("min(valor) < max(valor) AS value_varies"),
        F.expr(
            f"max(precipitacion) - min(precipitacion) > {_EPSILON} * max(abs(precipitacion)) AS rain_varies"
        ),
    )
    solvable = moments.withColumn(
        "determinant", F.expr("year_year * rain_rain - year_rain * year_rain")
    ).filter(
        f"puntos >= {min_points} AND value_varies AND rain_varies AND determinant > {_EPSILON} * year_year * rain_rain"
    )
    slopes = {
        "coef_anho": F.expr(
            "(rain_rain * year_value - year_rain * rain_value) / determinant"
        ),
        "coef_lluvia": F.expr(
            "(year_year * rain_value - year_rain * year_value) / determinant"
        ),
    }
    r_squared = (
        "(coef_anho * year_value + coef_lluvia * rain_value) / value_value AS r2"
    )
    return solvable.withColumns(slopes).selectExpr(
        *series_keys, "puntos", *slopes, r_squared
    )
