"""Reported values over time and across versions: trends, gaps, projections and recalculations."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.functions.numbers import exact_difference, percent_change
from ghg_ledger.functions.values import has_payload, payload
from ghg_ledger.operators.keyed import keep_last
from ghg_ledger.operators.numbering import with_running_total
from ghg_ledger.operators.outliers import find_outliers
from ghg_ledger.operators.versions import filter_by_version
from ghg_ledger.operators.views import with_version_name
from ghg_ledger.schemas import VALUE_KEY
from ghg_ledger.vocabulary import FIRST_YEAR, LAST_YEAR


def filter_numeric_values(values: DataFrame) -> DataFrame:
    """Return the reported values that are numeric and non-null."""
    return values.filter("valor_tipo = 'numeric' AND valor_numerico IS NOT NULL")


def find_value_outliers(values: DataFrame) -> DataFrame:
    """Return the numeric values that are outliers within their version and variable."""
    keys = ["version_id", "variable_etf_id"]
    numeric_values = filter_numeric_values(values).select(
        "valor_etf_id", *keys, "anho", "valor_numerico"
    )
    return find_outliers(numeric_values, keys, "valor_numerico", "valor_etf_id")


def filter_emission_variables(variables: DataFrame) -> DataFrame:
    """Return the variables that are emissions in kilotonnes, with their sector, category code and gas.

    Calculated variables are excluded, since they are subtotals of the others.
    """
    return variables.filter(
        """medida = 'Emissions' AND unidad = 'kt' AND gas_codigo IS NOT NULL AND sector IS NOT NULL
           AND es_calculada IS NOT TRUE"""
    ).select("variable_etf_id", "sector", "codigo_ipcc", "gas_codigo")


def reported_emissions(values: DataFrame, variables: DataFrame) -> DataFrame:
    """Return numeric values in the inventory years, joined to the metadata from :func:`filter_emission_variables`."""
    return (
        filter_numeric_values(values)
        .filter(in_inventory_years())
        .join(filter_emission_variables(variables), "variable_etf_id")
    )


def emission_trends(
    values: DataFrame, versions: DataFrame, variables: DataFrame
) -> DataFrame:
    """Sum emissions per version, sector, gas and year, with the percentage change year over year and since 1990."""
    keys = ["nombre_version", "sector", "gas_codigo"]
    totals = (
        with_version_name(reported_emissions(values, variables), versions)
        .groupBy(*keys, "anho")
        .agg(F.sum("valor_numerico").alias("total_kt"), F.count("*").alias("valores"))
    )
    total = F.col("total_kt")
    year_window = Window.partitionBy(*keys).orderBy("anho")
    baselines = {
        "cambio_anual_pct": F.max(total).over(year_window.rangeBetween(-1, -1)),
        "cambio_1990_pct": F.max(F.when(F.col("anho") == FIRST_YEAR, total)).over(
            year_window
        ),
    }
    return totals.withColumns(baselines).withColumns(
        {name: percent_change(total, F.col(name)) for name in baselines}
    )


def _version_year_range(version: Row | None) -> tuple[int, int]:
    return (
        (version.anho_base_desde, version.anho_base_hasta)
        if version
        else (FIRST_YEAR, LAST_YEAR)
    )


def rank_key_categories(
    values: DataFrame,
    variables: DataFrame,
    version: Row | None,
    cumulative_threshold: float = 0.95,
) -> DataFrame:
    """Rank the categories of each gas by their share of its emissions in the version's last year.

    This is the level assessment of the 2006 IPCC Guidelines (volume 1, chapter 4), computed per gas
    since gases are not converted. Removals count by absolute value. The largest categories whose
    combined share reaches ``cumulative_threshold`` are key categories, whose methods take priority.
    """
    _, last_year = _version_year_range(version)
    category_keys = ["sector", "codigo_ipcc"]
    emissions = reported_emissions(
        filter_by_version(values, version).filter(F.col("anho") == last_year), variables
    )
    totals = emissions.groupBy("gas_codigo", *category_keys).agg(
        F.sum("valor_numerico").alias("total_kt")
    )
    magnitudes = totals.filter("total_kt != 0").selectExpr(
        "*", "abs(double(total_kt)) AS size", "-size AS largest_first"
    )
    return with_running_total(
        checkpoint_to_shared_dir(magnitudes),
        ["gas_codigo"],
        ["largest_first", *category_keys],
        "size",
    ).selectExpr(
        *totals.columns,
        "size / group_total AS nivel",
        "running_total / group_total AS nivel_acumulado",
        f"running_total - size < {cumulative_threshold} * group_total AS es_clave",
    )


def reporting_gaps(values: DataFrame, version: Row | None) -> DataFrame:
    """Return the ranges of consecutive unreported years for each of a version's variables.

    A notation key counts as reported. The set of years per variable is bounded by the version's range.
    """
    first_year, last_year = _version_year_range(version)
    reported_year = F.when(
        has_payload() & F.col("anho").between(first_year, last_year), F.col("anho")
    )
    by_variable = filter_by_version(values, version).groupBy("variable_etf_id")
    years = by_variable.agg(F.sort_array(F.collect_set(reported_year)).alias("years"))
    gaps_expr = f"""inline(zip_with(array_prepend(years, {first_year - 1}), array_append(years, {last_year + 1}),
                  (before, after) -> struct(before + 1 AS anho_desde, after - 1 AS anho_hasta)))"""
    gaps = years.selectExpr("variable_etf_id", gaps_expr).filter(
        "anho_desde <= anho_hasta"
    )
    return gaps.selectExpr(
        "*",
        "anho_hasta - anho_desde + 1 AS anhos",
        f"""CASE WHEN anho_desde = {first_year} AND anho_hasta = {last_year} THEN 'all'
                 WHEN anho_desde = {first_year} THEN 'start'
                 WHEN anho_hasta = {last_year} THEN 'end'
                 ELSE 'interior' END AS posicion""",
    )


def _regression_sums(values: DataFrame, origin_year: int) -> DataFrame:
    """Return each variable's sums for a least-squares regression on ``x``, the years since ``origin_year``.

    Integer parts are summed exactly and separately from fractional parts, so that small values
    do not lose precision when very large values cancel out in the fit.
    """
    points = values.selectExpr(
        "variable_etf_id",
        f"decimal(anho - {origin_year}) AS x",
        "CAST(valor_numerico - valor_numerico % 1 AS decimal(21,0)) AS whole",
        "double(valor_numerico % 1) AS fraction",
    )
    terms = ("x", "x * x", "whole", "x * whole", "fraction", "x * fraction")
    sums = [F.expr(f"sum({term})").alias(term.replace(" * ", "_")) for term in terms]
    return points.groupBy("variable_etf_id").agg(F.count("*").alias("puntos"), *sums)


def extrapolate(
    values: DataFrame,
    version: Row | None,
    target_year: int = LAST_YEAR,
    lookback: int = 10,
    min_points: int = 5,
) -> DataFrame:
    """Extrapolate a version's numeric series to ``target_year`` by linear regression on the last ``lookback`` years."""
    _, last_year = _version_year_range(version)
    recent_values = filter_numeric_values(filter_by_version(values, version)).filter(
        F.col("anho").between(last_year - lookback + 1, last_year)
    )
    regression_stats = _regression_sums(recent_values, last_year).withColumn(
        "determinant", F.expr("puntos * x_x - x * x")
    )
    forecast_year = F.explode(
        F.lit(list(range(last_year + 1, target_year + 1))).cast("array<int>")
    )
    weights = {
        "level": F.expr(f"x_x - (anho - {last_year}) * x"),
        "tilt": F.expr(f"puntos * (anho - {last_year}) - x"),
    }
    estimate_expr = "(double(level * whole + tilt * x_whole) + level * fraction + tilt * x_fraction) / determinant"
    return (
        regression_stats.filter(f"puntos >= {min_points} AND determinant > 0")
        .withColumn("anho", forecast_year)
        .withColumns(weights)
        .selectExpr(
            "variable_etf_id", "anho", "puntos", f"{estimate_expr} AS valor_estimado"
        )
    )


def diff_version_values(
    values: DataFrame, baseline: Row | None, current: Row | None
) -> DataFrame:
    """Return the values that ``current`` added, removed, retyped or changed relative to ``baseline``.

    The result is empty if either version is missing.
    """

    def get_latest_payloads(version: Row | None, alias: str) -> DataFrame:
        rows = filter_by_version(values, version if baseline and current else None)
        return keep_last(rows, VALUE_KEY, "valor_etf_id").select(
            *VALUE_KEY, payload().alias(alias)
        )

    changes = (
        get_latest_payloads(baseline, "old")
        .join(get_latest_payloads(current, "new"), list(VALUE_KEY), "full")
        .filter("NOT old <=> new")
    )
    old = F.col("old.valor_numerico")
    new = F.col("new.valor_numerico")
    change_type_expr = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN old.valor_tipo != new.valor_tipo THEN 'retyped'
                     ELSE 'changed' END"""
    return changes.select(
        *VALUE_KEY,
        F.expr(change_type_expr).alias("cambio"),
        F.col("old.valor_tipo").alias("tipo_anterior"),
        F.col("new.valor_tipo").alias("tipo_actual"),
        old.alias("valor_anterior"),
        new.alias("valor_actual"),
        exact_difference(new, old).alias("diferencia"),
        percent_change(new, old).alias("diferencia_pct"),
    )


def compare_version_totals(
    values: DataFrame, variables: DataFrame, baseline: Row | None, current: Row | None
) -> DataFrame:
    """Compare two versions' total emissions per sector, gas and year, over the years that both cover."""
    keys = ["sector", "gas_codigo", "anho"]
    first_years, last_years = zip(
        _version_year_range(baseline), _version_year_range(current), strict=True
    )
    overlap_values = values.filter(
        F.col("anho").between(max(first_years), min(last_years))
    )

    def sum_emissions(version: Row | None, alias: str) -> DataFrame:
        emissions = reported_emissions(
            filter_by_version(
                overlap_values, version if baseline and current else None
            ),
            variables,
        )
        return emissions.groupBy(*keys).agg(F.sum("valor_numerico").alias(alias))

    old = F.col("total_anterior")
    new = F.col("total_actual")
    joined = sum_emissions(baseline, "total_anterior").join(
        sum_emissions(current, "total_actual"), keys, "full"
    )
    return joined.withColumns(
        {
            "diferencia": exact_difference(new, old),
            "diferencia_pct": percent_change(new, old),
        }
    )


def unreported_variables(
    values: DataFrame, variables: DataFrame, version: Row | None
) -> DataFrame:
    """Return the editable, non-calculated variables that have no reported values in a version.

    ``ultima_version_id`` is the latest earlier version that reported the variable, if any.
    Previously reported variables are the likely omissions.
    """
    version_id = F.lit(version and version.version_id).cast("bigint")
    reported = values.filter(has_payload() & (F.col("version_id") <= version_id))
    last_reported = reported.groupBy("variable_etf_id").agg(
        F.max("version_id").alias("ultima_version_id")
    )
    editable_variables = variables.filter(
        "es_editable IS NOT FALSE AND es_calculada IS NOT TRUE"
    ).select(
        "variable_etf_id",
        "variable_uid",
        "sector",
        "codigo_ipcc",
        "medida",
        "gas_codigo",
    )
    joined = editable_variables.join(last_reported, "variable_etf_id", "left")
    return joined.filter(~F.col("ultima_version_id").eqNullSafe(version_id))
