"""Outlier detection per series using the median absolute deviation (MAD)."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.operators.numbering import rank_within

# A valid series has one value per year. Series above this row count use a distributed sort instead of a single task.
MAX_SERIES_PER_TASK = 50_000


def _median_pair_aggs(column: str) -> dict[str, Column]:
    """Return aggregates for the lower and upper medians of ranked rows, which are equal for an odd row count."""
    return {
        f"{column}_low": F.expr(
            f"max(if(position = (group_size + 1) DIV 2, {column}, NULL))"
        ),
        f"{column}_high": F.expr(
            f"max(if(position = group_size DIV 2 + 1, {column}, NULL))"
        ),
    }


def _with_median_pair_by_window(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the series size and the lower and upper medians of ``column`` using window functions."""
    ordered_window = Window.partitionBy(*keys).orderBy(column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "position": F.row_number().over(ordered_window),
            "group_size": F.count("*").over(full_window),
        }
    )
    return ranked.withColumns(
        {name: agg.over(full_window) for name, agg in _median_pair_aggs(column).items()}
    )


def _with_median_pair_by_sort(
    rows: DataFrame, keys: Sequence[str], column: str, id_column: str
) -> DataFrame:
    """Add the series size and the lower and upper medians using a distributed sort, for series of any size."""
    ranked = rank_within(
        rows.select(*keys, column, id_column), keys, [column, id_column]
    )
    median_aggs = [agg.alias(name) for name, agg in _median_pair_aggs(column).items()]
    return checkpoint_to_shared_dir(
        null_safe_join(
            rows.drop("group_size"),
            ranked.groupBy(*keys, "group_size").agg(*median_aggs),
            keys,
            "left",
        )
    )


def _split_decimal(value: Column) -> tuple[Column, Column]:
    """Split a decimal into integer and fractional parts, each with enough spare precision for exact arithmetic."""
    return (value - value % 1).cast("decimal(21,0)"), (value % 1).cast("decimal(19,18)")


def _sortable_difference(larger: Column, smaller: Column) -> Column:
    """Return a difference of any magnitude as a struct of ``whole`` and ``fraction`` that sorts in numeric order."""
    integer_part, fractional_part = (
        left - right
        for left, right in zip(
            _split_decimal(larger), _split_decimal(smaller), strict=True
        )
    )
    carry = (
        F.when(fractional_part < 0, -1)
        .when(fractional_part >= 1, 1)
        .otherwise(0)
        .cast("decimal(1,0)")
    )
    return F.struct(
        (integer_part + carry).alias("whole"),
        (fractional_part - carry).alias("fraction"),
    )


def _with_absolute_deviations(
    values: DataFrame, with_median_pair: Callable[..., DataFrame]
) -> DataFrame:
    """Add each value's absolute deviation from its series median, and the lower and upper medians of those deviations.

    Dividing by two would cost a decimal place, so each deviation is represented as ``excess + gap / 2``:
    ``excess`` is the distance to the nearer of the two medians, and ``gap`` is the distance between them.
    """
    value = F.col("value")
    low = F.col("value_low")
    high = F.col("value_high")
    distances = {
        "excess": _sortable_difference(F.greatest(value, low), F.least(value, high)),
        "gap": _sortable_difference(high, low),
    }
    return with_median_pair(
        with_median_pair(values, column="value").withColumns(distances), column="excess"
    ).drop("position")


def _weighted_sum(weights: Mapping[str, int]) -> tuple[Column, Column]:
    """Return the integer and fractional parts of a weighted sum of distance columns."""
    integer_part, fractional_part = (
        sum(F.col(name)[part] * weight for name, weight in weights.items())
        for part in ("whole", "fraction")
    )
    return integer_part, fractional_part


def _combine_parts(integer_part: Column, fractional_part: Column) -> Column:
    """Sum both parts into a double with the correct sign, using exact arithmetic where cancellation is possible."""
    exact_sum = integer_part.try_cast("decimal(15,0)") + fractional_part.cast(
        "decimal(33,18)"
    )
    return F.coalesce(
        exact_sum.cast("double"),
        integer_part.cast("double") + fractional_part.cast("double"),
    )


def find_outliers(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    id_column: str,
    mad_threshold: int = 10,
    min_points: int = 5,
    max_series_per_task: int = MAX_SERIES_PER_TASK,
) -> DataFrame:
    """Return rows more than ``mad_threshold`` MADs from their series median, with ``mediana`` and ``desviacion``.

    Series with fewer than ``min_points`` values or a MAD of zero are skipped. The threshold
    comparison is exact for values of any magnitude.
    """
    values = rows.withColumn("value", F.col(column)).filter("value IS NOT NULL")
    series_sizes = values.groupBy(*keys).count()
    skewed_keys = checkpoint_to_shared_dir(
        series_sizes.filter(F.col("count") > max_series_per_task).select(*keys)
    )
    by_window = partial(_with_median_pair_by_window, keys=keys)
    if skewed_keys.isEmpty():
        deviations = _with_absolute_deviations(values, by_window)
    else:
        regular_rows, skewed_rows = (
            null_safe_join(values, skewed_keys, keys, how)
            for how in ("left_anti", "left_semi")
        )
        by_sort = partial(_with_median_pair_by_sort, keys=keys, id_column=id_column)
        deviations = _with_absolute_deviations(regular_rows, by_window).unionByName(
            _with_absolute_deviations(checkpoint_to_shared_dir(skewed_rows), by_sort)
        )

    # Double both the absolute deviation and the MAD to avoid dividing by two.
    twice_mad = _combine_parts(
        *_weighted_sum({"excess_low": 1, "excess_high": 1, "gap": 1})
    )
    threshold_excess = _combine_parts(
        *_weighted_sum(
            {
                "excess": 2,
                "excess_low": -mad_threshold,
                "excess_high": -mad_threshold,
                "gap": 1 - mad_threshold,
            }
        )
    )
    median_parts = zip(
        _split_decimal(F.col("value_low")),
        _split_decimal(F.col("value_high")),
        strict=True,
    )
    median = _combine_parts(*(low + high for low, high in median_parts)) / 2
    outliers = deviations.filter(
        (F.col("group_size") >= min_points) & (twice_mad > 0) & (threshold_excess > 0)
    )
    return outliers.select(
        *rows.columns, median.alias("mediana"), (twice_mad / 2).alias("desviacion")
    )
