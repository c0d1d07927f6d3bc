"""Skew-tolerant joins and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    There is no broadcast hint, so Spark broadcasts a side only if it is small enough. Otherwise,
    null-safe keys force a separate shuffle on each side, even one just aggregated by the same keys.
    Adaptive query execution needs those shuffles to split a skewed key across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the fact tables.

    Spark could otherwise choose to broadcast it based on its compressed size.
    """
    return df.hint("merge")


def keep_first(
    df: DataFrame, keys: Sequence[str | Column], *order_by: str | Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; null keys are treated as equal.

    Spark also applies the rank limit map-side, so a skewed key shuffles only one row per input
    partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str | Column], *order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``; nulls sort before any value."""
    return keep_first(df, keys, *map(F.desc, order_by))
