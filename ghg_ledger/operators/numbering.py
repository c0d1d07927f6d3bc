"""Distributed row numbers, lags and running totals that avoid a window over an entire table or group."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.execution import materialize, checkpoint_to_shared_dir
from ghg_ledger.operators.keyed import null_safe_join

# monotonically_increasing_id stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Up to this many rows, sorting in a single task is faster than running the jobs for a distributed sort.
_ROWS_PER_TASK = 250_000


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    column: str,
    start: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Set ``column`` to consecutive row numbers from ``start``, sorted by ``order_by``, which should have no ties.

    Rows are range-partitioned, sorted and checkpointed, so executor loss cannot change their numbers.
    Only one count per partition is collected, to compute partition offsets. Range partitioning samples
    its input first, so checkpoint ``df`` beforehand if it is expensive to compute. If ``at_most``, an
    upper bound on the row count, is small enough, a window assigns the same numbers with no extra jobs.
    """
    if at_most is not None and at_most <= _ROWS_PER_TASK:
        # Use a constant partition key because Spark warns about unpartitioned windows regardless of size.
        window = Window.partitionBy(F.hash(*order_by) % 1).orderBy(*order_by)
        return df.withColumn(
            column, F.row_number().over(window).cast("bigint") + (start - 1)
        )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = checkpoint_to_shared_dir(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    return indexed.withColumn(column, _global_row_number_expr(indexed, start)).drop(
        "_slot"
    )


def with_row_number_where(
    df: DataFrame,
    condition: Column,
    order_by: Sequence[str],
    column: str,
    start: int = 1,
) -> DataFrame:
    """Like :func:`with_row_number`, but only for rows matching ``condition`` and without a shuffle.

    Other rows keep their ``column`` value. ``df`` must already be range-partitioned by ``order_by``.
    It is materialized once to the shared directory.
    """
    sorted_df = df.sortWithinPartitions(condition.desc(), *order_by)
    indexed = materialize(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id()), "numbered"
    )
    row_number = _global_row_number_expr(indexed.filter(condition), start)
    return indexed.withColumn(
        column, F.when(condition, row_number).otherwise(F.col(column))
    ).drop("_slot")


def _global_row_number_expr(indexed: DataFrame, start: int) -> Column:
    """Collect partition row counts and return an expression that converts ``_slot`` to a global row number."""
    partition_id = F.shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))),
            initial=start,
        )
    )
    partition_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    return partition_offset + F.col("_slot") % 2**_ROW_OFFSET_BITS


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``, for groups of any size."""
    numbered = with_row_number(df, [*keys, *order_by], "_number")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_number").alias("_first"), F.count("*").alias("group_size")
    )
    ranked = null_safe_join(numbered, group_stats, keys, "left").withColumn(
        "position", F.expr("_number - _first + 1")
    )
    return ranked.drop("_number", "_first")


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, if any.

    Equivalent to ``lag``, but suited to a few very large groups, each of which a window would process in a single task.
    """
    numbered = with_row_number(df, [*keys, *order_by], "_number")
    shifted = numbered.select(
        *keys,
        (F.col("_number") + 1).alias("_number"),
        F.struct(*columns).alias("previous"),
    )
    return null_safe_join(numbered, shifted, [*keys, "_number"], "left").drop("_number")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    block_size: int = 100_000,
) -> DataFrame:
    """Add the per-group ``running_total`` and ``group_total`` of ``column``, which must be a double.

    Each group is split into blocks of ``block_size`` rows, so only the block sums are combined in a single task.
    """
    numbered = with_row_number(df, [*keys, *order_by], "_number").withColumn(
        "_block", F.expr(f"_number DIV {block_size}")
    )
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = numbered.groupBy(*keys, "_block").agg(
        F.zeroifnull(F.sum(F.sum(column)).over(preceding_blocks)).alias("_carried"),
        F.sum(F.sum(column)).over(group_window).alias("group_total"),
    )
    block_cumsum = F.sum(column).over(
        Window.partitionBy(*keys, "_block").orderBy("_number")
    )
    joined = null_safe_join(numbered, block_totals, [*keys, "_block"], "left")
    return joined.withColumn("running_total", F.col("_carried") + block_cumsum).drop(
        "_number", "_block", "_carried"
    )
