"""Check row numbering, rank, lag and running totals against expected values built in pure Python."""

from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ghg_ledger.operators.numbering import (
    with_row_number,
    rank_within,
    with_lag,
    with_running_total,
)
from ghg_ledger.session import setting
from ghg_ledger.sources.tables import create_literal_df
from tests.support import collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_contiguous_and_skewed_key_spans_partitions(spark):
    df = (
        spark.range(3000)
        .selectExpr("if(id < 2000, NULL, id % 3) AS k", "id")
        .repartition(5)
    )
    with setting(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(df, ["k", "id"], "n", start=2**40)
        assert [n for *_, n in collect_rows(numbered_df)] == list(
            range(2**40, 2**40 + 3000)
        )
        assert (
            max(
                size
                for _, size in collect_rows(
                    numbered_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 1000
        )
        assert collect_rows(
            with_row_number(df, ["k", "id"], "n", start=2**40, at_most=3000)
        ) == collect_rows(numbered_df)


def test_row_number_handles_empty_input(spark):
    assert collect_rows(with_row_number(spark.range(0), ["id"], "n")) == []


def test_rank_and_lag_are_computed_per_group(spark):
    df = create_literal_df(
        spark,
        [(None, 5), (None, 2), ("a", 9), ("b", 4), ("b", 1), ("b", 7)],
        "k string, v int",
    )
    with setting(spark, NO_COALESCE_CONF):
        ranked_rows = collect_rows(
            rank_within(df, ["k"], ["v"]), "k", "v", "position", "group_size"
        )
        lagged_rows = collect_rows(
            with_lag(df, ["k"], ["v"], ["v"]).selectExpr(
                "k", "v", "previous.v AS before"
            )
        )
    assert [row[2:] for row in ranked_rows] == [
        (1, 2),
        (2, 2),
        (1, 1),
        (1, 3),
        (2, 3),
        (3, 3),
    ]
    assert [previous_value for *_, previous_value in lagged_rows] == [
        None,
        2,
        None,
        None,
        1,
        4,
    ]


def test_running_totals_span_blocks_and_reset_per_group(spark):
    df = spark.range(1, 21).selectExpr(
        "if(id <= 13, NULL, 'b') AS k", "id", "double(id) AS v"
    )
    totals_df = with_running_total(df, ["k"], ["id"], "v", block_size=4)
    groups = [range(1, 14), range(14, 21)]
    expected = [
        (n, sum(range(group[0], n + 1)), sum(group)) for group in groups for n in group
    ]
    assert collect_rows(totals_df, "id", "running_total", "group_total") == expected


small_nullable_ints = st.sampled_from([None, 1, 2, 3])
