"""Check the physical plan properties that jobs depend on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from ghg_ledger.operators.keyed import null_safe_join, keep_first
from ghg_ledger.queries import all_queries
from ghg_ledger.session import setting
from tests.support import get_physical_plan

QUERIES = all_queries()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def test_keep_first_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        keep_first(spark.range(10).withColumn("k", F.col("id") % 2), ["k"], "id")
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_self_join_with_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "sha2(string(id), 256) AS padding"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with setting(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = null_safe_join(df, df.groupBy("k").count(), ["k"], "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "coverage_view",
        "decoded_values_view",
        "activity_view",
        "bridge_to_variable",
        "catalog_screen_records",
    ]
    + ["submission_reconcile", "category_rollup", "audit_open_failures"],
)
def test_joins_require_no_broadcast_cartesian_product_or_python_udf(
    spark, data_dir, name
):
    with setting(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert not re.search("Broadcast|Cartesian|Python|MapInArrow|SinglePartition", plan)


@pytest.mark.parametrize("name", ["submission_validate", "submission_reconcile"])
def test_documents_are_parsed_once(spark, data_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, data_dir)).count(
            "transform(array(regexp_replace(contenido"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    scan = next(
        line
        for line in get_physical_plan(
            QUERIES["series_trend_extrapolate"](spark, data_dir)
        ).splitlines()
        if "Scan" in line
    )
    assert all(
        predicate in scan
        for predicate in (
            "EqualTo(version_id,3)",
            "EqualTo(valor_tipo,numeric)",
            "(anho,2012)",
        )
    )
    assert "descripcion" not in scan
    assert "atributos" not in get_physical_plan(
        QUERIES["catalog_top_measures"](spark, data_dir)
    )


def test_coverage_aggregates_facts_before_any_join(spark, data_dir):
    with setting(spark, NO_BROADCAST_CONF):
        lines = get_physical_plan(
            QUERIES["coverage_view"](spark, data_dir)
        ).splitlines()
    lines_above_fact_scan = lines[
        : next(i for i, line in enumerate(lines) if "fact_valores_etf" in line)
    ]
    assert (
        "partial_"
        in [
            line
            for line in lines_above_fact_scan
            if re.search("Aggregate|Join|Exchange", line)
        ][-1]
    )
