"""Tests for warehouse storage: creation, SQL access, atomic writes, constraints and versions."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ghg_ledger.plans.auditing import audited
from ghg_ledger.schemas import TABLES, get_dependent_tables
from ghg_ledger.sources.tables import create_literal_df
from ghg_ledger.table_names import VALUES
from ghg_ledger.warehouse import Run, Warehouse
from ghg_ledger.warehouse.footers import read_footer_max
from tests.support import (
    assert_same_rows,
    read_audit_rows,
    get_physical_plan,
    collect_rows,
    create_table_df,
)


@pytest.mark.parametrize("name", ["json_generados", VALUES])
def test_partially_failed_write_leaves_table_unchanged(spark, warehouse, name):
    original_df = create_table_df(spark, name, [{"version_id": 1}, {"version_id": 2}])
    warehouse.replace(name, original_df)
    failing_id_col = (
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("stopped"))
        .alias(original_df.columns[0])
    )
    failing_df = spark.range(0, 8, 1, 8).select(
        failing_id_col, F.lit(1).alias("version_id")
    )
    for write in (warehouse.append, warehouse.replace):
        with pytest.raises(Exception, match="stopped"):
            write(name, failing_df)
    assert_same_rows(warehouse.read(name), original_df)


def test_updating_one_version_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.replace(
        VALUES,
        create_table_df(spark, VALUES, [{"version_id": n} for n in (1, 2, 2**40)]),
    )
    snapshot_df = warehouse.read(VALUES)
    warehouse.replace_slices(VALUES, [(2, None)], snapshot_df.filter("false"))
    for _ in range(2):
        warehouse.append(
            VALUES,
            create_table_df(spark, VALUES, [{"valor_etf_id": 9, "version_id": 1}]),
            load="once",
        )

    assert collect_rows(warehouse.read(VALUES), "valor_etf_id", "version_id") == [
        (1, 1),
        (3, 2**40),
        (9, 1),
    ]
    assert (
        len(
            list(
                Path(warehouse.table(VALUES).location().path).glob(
                    f"*/version_id={2**40}"
                )
            )
        )
        == 1
    )
    assert collect_rows(snapshot_df, "version_id") == [(1,), (2,), (2**40,)]


def test_next_id_uses_parquet_footer_statistics_when_available(spark, warehouse):
    assert warehouse.next_id(VALUES) == 1
    warehouse.replace(
        VALUES,
        create_table_df(
            spark, VALUES, [{"anho": 1990}, {"valor_etf_id": 2**40, "anho": 1991}]
        ),
    )
    warehouse.replace_slices(VALUES, [(7, 2000)], warehouse.table(VALUES).empty())
    max_id_df = read_footer_max(
        spark, warehouse.table(VALUES).paths(), TABLES[VALUES].fields[0]
    )
    assert "PushedAggregation: [MAX(valor_etf_id)]" in get_physical_plan(max_id_df)
    assert collect_rows(max_id_df) == [(warehouse.next_id(VALUES) - 1,)] == [(2**40,)]
    warehouse.append(
        VALUES, create_table_df(spark, VALUES, [{"valor_etf_id": None, "anho": 1992}])
    )
    assert warehouse.next_id(VALUES) == 2**40 + 1


def test_audit_log_records_full_error_message(warehouse):
    error_message = "first line\n" + "x" * 5000

    @audited("transform")
    def run_failing_stage(warehouse):
        raise ValueError(error_message)

    with pytest.raises(ValueError, match="first line"):
        run_failing_stage(warehouse)
    (audit_row,) = read_audit_rows(warehouse)
    assert (audit_row["mensaje"], audit_row["errores"]) == (
        "ValueError: first line",
        [f"ValueError: {error_message}"],
    )


def test_defaults_fill_omitted_columns_but_not_nulls(spark, tmp_path):
    run = Run("nightly", datetime(2026, 1, 1, tzinfo=UTC), "analyst")
    warehouse = Warehouse(spark, str(tmp_path), run)
    warehouse.append(
        "json_generados",
        create_literal_df(spark, [(1, None)], "json_id int, metadata_ver_etf string"),
    )
    stored_rows = collect_rows(
        warehouse.read("json_generados"),
        "estado",
        "metadata_ver_etf",
        "generado_en",
        "generado_por",
    )
    assert stored_rows == [("borrador", None, run.time, "analyst")]
    assert run.batch_id == Run("nightly").batch_id != Run().batch_id


def test_get_dependent_tables_returns_tables_referencing_dimension():
    assert get_dependent_tables("dim_variables_etf") == [VALUES]
    assert get_dependent_tables("dim_categorias_ipcc") == ["fact_datos_actividad"]
    assert get_dependent_tables("dim_gases") == []
