"""Tests that steps do not shuffle irrelevant rows. All string data is synthetic."""

from ghg_ledger.operators.activity import (
    aggregate_facts,
    mark_superseded,
    get_rejected_rows,
)
from tests.support import collect_rows, shuffling_under

ROW_COUNT = 5000
# A 128-character payload that shuffle compression cannot shrink.
PAYLOAD_EXPR = "sha2(string(id), 512)"
PAYLOAD_BYTES = 128 * ROW_COUNT


def create_padded_values_df(spark):
    return spark.range(ROW_COUNT).selectExpr(
        "id AS valor_etf_id",
        "1L AS version_id",
        "id AS variable_etf_id",
        "2000 AS anho",
        f"{PAYLOAD_EXPR} AS descripcion",
    )


def test_get_rejected_rows_does_not_shuffle_valid_activity_rows(spark):
    key_exprs = (
        "2000 AS anho",
        "1L AS departamento_id",
        "1L AS categoria_id",
        "sha2(string(id % 4998), 512) AS tipo_dato",
    )
    value_exprs = (
        "1 AS valor",
        "if(id = 4999, 't', 'kt') AS unidad",
        "'T1' AS tier",
        "'batch' AS id_lote_carga",
    )
    resolved_df = spark.range(ROW_COUNT).selectExpr(
        "id",
        "string(NULL) AS motivo",
        *key_exprs,
        "id = 4999 AS municipio",
        *value_exprs,
    )
    aggregated_df = aggregate_facts(mark_superseded(resolved_df)).localCheckpoint()
    with shuffling_under(spark, PAYLOAD_BYTES // 4):
        rejected_rows = collect_rows(
            get_rejected_rows(mark_superseded(resolved_df), aggregated_df)
        )
    assert rejected_rows == [
        (0, "superseded"),
        (1, "mixed_units"),
        (4999, "mixed_units"),
    ]


def with_dropdown_values(df, dropdown_expr):
    value_exprs = (
        "'dropdown' AS valor_tipo",
        "int(NULL) AS valor_numerico",
        "int(NULL) AS valor_nk",
    )
    return df.selectExpr(
        "*",
        "2000 AS anho",
        *value_exprs,
        f"{dropdown_expr} AS valor_dropdown",
        "string(NULL) AS motivo",
    )
