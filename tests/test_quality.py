from datetime import UTC, datetime
from decimal import Decimal

import pytest

from ghg_ledger.operators.quality import score_accuracy_and_timeliness
from tests.support import collect_rows, create_table_df

JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime(2025, month, 1, tzinfo=UTC) for month in range(1, 5)
)


@pytest.fixture(scope="module")
def scores(spark):
    """Return timeliness and accuracy scores keyed by (sector, year).

    Version 1 ends in 1992. Variables 1 to 4 have the sectors waste, lulucf, null and an unlisted value.
    Variable 9 is missing from the dimension table.
    """
    yearly_values = enumerate([10, 11, 12, 13, 9000], 1990)
    series = [
        {"anho": year, "valor": Decimal(value), "valor_numerico": Decimal(value)}
        for year, value in yearly_values
    ]
    edge_cases = [
        {"variable_etf_id": 2, "cargado_en": MARCH},
        {"variable_etf_id": 3},
        {"variable_etf_id": 4, "cargado_en": MARCH},
        {"variable_etf_id": 9},
        {"version_id": 9},
        {"anho": 1994, "valor_tipo": "NK", "cargado_en": MARCH},
        {"anho": 1995, "valor_numerico": None, "cargado_en": FEBRUARY},
        {"anho": 1996, "variable_etf_id": 2, "cargado_en": None},
    ]
    defaults = {
        "version_id": 1,
        "variable_etf_id": 1,
        "anho": 1994,
        "valor_tipo": "numeric",
        "cargado_en": JANUARY,
    }
    runs = [
        {"sector": "waste", "ejecutado_en": JANUARY},
        {"sector": "waste", "ejecutado_en": FEBRUARY, "resultado": "warning"},
        {"sector": "waste", "ejecutado_en": None},
        {"sector": "Waste", "ejecutado_en": FEBRUARY},
        {"sector": "waste", "etapa": "fix_cli"},
        *({"sector": "waste", "resultado": result} for result in ("error", "OK")),
        *({"sector": sector} for sector in (None, "unified", "lulucf")),
        {"sector": "afolu", "version_id": 9},
    ]
    scores_df = score_accuracy_and_timeliness(
        create_table_df(
            spark,
            "fact_valores_etf",
            series + edge_cases,
            **defaults,
            valor_numerico=Decimal(1)
        ),
        create_table_df(
            spark,
            "dim_variables_etf",
            [{"sector": sector} for sector in ("waste", "lulucf", None, "Waste")],
        ),
        create_table_df(
            spark, "fact_datos_actividad", [*series, series[-1]], **defaults
        ),
        create_table_df(
            spark, "dim_versiones", [{"anho_base_desde": 1990, "anho_base_hasta": 1992}]
        ),
        create_table_df(
            spark,
            "log_etapas",
            runs,
            etapa="generate_json",
            version_id=1,
            resultado="ok",
            ejecutado_en=APRIL,
        ),
    )
    by_indicator = {}
    for (
        indicator,
        version,
        year,
        sector,
        dimension,
        *metrics,
        threshold,
        passed,
    ) in collect_rows(scores_df):
        by_indicator.setdefault((indicator, dimension, threshold, version), {})[
            sector, year
        ] = (*metrics, passed)
    assert list(by_indicator) == [
        ("pct_carga_tardia", "actualidad", 0, 1),
        ("pct_valores_atipicos", "exactitud", 1, 1),
    ]
    return dict(zip(["timeliness", "accuracy"], by_indicator.values(), strict=True))


def test_outlier_detection_uses_full_series_beyond_version_year_range(scores):
    waste_scores = {
        year: score
        for (sector, year), score in scores["accuracy"].items()
        if sector == "waste"
    }
    assert waste_scores == {
        **dict.fromkeys(range(1990, 1994), (1, 0, 0, True)),
        1994: (1, 1, 100, False),
    }


def test_accuracy_covers_numeric_values_of_known_variables_and_excludes_activity_facts(
    scores,
):
    other_scores = {
        key: score for key, score in scores["accuracy"].items() if key[0] != "waste"
    }
    assert other_scores == dict.fromkeys(
        [("afolu", 1994), ("afolu", 1996), (None, 1994), ("Waste", 1994)],
        (1, 0, 0, True),
    )


def test_only_values_loaded_strictly_after_last_successful_build_are_late(scores):
    assert scores["timeliness"]["waste", 1994] == (2, 1, 50, False)
    assert scores["timeliness"]["waste", 1995] == (1, 0, 0, True)
    assert scores["timeliness"]["Waste", 1994] == (1, 1, 100, False)


def test_timeliness_is_null_without_build_matching_sector_and_version(scores):
    assert scores["timeliness"]["afolu", 1994] == (3, None, None, None)
    assert scores["timeliness"][None, 1994] == (1, None, None, None)
    assert ("afolu", 1996) not in scores["timeliness"]
