from decimal import Decimal

import pytest

from ghg_ledger.operators.climate import aggregate_climate_by_department
from tests.support import collect_rows, create_table_df


@pytest.fixture
def departments(spark):
    return create_table_df(
        spark,
        "dim_departamentos",
        [{"nombre": name} for name in ("Ñandú", "Río", "Ría", "NANDU")],
    )


def test_climate_aggregation_uses_last_valid_row_per_municipality(spark, departments):
    readings = [
        ("nandu", None, 900),
        ("Ñandú ", None, 100),
        ("Ñandú", "a", 300),
        ("Ñandú", "b", None),
        ("Otro", "a", 1),
    ]
    rows = [
        {
            "departamento": department,
            "municipio": municipality,
            "precipitacion_anual": rainfall and Decimal(rainfall),
        }
        for department, municipality, rainfall in [*readings, ("Ñandú", "a", 5000)]
    ]
    climate_df = create_table_df(spark, "raw_clima_datos", rows, anho=2000).selectExpr(
        "*",
        "'a.xlsx' AS archivo_origen",
        "id AS fila",
        f"if(id = {len(rows)}, 'anho', NULL) AS motivo",
    )
    assert collect_rows(aggregate_climate_by_department(climate_df, departments)) == [
        (1, 2000, 3, None, 200.0, None)
    ]
