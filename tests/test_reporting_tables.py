"""Tests for the annual emissions tables and base unit validation, using hand-computed cases."""

import pytest

from ghg_ledger.plans.data_types import set_data_types
from ghg_ledger.plans.reporting_tables import build_reporting_tables
from ghg_ledger.table_names import DATA_TYPES
from tests.support import collect_rows


def test_reporting_tables_are_empty_without_active_version(warehouse):
    tables = build_reporting_tables(warehouse)
    assert (collect_rows(tables.cells), tables.result) == ([], "warning")


def test_set_data_types_preserves_ids_and_rejects_duplicate_codes(warehouse):
    set_data_types(warehouse, [("A", "area", "ha"), ("B", "mass", "t")])
    set_data_types(warehouse, [("C", "area", "ha"), ("B", "mass", "kt")])
    with pytest.raises(ValueError, match="more than once: D"):
        set_data_types(warehouse, [("D", "area", "ha"), ("D", "mass", "t")])
    stored_rows = collect_rows(
        warehouse.read(DATA_TYPES), "tipo_dato_id", "codigo", "unidad_base"
    )
    assert stored_rows == [(2, "B", "kt"), (3, "C", "ha")]
