"""Maintain the data type reference table and validate all activity data against it."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ghg_ledger.operators.base_units import union_activity_units, find_unit_mismatches
from ghg_ledger.operators.upsert import upsert
from ghg_ledger.sources.tables import create_literal_df
from ghg_ledger.table_names import ACTIVITY, DATA_TYPES, STAGED_ACTIVITY
from ghg_ledger.warehouse import Warehouse

DATA_TYPE_DDL = (
    "codigo string, tipo_dato string, unidad_base string, descripcion string"
)


class DataType(NamedTuple):
    """A data type code with its kind of measurement and required base unit."""

    code: str
    kind: str
    base_unit: str
    description: str = ""


USUAL_DATA_TYPES = (
    DataType("DA_HA", "dato_actividad", "ha", "Superficie"),
    DataType("DA_CABEZAS", "dato_actividad", "cabezas", "Existencias de ganado"),
    DataType("DA_T", "dato_actividad", "t", "Cantidad producida o aplicada"),
    DataType("FE_CH4", "factor_emision", "kg/unidad", "Factor de emisión de metano"),
    DataType("EMISION", "emision", "kt", "Emisión o absorción"),
)


def set_data_types(
    warehouse: Warehouse, data_types: Sequence[DataType] = USUAL_DATA_TYPES
) -> None:
    """Overwrite the table with ``data_types``, preserving existing codes' ids. Duplicate codes raise before any write."""
    data_types = [DataType(*entry) for entry in data_types]
    if duplicate_codes := [
        code
        for code, count in Counter(entry.code for entry in data_types).items()
        if count > 1
    ]:
        raise ValueError(
            f"data types are listed more than once: {', '.join(map(str, duplicate_codes))}"
        )
    updates = create_literal_df(warehouse.spark, data_types, DATA_TYPE_DDL)
    retained = warehouse.read(DATA_TYPES).join(updates, "codigo", "left_semi")
    next_id = warehouse.next_id(DATA_TYPES)
    warehouse.replace(
        DATA_TYPES, upsert(retained, updates, ["codigo"], "tipo_dato_id", next_id)
    )


def check_units(warehouse: Warehouse) -> DataFrame:
    """Return the staged rows and stored facts that do not match any stored data type."""
    activity_units = union_activity_units(
        warehouse.read(STAGED_ACTIVITY), warehouse.read(ACTIVITY)
    )
    return find_unit_mismatches(activity_units, warehouse.read(DATA_TYPES))
