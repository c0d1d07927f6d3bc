"""Domain constants for the reporting platform and the inventory."""

# Default reporting years (inclusive) for a new warehouse. The year dimension can be extended.
FIRST_YEAR = 1990
LAST_YEAR = 2024
INVENTORY_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)

# Default release of the platform's variable catalogue; can be overridden per run.
RELEASE = "1.30.4"

# Maps each role node UID in the variable catalogue to its sector.
ROLE_SECTORS = {
    "43bc1534-201c-416b-a348-e5866d69dddb": "agriculture",
    "db7b9be0-76bc-497e-a4ee-9334ec2429d2": "lulucf",
    "3665c27e-d055-47d7-8393-5f934f3ced9d": "energy",
    "fed65b84-cdad-4e38-8848-ea6af3c391bc": "ippu",
    "b1e41219-79a2-493d-ba97-de0e4d7f9d0f": "waste",
}
LAND_SECTORS = ("agriculture", "lulucf")
OTHER_SECTORS = ("energy", "ippu", "waste")
SECTORS = LAND_SECTORS + OTHER_SECTORS

# The land sectors share one submission. A unified submission covers all sectors.
LAND_SUBMISSION = "afolu"
UNIFIED_SUBMISSION = "unified"

# Maps the gas labels used in variable names to gas codes.
GAS_CODES = {
    "CO₂": "CO2",
    "CH₄": "CH4",
    "N₂O": "N2O",
    "Aggregate GHGs": "GHG_AGG",
    "HFCs": "HFC",
    "PFCs": "PFC",
    "SF₆": "SF6",
    "NF₃": "NF3",
    "no gas": None,
}

# Keywords that identify the measure in a variable name.
MEASURE_KEYWORDS = (
    "Activity Data",
    "Amount applied",
    "Annual change in stock",
    "Area",
    "Area burned",
    "Biomass burned",
    "Carbon stock change",
    "Emission factor information",
    "Emissions",
    "Gains",
    "Harvested area",
    "Implied emission factor",
    "Indirect emissions",
    "Losses",
    "Nitrogen input",
    "Population",
    "Production",
    "Source emissions",
    "Total area",
    "Total Emissions",
    "Total N excreted",
)

# Harvested wood product measures, which apply only to the land sectors.
LAND_KEYWORDS = (
    "Annual domestic harvest",
    "Annual exports of wood, and paper products + wood fuel, pulp, recovered paper, roundwood/chips",
    "Annual imports of wood, and paper products + wood fuel, pulp, recovered paper, roundwood/chips",
    "Net CO2 emissions/ removals from HWP in use",
)

# Maps bit flags to notation keys, which explain why no numeric value is reported.
NOTATION_KEYS = {
    8: "C",
    32: "NA",
    256: "NO",
    512: "NE",
    1024: "IE",
    2048: "C",
    131072: "C",
}

# Maps each reported value type to its payload column.
PAYLOAD_COLUMNS = {
    "numeric": "valor_numerico",
    "NK": "valor_nk",
    "dropdown": "valor_dropdown",
}
VALUE_TYPES = tuple(PAYLOAD_COLUMNS)

# Maps each activity fact type to the catalogue measure it is reported under.
DATA_TYPE_MEASURES = {
    "dato_actividad": "Activity Data",
    "factor_emision": "Implied emission factor",
    "emision": "Emissions",
}

# Land-sector categories that must have emission variables for a catalogue to be complete.
KEY_CATEGORY_CODES = (
    "3.A.1.a",
    "3.A.1.b",
    "3.B.1",
    "3.C.7",
    "3.D.1.a",
    "4.A.1",
    "4.A.2",
    "4.B",
    "4.C",
    "4.D",
    "4.E",
    "4.F",
)

# Valid submission document states and stage run results.
DOCUMENT_STATES = ("borrador", "validado_cli", "importado_etf", "con_errores")
RUN_RESULTS = ("ok", "warning", "error")
