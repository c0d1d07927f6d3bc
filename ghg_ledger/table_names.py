"""Name constants for the tables that the jobs read and write. See :mod:`ghg_ledger.schemas` for their definitions."""

INBOX = "archivos_entrada"
CATALOG_RECORDS = "raw_catalogo"
RAW_SERIES = "raw_series_actividad"
STAGED_ACTIVITY = "raw_afolu_datos"
STAGED_DOCUMENTS = "raw_sector_json"

VERSIONS = "dim_versiones"
YEARS = "dim_anhos"
DEPARTMENTS = "dim_departamentos"
CATEGORIES = "dim_categorias_ipcc"
VARIABLES = "dim_variables_etf"
DATA_TYPES = "dim_tipos_dato"
ACTIVITY = "fact_datos_actividad"
VALUES = "fact_valores_etf"

DOCUMENTS = "json_generados"
AUDIT_LOG = "log_etapas"
CONTROLS = "control_calidad"

SECTOR_FILES = "archivos_sector"
SECTOR_ELEMENTS = "elementos_sector"
ACTIVITY_RUNS = "cargas_actividad"
ACTIVITY_SHARES = "aportes_actividad"
ORIGINAL_ACTIVITY = "actividad_original"
ACTIVITY_CHANGES = "cambios_actividad"
