"""Columns, defaults and constraints for the sixteen warehouse tables and the jobs' working tables.

Parquet does not enforce constraints, so they are declared here as metadata and validated by
:mod:`ghg_ledger.operators.constraints`.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from ghg_ledger.vocabulary import DOCUMENT_STATES, RUN_RESULTS, SECTORS, VALUE_TYPES

DECIMAL = "decimal(38,18)"
VALID_YEARS = range(1990, 2101)


class RunDefault(Enum):
    """A column default supplied at runtime; each value names the run attribute that provides it."""

    TIME = "time"
    USER = "user"
    BATCH = "batch_id"
    RELEASE = "release"


@dataclass(frozen=True)
class Field:
    """A column definition. ``parent`` is the table and column it references as a foreign key.

    ``derived`` is a SQL expression that computes the column when the row is inserted.
    """

    name: str
    type: str = "string"
    required: bool = False
    default: object = None
    allowed: range | tuple[str, ...] | None = None
    parent: tuple[str, str] | None = None
    derived: str | None = None


def fields_to_ddl(fields: Iterable[Field]) -> str:
    """Return the fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is its ID. Each ``unique`` entry lists the expressions of a unique key.

    ``sliced_by`` lists the integer partition columns; each partition is stored and rewritten independently.
    Partitions can be further split into buckets by the hash of ``bucket_key``.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    sliced_by: tuple[str, ...] = ()
    bucket_key: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return fields_to_ddl(self.fields)


ACTIVITY_SHEET_FIELDS = (
    Field("anho", "int", allowed=VALID_YEARS),
    Field("departamento"),
    Field("municipio"),
    Field("sector_ipcc"),
    Field("categoria_nivel1"),
    Field("categoria_nivel2"),
    Field("categoria_nivel3"),
    Field("codigo_ipcc"),
    Field("tier1_2"),
    Field("dato_actividad", DECIMAL),
    Field("unidad_actividad"),
    Field("tipo_dato_actividad"),
)
CLIMATE_SHEET_FIELDS = (
    Field("anho", "int"),
    Field("departamento"),
    Field("municipio"),
    Field("temperatura_media_anual", DECIMAL),
    Field("temperatura_maxima_media", DECIMAL),
    Field("temperatura_minima_media", DECIMAL),
    Field("precipitacion_anual", DECIMAL),
    Field("precipitacion_estacion_lluviosa", DECIMAL),
    Field("precipitacion_estacion_seca", DECIMAL),
    Field("humedad_relativa_media", DECIMAL),
    Field("evapotranspiracion_potencial", DECIMAL),
    Field("evapotranspiracion_real", DECIMAL),
)

# Natural keys that identify a fact within one inventory version.
ACTIVITY_KEY = ("anho", "departamento_id", "categoria_id", "tipo_dato")
VALUE_KEY = ("variable_etf_id", "anho")

_LOADED_AT = Field("cargado_en", "timestamp", default=RunDefault.TIME)
_VERSION = Field(
    "version_id", "bigint", required=True, parent=("dim_versiones", "version_id")
)
_YEAR = Field("anho", "int", required=True, parent=("dim_anhos", "anho"))
_ACTIVITY_PARTITIONING = {
    "sliced_by": ("version_id", "anho"),
    "bucket_key": ACTIVITY_KEY[1:],
}

_TABLES = (
    Table(
        "staging",
        "raw_afolu_datos",
        (
            Field("id", "bigint"),
            *ACTIVITY_SHEET_FIELDS,
            Field("archivo_origen"),
            _LOADED_AT,
            Field("id_lote_carga", default=RunDefault.BATCH),
        ),
    ),
    Table(
        "staging",
        "raw_clima_datos",
        (Field("id", "bigint"), *CLIMATE_SHEET_FIELDS, _LOADED_AT),
    ),
    Table(
        "staging",
        "raw_sector_json",
        (
            Field("id", "bigint"),
            Field("sector", required=True),
            Field("anho_desde", "int"),
            Field("anho_hasta", "int"),
            Field("metadata_ver"),
            Field("data_version"),
            Field("contenido", required=True),
            Field("archivo_origen"),
            _LOADED_AT,
            Field("checksum_sha256", derived="sha2(contenido, 256)"),
            Field("tramo", "bigint", derived="id DIV 4096"),
        ),
        sliced_by=("tramo",),
    ),
    Table(
        "inventario",
        "dim_versiones",
        (
            Field("version_id", "bigint"),
            Field("nombre_version", required=True),
            Field("anho_base_desde", "int", required=True),
            Field("anho_base_hasta", "int", required=True),
            Field("activa", "boolean", required=True, default=False),
            Field("descripcion"),
            Field("creada_en", "timestamp", default=RunDefault.TIME),
        ),
        unique=(("nombre_version",), ("nullif(activa, false)",)),
    ),
    Table(
        "inventario",
        "dim_anhos",
        (
            Field("anho_id", "int"),
            Field("anho", "int", required=True, allowed=VALID_YEARS),
        ),
        unique=(("anho",),),
    ),
    Table(
        "inventario",
        "dim_departamentos",
        (
            Field("departamento_id", "bigint"),
            Field("codigo_dep"),
            Field("nombre", required=True),
            Field("region"),
        ),
        unique=(("codigo_dep",), ("nombre",)),
    ),
    Table(
        "inventario",
        "dim_gases",
        (
            Field("gas_id", "int"),
            Field("codigo", required=True),
            Field("nombre", required=True),
            Field("nombre_etf"),
        ),
        unique=(("codigo",),),
    ),
    Table(
        "inventario",
        "dim_categorias_ipcc",
        (
            Field("categoria_id", "bigint"),
            Field("codigo_ipcc", required=True),
            Field("sector", required=True),
            Field("nivel", "int", required=True, allowed=range(1, 5)),
            Field("nombre_es", required=True),
            Field("nombre_etf"),
            Field("codigo_padre", parent=("dim_categorias_ipcc", "codigo_ipcc")),
            Field("activa", "boolean", default=True),
        ),
        unique=(("codigo_ipcc",),),
    ),
    Table(
        "inventario",
        "dim_variables_etf",
        (
            Field("variable_etf_id", "bigint"),
            Field("variable_uid", required=True),
            Field("codigo_ipcc"),
            Field("nombre_completo", required=True),
            Field("medida", required=True),
            Field("gas_codigo"),
            Field("parametro"),
            Field("unidad"),
            Field("sector", allowed=SECTORS),
            Field("es_calculada", "boolean", default=False),
            Field("es_editable", "boolean", default=True),
            Field("nke_permitido", "boolean", default=True),
            Field("node_uid"),
            Field("metadata_ver", default=RunDefault.RELEASE),
        ),
        unique=(("variable_uid",),),
    ),
    Table(
        "inventario",
        "dim_tipos_dato",
        (
            Field("tipo_dato_id", "int"),
            Field("codigo", required=True),
            Field("descripcion", required=True),
            Field("unidad_base"),
            Field("tipo_dato"),
        ),
        unique=(("codigo",),),
    ),
    Table(
        "inventario",
        "fact_datos_actividad",
        (
            Field("dato_actividad_id", "bigint"),
            _VERSION,
            _YEAR,
            Field(
                "departamento_id",
                "bigint",
                parent=("dim_departamentos", "departamento_id"),
            ),
            Field(
                "categoria_id",
                "bigint",
                required=True,
                parent=("dim_categorias_ipcc", "categoria_id"),
            ),
            Field("tipo_dato", required=True),
            Field("valor", DECIMAL),
            Field("unidad", required=True),
            Field("tier"),
            Field("fuente"),
            Field("metodo_empalme"),
            Field("id_lote_carga"),
            _LOADED_AT,
        ),
        unique=(("version_id", *ACTIVITY_KEY),),
        **_ACTIVITY_PARTITIONING,
    ),
    Table(
        "inventario",
        "fact_valores_etf",
        (
            Field("valor_etf_id", "bigint"),
            _VERSION,
            Field(
                "variable_etf_id",
                "bigint",
                required=True,
                parent=("dim_variables_etf", "variable_etf_id"),
            ),
            _YEAR,
            Field("valor_tipo", required=True, allowed=VALUE_TYPES),
            Field("valor_numerico", DECIMAL),
            Field("valor_nk", "int"),
            Field("valor_dropdown"),
            Field("descripcion"),
            Field("origen", required=True),
            _LOADED_AT,
        ),
        unique=(("version_id", *VALUE_KEY),),
        sliced_by=("version_id", "anho"),
        bucket_key=("variable_etf_id",),
    ),
    Table(
        "inventario",
        "ref_nk_codigos",
        (
            Field("codigo_nk", "int"),
            Field("significado", required=True),
            Field("descripcion", required=True),
        ),
    ),
    Table(
        "etf_output",
        "json_generados",
        (
            Field("json_id", "bigint"),
            _VERSION,
            Field("sector", required=True),
            Field("anho_desde", "int", required=True),
            Field("anho_hasta", "int", required=True),
            Field("metadata_ver_etf", required=True, default=RunDefault.RELEASE),
            Field("contenido", required=True),
            Field("checksum_sha256"),
            Field("estado", required=True, default="borrador", allowed=DOCUMENT_STATES),
            Field("errores_cli"),
            Field("generado_en", "timestamp", default=RunDefault.TIME),
            Field("generado_por", default=RunDefault.USER),
            Field("construccion_id", "bigint"),
            Field("ubicacion"),
        ),
        sliced_by=("version_id", "construccion_id"),
    ),
    Table(
        "auditoria",
        "log_etapas",
        (
            Field("log_id", "bigint"),
            Field("etapa", required=True),
            Field("version_id", "bigint"),
            Field("sector"),
            Field("json_id", "bigint"),
            Field("resultado", required=True, allowed=RUN_RESULTS),
            Field("mensaje"),
            Field("detalle"),
            Field("duracion_ms", "int"),
            Field("ejecutado_en", "timestamp", default=RunDefault.TIME),
            Field("ejecutado_por", default=RunDefault.USER),
        ),
    ),
    Table(
        "auditoria",
        "control_calidad",
        (
            Field("control_id", "bigint"),
            Field("version_id", "bigint", parent=("dim_versiones", "version_id")),
            Field("anho", "int", parent=("dim_anhos", "anho")),
            Field("sector"),
            Field("dimension_calidad", required=True),
            Field("indicador", required=True),
            Field("evaluados", "bigint"),
            Field("afectados", "bigint"),
            Field("valor_obtenido", "double"),
            Field("umbral_aceptable", "double"),
            Field("aprobado", "boolean"),
            Field("observacion"),
            Field("evaluado_en", "timestamp", default=RunDefault.TIME),
        ),
    ),
)
TABLES = {table.name: table for table in _TABLES}
NAMESPACES = tuple(dict.fromkeys(table.namespace for table in _TABLES))


def _fields(**types: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name, data_type in types.items())


_FACT_KEY = (
    _VERSION,
    _YEAR,
    *_fields(departamento_id="bigint", categoria_id="bigint", tipo_dato="string"),
)
_MEASURE_FIELDS = _fields(
    valor=DECIMAL, unidad="string", tier="string", id_lote_carga="string"
)

_WORKING_TABLES = (
    Table(
        "staging",
        "archivos_sector",
        (
            *_fields(
                entrega_id="bigint",
                archivo_id="bigint",
                carga_id="bigint",
                sector="string",
                ruta="string",
            ),
            *_fields(
                ubicacion="string",
                bytes="bigint",
                modificado_en="timestamp",
                huella="bigint",
                valores="bigint",
            ),
            *_fields(
                anho_desde="int",
                anho_hasta="int",
                metadata_ver="string",
                data_version="string",
            ),
            _LOADED_AT,
        ),
    ),
    Table(
        "staging",
        "elementos_sector",
        (
            *_fields(
                carga_id="bigint",
                archivo_id="bigint",
                pos="bigint",
                variable_uid="string",
                anho="int",
            ),
            *_fields(
                valor_tipo="string",
                valor_numerico=DECIMAL,
                valor_nk="int",
                valor_dropdown="string",
            ),
            *_fields(
                descripcion="string",
                variable_etf_id="bigint",
                motivo="string",
                vigente="boolean",
            ),
        ),
        sliced_by=("carga_id",),
    ),
    Table(
        "staging",
        "cargas_actividad",
        (
            *_fields(
                carga="int",
                version_id="bigint",
                entregas="array<string>",
                terminada="boolean",
            ),
            _LOADED_AT,
        ),
    ),
    Table(
        "staging",
        "aportes_actividad",
        (Field("id", "bigint"), *_FACT_KEY, Field("municipio"), *_MEASURE_FIELDS),
        **_ACTIVITY_PARTITIONING,
    ),
    Table(
        "staging",
        "actividad_original",
        (
            *_FACT_KEY,
            Field(
                "original",
                f"struct<{fields_to_ddl(_MEASURE_FIELDS)}, fuente string, metodo_empalme string>",
            ),
        ),
        **_ACTIVITY_PARTITIONING,
    ),
    Table(
        "auditoria",
        "cambios_actividad",
        (
            Field("carga", "int"),
            *_FACT_KEY,
            *_fields(cambio="string", valor_anterior=DECIMAL),
            *_MEASURE_FIELDS,
        ),
    ),
)
# Job state persisted between runs. These tables are not registered for SQL queries.
WORKING_TABLES = {table.name: table for table in _WORKING_TABLES}

# Deliveries stored outside the warehouse: archived files, extracted catalog records and departmental series.
DELIVERY_SCHEMAS = {
    "archivos_entrada": "ruta string, modificado_en timestamp, contenido binary",
    "raw_catalogo": (
        "registro_id bigint, archivo string, pos int, uid string, name string, "
        "role_node_uid string, node_uid string, atributos string"
    ),
    "raw_series_actividad": f"id bigint, {fields_to_ddl(TABLES['fact_datos_actividad'].fields[1:])}",
}


def get_dependent_tables(table_name: str) -> list[str]:
    """Return the other tables that reference ``table_name`` directly or transitively, children before parents."""
    dependents: list[str] = []
    for table in _TABLES:
        if table.name != table_name and any(
            field.parent and field.parent[0] == table_name for field in table.fields
        ):
            dependents += [*get_dependent_tables(table.name), table.name]
    return list(dict.fromkeys(dependents))
