"""A small synthetic extract with low-cardinality columns, so nulls, ties, duplicates and extreme values are common."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product
from random import Random

from tests.deliveries import ROLES
from tests.support import create_table_df, uid

_TIMESTAMPS = [
    None,
    *(
        datetime(2025, month, 1, hour, tzinfo=UTC)
        for month in (1, 2)
        for hour in (0, 23)
    ),
]
_NUMBERS = [
    None,
    *map(
        Decimal,
        ["0", "1", "1", "2", "-2.5", "1e-18", "100", "123456789012.123456789012345678"],
    ),
]
_UIDS = [
    None,
    "",
    "bad",
    f" {uid(1)}",
    f"{uid(1)}\n",
    uid(1).upper(),
    f"{{{uid(2)}}}",
    f"urn:uuid:{uid(40)}",
]
_UIDS += [uid(number) for number in (1, 1, 2, 3, 4, 5, 40, 41, 42)] + [
    uid(41).replace("-", "")
]
_TOKENS = [
    "3.A.1.a. Herds",
    "4(II).A",
    "1.A.3.b.iii",
    "3.",
    "",
    "Area",
    " Area",
    "no gas",
    "CH₄",
    "CO2",
    "a [b",
]
_TOKENS += ["Annual domestic harvest", 'say "hi",\r\n\\', "🌳" * 300]
_CATEGORY_CODES = [
    "3",
    "3.A",
    "3.A.1",
    "3.A.1.a",
    "3.A.1.a.i",
    "4",
    "4.A",
    "4.B",
    "4.C",
    "4.D",
]
_PARENT_CODES = [None, "3", "3.A", "3.A.1", "3.A.1.a", "4", "4.B", "4.A", "4.B", "gone"]
_DATA_TYPES = ["dato_actividad", "dato_actividad", "factor_emision", "emision", "otro"]
_YEARS = [1989, 1990, 1991, 1995, 2024, 2025]
_SECTORS = [*ROLES, "afolu", None]
_FLAGS = [True, False, None]


def _generate_document(rng):
    """Return a sector JSON document with mixed-type fields, occasionally malformed on purpose."""
    field_values = {
        "variable_uid": [*map(json.dumps, _UIDS), *[json.dumps(uid(3))] * 8, "7"],
        "year": ["1990"] * 6
        + ["1991"] * 6
        + ["1989", "1990.0", '"1990"', "null", "4294967296"],
        "type": ['"numeric"'] * 5
        + ['"NK"'] * 3
        + ['"dropdown"'] * 2
        + ['"nk"', "null"],
        "value": [
            "1",
            "1.0",
            "1e0",
            "256",
            "2.5",
            "1.234567890123456789012e3",
            "3e25",
            '"T1"',
            '"1"',
            "null",
            "[1]",
            "true",
        ],
        "description": ['"note"', "null", "5"],
    }

    def generate_element():
        fields = [
            f'"{key}":{rng.choice(values)}'
            for key, values in field_values.items()
            if rng.random() < 0.95
        ]
        return "{" + ",".join(fields) + "}"

    elements = [generate_element() for _ in range(rng.choice([0, 2, 6, 12]))]
    version = rng.choice(
        ['"version":{"metadata_ver":"1.30.4"},'] * 4
        + ['"version":{"metadata_ver":"1.29"},', ""]
    )
    text = f'{{{version}"data":{{"values":[{",".join(elements)}]}}}}'
    return rng.choice([text] * 8 + [text[:-1], text + "]", '{"data":{}}'])


def _tables(rng):
    def generate_rows(num_rows, **domains):
        return [
            {
                column: values() if callable(values) else rng.choice(values)
                for column, values in domains.items()
            }
            for _ in range(num_rows)
        ]

    def generate_keyed_rows(key_columns, keys, **domains):
        return [
            dict(zip(key_columns, key, strict=True)) | generate_rows(1, **domains)[0]
            for key in keys
        ]

    def generate_name():
        return "".join(
            f"[{token}]" for token in rng.choices(_TOKENS, k=rng.randrange(6))
        )

    versions = [
        (1, "a", 1990, 1995, True),
        (2, "b", 1990, 2019, False),
        (4, "c", 1991, 1999, True),
        (6, "d", 1990, 2024, False),
    ]
    value_keys = rng.sample(
        list(
            product(
                [1, 2, 4, 7], [1, 2, 3, 4, 5, 31, 32, 99], [*range(1989, 2001), 2025]
            )
        ),
        370,
    )
    emission_domains = {
        "nombre_completo": ["x"],
        "medida": ["Emissions"],
        "gas_codigo": ["CO2"],
        "unidad": ["kt"],
        "sector": ["lulucf"],
    }
    return {
        "dim_versiones": generate_keyed_rows(
            [
                "version_id",
                "nombre_version",
                "anho_base_desde",
                "anho_base_hasta",
                "activa",
            ],
            versions,
        ),
        "dim_departamentos": generate_keyed_rows(
            ["nombre"],
            [["Ñandú"], ["Alto Río"], ["NANDU"], ["Alto Rey"]],
            codigo_dep=["01", None],
        ),
        "dim_categorias_ipcc": generate_keyed_rows(
            ["codigo_ipcc", "codigo_padre"],
            zip(_CATEGORY_CODES, _PARENT_CODES, strict=True),
            sector=["Agricultura", "UTCUTS"],
            nivel=[0, 1, 2, 3, 5],
            nombre_es=["x"],
        ),
        "dim_variables_etf": generate_keyed_rows(
            ["variable_uid"],
            [[uid(number)] for number in range(1, 31)],
            codigo_ipcc=[None, *_CATEGORY_CODES[:4], "4.B"],
            nombre_completo=["", "é\n"],
            medida=["Emissions"] * 3 + ["Activity Data", "Implied emission factor"],
            gas_codigo=[None, "CH4", "CH4", "CO2"],
            unidad=["kt"] * 4 + [None],
            sector=_SECTORS,
            es_calculada=[False, *_FLAGS],
            es_editable=_FLAGS,
            nke_permitido=_FLAGS,
        )
        + generate_keyed_rows(
            ["variable_uid", "codigo_ipcc"],
            [[uid(31), "4.A.1.."], [uid(32), "4..B"]],
            **emission_domains,
        ),
        "raw_catalogo": generate_rows(
            120,
            archivo=["a", "b"],
            pos=range(1000),
            uid=_UIDS,
            name=lambda: rng.choice(
                [generate_name(), f"[{rng.choice(_TOKENS[:4])}]{generate_name()}", None]
            ),
            role_node_uid=[*ROLES.values(), ROLES["waste"].upper(), None],
            node_uid=_UIDS,
            atributos=[
                None,
                "[]",
                "{",
                '{"is_editable": null}',
                '{"is_calculated": true, "nke_allowed": false}',
            ],
        ),
        "raw_sector_json": generate_rows(
            40, sector=list(ROLES), contenido=lambda: _generate_document(rng)
        ),
        "raw_afolu_datos": generate_rows(
            900,
            anho=[None, 1989, 2101] + [1990] * 9 + [2024] * 3,
            departamento=[
                None,
                " ",
                "Ñandú",
                " nandu ",
                "N\u0303andu\u0301",
                "ALTO RIO",
                "Alto Rex",
                "Lejano Oeste",
            ],
            municipio=[None, "a", "A", "b"],
            codigo_ipcc=[None, "9", " 3.A ", *_CATEGORY_CODES[:4]],
            tier1_2=[None, "T1", "T2"],
            dato_actividad=_NUMBERS,
            unidad_actividad=["ha"] * 12 + ["kt", " ", None],
            tipo_dato_actividad=[*_DATA_TYPES, "", None],
            archivo_origen=[None, "a", "b"],
            cargado_en=_TIMESTAMPS,
            id_lote_carga=[None, "x", "y"],
        ),
        "fact_datos_actividad": generate_rows(
            700,
            version_id=[2, 4, 4, 4, 9],
            anho=_YEARS,
            departamento_id=[None, None, 1, 2, 77],
            categoria_id=[1, 2, 3, 4, 5, 8, 77],
            tipo_dato=_DATA_TYPES,
            valor=_NUMBERS,
            unidad=["ha"] * 5 + ["kt"],
            metodo_empalme=[None, "varianza"],
            id_lote_carga=[None, "y", "z"],
        ),
        "fact_valores_etf": generate_keyed_rows(
            ["valor_etf_id", "version_id", "variable_etf_id", "anho"],
            [(2**33 + 2 * index, *key) for index, key in enumerate(value_keys)],
            valor_tipo=["numeric"] * 9 + ["NK", "NK", "dropdown", "Numeric"],
            valor_numerico=_NUMBERS,
            valor_nk=[None, None, 0, 256, 288, 2056, -1],
            valor_dropdown=[None, None, "", "T1"],
            descripcion=[None, '"}\\'],
            origen=["manual", "etl_afolu"],
            cargado_en=_TIMESTAMPS,
        ),
        "json_generados": generate_rows(
            50,
            version_id=[4, 4, 9],
            sector=["afolu", "waste"],
            anho_desde=[1990, 1991],
            anho_hasta=[1990, 1991],
            metadata_ver_etf=["1.30.4"],
            contenido=lambda: _generate_document(rng),
            estado=["borrador", "con_errores", "Borrador"],
            errores_cli=[None, "[]"],
            generado_en=_TIMESTAMPS,
        ),
        "log_etapas": generate_rows(
            250,
            etapa=["fix_cli", "import_etf", "generate_json"],
            version_id=[None, 4],
            sector=[None, "afolu"],
            json_id=[None, 1, 2, 3, 4],
            resultado=["ok", "warning", "error", "error", "OK"],
            mensaje=[None, "a", "b"],
            detalle=[
                None,
                "{",
                '{"total_insertadas": 3000000000}',
                '{"total_insertadas": "3", "filas_en_cuarentena": 2.0}',
            ],
            duracion_ms=[None, 1, 2**31 - 1],
            ejecutado_en=_TIMESTAMPS,
        ),
    }


def write_edge_case_extract(spark, output_dir, seed=1):
    for name, rows in _tables(Random(seed)).items():
        create_table_df(spark, name, rows).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
