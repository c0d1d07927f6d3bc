"""Parse and serialize sector JSON, the format used to deliver and submit reported values.

A document is ``{"version": {"metadata_ver", "data_version"}, "data": {"values": [element, ...]}}``
and an element has ``variable_uid``, ``year``, ``type``, ``value`` and an optional ``description``.
"""

import json
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import once, repartition_if_small
from ghg_ledger.functions.json_fields import (
    json_integer,
    json_number,
    json_string,
    preserve_number_precision,
    parse_json,
)
from ghg_ledger.functions.numbers import plain_digits
from ghg_ledger.functions.text import recode
from ghg_ledger.sources.folders import read_files
from ghg_ledger.vocabulary import PAYLOAD_COLUMNS, RELEASE

VERSION_FIELDS = ("metadata_ver", "data_version")
VALUE_COLUMNS = ("valor_tipo", *PAYLOAD_COLUMNS.values())
ELEMENT_COLUMNS = ("variable_uid", "anho", *VALUE_COLUMNS, "descripcion")

_DOCUMENT_SCHEMA = """struct<
    version: struct<metadata_ver: variant, data_version: variant>,
    data: struct<values: array<struct<
        variable_uid: variant, year: variant, type: variant, value: variant, description: variant>>>>"""


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archivo_origen`` and ``contenido`` for each ``.json`` file under ``folder``."""
    return read_files(spark, folder, "*.json").selectExpr(
        "ruta AS archivo_origen", "string(contenido) AS contenido"
    )


@lru_cache(maxsize=1)
def _cached_parse_expr(_: SparkContext) -> Column:
    """Return the parse expression, cached per SparkContext because building it takes about 700 JVM calls."""
    return once(
        parse_json(
            preserve_number_precision(F.col("contenido"), "value"), _DOCUMENT_SCHEMA
        )
    )


def parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse ``contenido`` and add ``valid`` (true for a valid JSON object), the version fields and ``elementos``."""
    parsed_df = chunks_df.withColumn(
        "document", _cached_parse_expr(chunks_df.sparkSession.sparkContext)
    )
    version_cols = {
        key: json_string(F.col(f"document.version.{key}")) for key in VERSION_FIELDS
    }
    document_cols = {
        "valid": F.isnotnull("document"),
        **version_cols,
        "elementos": F.col("document.data.values"),
    }
    return parsed_df.withColumns(document_cols).drop("document")


def parse_documents(
    documents_df: DataFrame, skip_repartition: bool = False
) -> DataFrame:
    """Parse ``contenido`` and add ``legible``, ``metadata_ver``, ``data_version`` and ``elementos``.

    A document is readable if it is entirely valid JSON with an array at ``data.values``; otherwise the
    other three columns are null. Set ``skip_repartition`` if documents are already evenly distributed across files.
    """
    is_readable = F.isnotnull("elementos")
    version_cols = {key: F.when(is_readable, F.col(key)) for key in VERSION_FIELDS}
    parsed_df = parse_chunks(
        documents_df if skip_repartition else repartition_if_small(documents_df)
    ).withColumnRenamed("valid", "legible")
    return parsed_df.withColumns({"legible": is_readable, **version_cols})


def with_document_stats(parsed_df: DataFrame) -> DataFrame:
    """Add each parsed document's element count and its minimum and maximum year."""
    years = F.transform("elementos", lambda element: json_integer(element["year"]))
    stats_cols = {
        "anho_desde": F.array_min("anhos"),
        "anho_hasta": F.array_max("anhos"),
        "valores": F.array_size("anhos").cast("bigint"),
    }
    return parsed_df.withColumn("anhos", years).withColumns(stats_cols).drop("anhos")


def flatten_values(
    parsed_df: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode documents into one typed row per element, with ``passthrough_cols``, ``pos`` and ``ELEMENT_COLUMNS``.

    Fields of the wrong JSON type become null. ``con_valor`` indicates whether the element had a non-null value.
    With ``keep_empty``, a document without elements produces one row with a null ``pos``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    elements_df = parsed_df.select(
        *passthrough_cols, explode("elementos").alias("pos", "element")
    )
    value_type = F.col("valor_tipo")
    value = F.col("element.value")
    typed_struct = F.struct(
        json_string(F.col("element.variable_uid")).alias("variable_uid"),
        json_integer(F.col("element.year")).alias("anho"),
        value_type,
        F.when(value_type == "numeric", json_number(value)).alias("valor_numerico"),
        F.when(value_type == "NK", json_integer(value)).alias("valor_nk"),
        F.when(value_type == "dropdown", json_string(value)).alias("valor_dropdown"),
        json_string(F.col("element.description")).alias("descripcion"),
        (value.isNotNull() & ~F.is_variant_null(value)).alias("con_valor"),
    )
    with_type_df = elements_df.withColumn(
        "valor_tipo", json_string(F.col("element.type"))
    )
    return with_type_df.select(
        *passthrough_cols, "pos", once(typed_struct).alias("typed")
    ).select(*passthrough_cols, "pos", "typed.*")


def element_json(uid: Column | None = None) -> Column:
    """Serialize a row's ``ELEMENT_COLUMNS`` as a JSON element, omitting null fields.

    If given, ``uid`` overrides the ``variable_uid`` column.
    """
    value_type = F.col("valor_tipo")
    uid = F.col("variable_uid") if uid is None else uid.alias("variable_uid")
    fields = map(
        F.expr, ("anho AS year", "valor_tipo AS type", "descripcion AS description")
    )
    dropdown_value = F.when(value_type == "dropdown", F.col("valor_dropdown")).alias(
        "value"
    )
    base_json = F.to_json(
        F.struct(uid, *fields, dropdown_value), {"ignoreNullFields": "true"}
    )
    # to_json would pad every number to 18 decimal places, so numbers are formatted separately and appended.
    number_str = recode(
        value_type,
        {
            "numeric": plain_digits(F.col("valor_numerico")),
            "NK": F.col("valor_nk").cast("string"),
        },
    )
    return F.concat_ws(
        "",
        F.rtrim(base_json, F.lit("}")),
        F.concat(F.lit(',"value":'), number_str),
        F.lit("}"),
    )


def document_envelope(release: str = RELEASE) -> tuple[str, str]:
    """Return the JSON prefix and suffix that wrap a document's elements for a catalog ``release``."""
    version = json.dumps(
        {"metadata_ver": release, "data_version": "1"}, separators=(",", ":")
    )
    return f'{{"version":{version},"data":{{"values":[', "]}}"


def document_json(elements: Column, release: str = RELEASE) -> Column:
    """Build the JSON document for a catalog ``release`` from an array of serialized elements."""
    prefix, suffix = document_envelope(release)
    return F.concat(F.lit(prefix), F.array_join(elements, ","), F.lit(suffix))
