"""Build the variable dimension from catalogue records: parsing, validation and surrogate key assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghg_ledger.execution import once
from ghg_ledger.functions import names
from ghg_ledger.functions.json_fields import json_boolean
from ghg_ledger.functions.text import recode
from ghg_ledger.functions.uids import canonical_uid, is_malformed_uid, is_valid_uid
from ghg_ledger.operators.keyed import null_safe_join, keep_first
from ghg_ledger.operators.numbering import with_row_number
from ghg_ledger.schemas import TABLES
from ghg_ledger.vocabulary import GAS_CODES, RELEASE, ROLE_SECTORS, SECTORS

_DIMENSION = TABLES["dim_variables_etf"]
_FLAG_SOURCES = {
    "es_calculada": "is_calculated",
    "es_editable": "is_editable",
    "nke_permitido": "nke_allowed",
}

NAME_COLUMNS = (
    "codigo_ipcc",
    "medida",
    "medida_fallback",
    "gas_codigo",
    "parametro",
    "unidad",
)
PARSED_COLUMNS = (*_DIMENSION.columns[1:], "medida_fallback")
QUARANTINE_RESULTS = ("null_uid", "invalid_uid", "already_loaded", "repeat")
DRIFT_FIELDS = ("sector", "codigo_ipcc", "medida", "gas_codigo", "parametro", "unidad")


def parse_names(records: DataFrame) -> DataFrame:
    """Add each record's ``sector`` and the ``NAME_COLUMNS`` parsed from its name.

    The measure is the first keyword in the name, otherwise its third token. A shorter name falls back
    to its first token, or to a placeholder, and is flagged with ``medida_fallback``.
    """
    tokens = F.col("_tokens")
    keyword = F.col("_keyword")
    tokenized = records.withColumns(
        {
            "sector": names.role_sector(F.col("role_node_uid")),
            "_tokens": names.name_tokens(F.col("name")),
        }
    )
    matched = tokenized.withColumns(
        {
            "_keyword": names.measure_keyword(tokens, F.col("sector")),
            "_gas": names.gas_label(tokens),
        }
    )
    name_columns = {
        "codigo_ipcc": names.category_code(tokens),
        "medida": F.coalesce(
            keyword,
            F.get(tokens, 2),
            F.get(tokens, 0),
            F.lit(names.UNCLASSIFIED_MEASURE),
        ),
        "medida_fallback": keyword.isNull() & (F.size(tokens) < 3),
        "gas_codigo": recode(F.col("_gas"), GAS_CODES),
        "parametro": F.try_element_at(tokens, F.lit(-2)),
        "unidad": F.try_element_at(tokens, F.lit(-1)),
    }
    return matched.withColumns(name_columns).drop("_tokens", "_keyword", "_gas")


def parse_variables(
    records: DataFrame, sectors: Sequence[str] = SECTORS, release: str = RELEASE
) -> DataFrame:
    """Parse the records of ``sectors`` into ``orden`` and ``PARSED_COLUMNS``, without normalizing uids.

    A flag whose key is missing takes the dimension's default, while a JSON null stays null.
    """
    roles = [role for role, sector in ROLE_SECTORS.items() if sector in sectors]
    defaults = {field.name: field.default for field in _DIMENSION.fields}
    flags = {
        column: F.when(F.col(key).isNull(), defaults[column]).otherwise(
            json_boolean(F.col(key))
        )
        for column, key in _FLAG_SOURCES.items()
    }
    attributes = {
        "variable_uid": F.col("uid"),
        "nombre_completo": names.display_name(F.col("name"), F.col("uid")),
        "metadata_ver": F.lit(release),
    }
    selected = records.filter(F.col("role_node_uid").isin(roles))
    return (
        parse_names(selected)
        .withColumns(flags | attributes)
        .select("orden", *PARSED_COLUMNS)
    )


def normalize_uids(records: DataFrame) -> DataFrame:
    """Return each record's ``orden``, its canonical variable and node uids, and their validation flags."""
    uid, node_uid = F.col("uid"), F.col("node_uid")
    return records.select(
        "orden",
        is_valid_uid(uid).alias("uid_valido"),
        canonical_uid(uid).alias("variable_uid"),
        canonical_uid(node_uid).alias("node_uid"),
        is_malformed_uid(node_uid).alias("node_anulado"),
    )


def filter_valid_variables(parsed: DataFrame) -> DataFrame:
    """Return the first record per valid uid, i.e. the variables an initial load would not quarantine."""
    return keep_first(
        parsed.filter(is_valid_uid(F.col("variable_uid"))), ["variable_uid"], "orden"
    )


def with_canonical_uid(df: DataFrame) -> DataFrame:
    """Add ``uid_canonico``, the canonical form of ``variable_uid``."""
    return df.withColumn("uid_canonico", once(canonical_uid(F.col("variable_uid"))))


def with_exists_flag(
    df: DataFrame,
    existing: DataFrame | None,
    uid_column: str = "variable_uid",
    flag_column: str = "stored",
) -> DataFrame:
    """Add ``flag_column``, true where ``uid_column`` exactly matches the uid of an existing variable."""
    if existing is None:
        return df.withColumn(flag_column, F.lit(False))
    uids = (
        existing.select(F.col("variable_uid").alias(uid_column))
        .distinct()
        .withColumn(flag_column, F.lit(True))
    )
    return null_safe_join(df, uids, [uid_column], "left").fillna({flag_column: False})


def join_variables(df: DataFrame, variables: DataFrame, *columns: str) -> DataFrame:
    """Add ``uid_canonico`` and left join on it to look up the variable's id and ``columns``."""
    lookup = variables.select(
        F.col("variable_uid").alias("uid_canonico"), "variable_etf_id", *columns
    )
    deduplicated = keep_first(lookup, ["uid_canonico"], "variable_etf_id")
    return null_safe_join(
        with_canonical_uid(df), deduplicated, ["uid_canonico"], "left"
    )


def classify_variables(
    parsed: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Classify each parsed variable by the result of loading it into ``existing``.

    Adds ``uid_canonico``, ``resultado`` and ``en_cuarentena``. A variable is quarantined if its raw uid is
    null, malformed, already loaded or a duplicate of an earlier one. If the uid collides only after
    normalization (e.g. it differs only in case), the variable is ``rejected``. The rest are ``loaded``.
    """
    # Run all checks on one narrow row per distinct raw uid, then join back once.
    first_occurrences = parsed.groupBy("variable_uid").agg(
        F.min("orden").alias("_first")
    )
    uid_checks = with_exists_flag(
        with_canonical_uid(first_occurrences).filter("uid_canonico IS NOT NULL"),
        existing,
    )
    uid_checks = with_exists_flag(uid_checks, existing, "uid_canonico", "_taken")
    uid_checks = uid_checks.withColumn(
        "_winner", F.min("_first").over(Window.partitionBy("uid_canonico"))
    )
    joined = null_safe_join(parsed, uid_checks, ["variable_uid"], "left")
    result = F.expr("""CASE WHEN variable_uid IS NULL THEN 'null_uid'
                WHEN uid_canonico IS NULL THEN 'invalid_uid'
                WHEN stored THEN 'already_loaded'
                WHEN orden != _first THEN 'repeat'
                WHEN orden != _winner OR _taken THEN 'rejected'
                ELSE 'loaded' END""")
    result_columns = [
        result.alias("resultado"),
        result.isin(*QUARANTINE_RESULTS).alias("en_cuarentena"),
    ]
    return joined.select(*parsed.columns, "uid_canonico", *result_columns)


def classify_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each record's result for a load of all sectors; records with unknown roles are ``skipped``."""
    classified = classify_variables(parse_variables(records), existing)
    skipped = records.filter(names.role_sector(F.col("role_node_uid")).isNull())
    return classified.selectExpr(
        "orden", "resultado", "en_cuarentena", "uid_canonico AS variable_uid"
    ).union(
        skipped.select(
            "orden", F.lit("skipped"), F.lit(False), canonical_uid(F.col("uid"))
        )
    )


def build_dimension_rows(classified: DataFrame, first_id: int = 1) -> DataFrame:
    """Return the loaded variables with canonical uids and sequential ids from ``first_id``, in source order."""
    canonical_uids = {
        "variable_uid": F.col("uid_canonico"),
        "node_uid": canonical_uid(F.col("node_uid")),
    }
    loaded = classified.filter("resultado = 'loaded'").withColumns(canonical_uids)
    numbered = with_row_number(
        loaded.select("orden", *_DIMENSION.columns[1:]),
        ["orden"],
        "variable_etf_id",
        first_id,
    )
    return numbered.select(*_DIMENSION.columns)


def detect_release_drift(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Compare each existing variable with its first incoming record and return one row per changed field."""
    valid = with_canonical_uid(parsed).filter("uid_canonico IS NOT NULL")
    incoming = keep_first(valid, ["uid_canonico"], "orden").select(
        F.col("uid_canonico").alias("variable_uid"),
        F.struct(*DRIFT_FIELDS).alias("incoming"),
    )
    fields = ", ".join(
        f"struct('{field}' AS campo, {field} AS guardado, incoming.{field} AS entrante)"
        for field in DRIFT_FIELDS
    )
    comparisons = existing.join(incoming, "variable_uid").selectExpr(
        "variable_uid", f"inline(array({fields}))"
    )
    return comparisons.filter("NOT guardado <=> entrante")


def upsert_dimension(
    classified: DataFrame, existing: DataFrame, first_id: int
) -> DataFrame:
    """Return the dimension after upserting the variables in ``classified`` that an initial load would accept.

    Existing variables keep their ids, so their reported values stay linked. New ones get sequential ids from
    ``first_id`` in source order. ``cambio`` is ``added``, ``redefined``, ``confirmed`` or ``absent`` (missing
    from the release).
    """
    uid_column, *attributes = _DIMENSION.columns[1:]
    flagged = with_exists_flag(
        classified.filter("resultado = 'loaded'"), existing, "uid_canonico"
    )
    inserts = build_dimension_rows(flagged.filter("NOT stored"), first_id).withColumn(
        "cambio", F.lit("added")
    )
    matches = flagged.filter("stored").withColumn(
        "node_uid", canonical_uid(F.col("node_uid"))
    )
    incoming = matches.select(
        F.col("uid_canonico").alias(uid_column), F.struct(*attributes).alias("incoming")
    )
    unchanged = " AND ".join(
        f"{column} <=> incoming.{column}"
        for column in attributes
        if column != "metadata_ver"
    )
    merged = existing.join(incoming, uid_column, "left").selectExpr(
        _DIMENSION.id_column,
        uid_column,
        *(
            f"nvl2(incoming, incoming.{column}, {column}) AS {column}"
            for column in attributes
        ),
        f"CASE WHEN incoming IS NULL THEN 'absent' WHEN {unchanged} THEN 'confirmed' ELSE 'redefined' END AS cambio",
    )
    return merged.unionByName(inserts)
