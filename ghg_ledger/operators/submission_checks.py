"""Validate built submission documents against the catalogue, fact tables, audit log and previous documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.functions.values import payload
from ghg_ledger.operators.catalog import join_variables
from ghg_ledger.operators.keyed import null_safe_join, keep_last, disable_broadcast
from ghg_ledger.operators.numbering import with_row_number, with_lag
from ghg_ledger.schemas import VALUE_KEY
from ghg_ledger.sources.sector_json import flatten_values, parse_documents
from ghg_ledger.vocabulary import RUN_RESULTS

# Document history is partitioned by version and sector, and ordered by build time, then id.
_HISTORY_KEY = ("version_id", "sector")
_HISTORY_ORDER = ("generado_en", "json_id")


def _explode_elements(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode documents into one row per element; an empty document yields one row with a null ``pos``."""
    parsed = parse_documents(
        documents.select("json_id", *passthrough_cols, "contenido")
    )
    return flatten_values(
        parsed, "json_id", "legible", *passthrough_cols, keep_empty=True
    )


def validate_documents(documents: DataFrame, variables: DataFrame) -> DataFrame:
    """Count violations of the platform's rules per document; one element can violate several rules."""
    elements = join_variables(
        _explode_elements(documents, "anho_desde", "anho_hasta"),
        variables,
        "nke_permitido",
        "es_editable",
    )
    checks = {
        "sin_variable": "count_if(pos IS NOT NULL AND variable_etf_id IS NULL)",
        "fuera_de_rango": "count(pos) - count_if(anho >= anho_desde AND anho <= anho_hasta)",
        "repetidos": "count(uid_canonico, anho) - count(DISTINCT uid_canonico, anho)",
        "nk_no_permitidos": "count_if(valor_tipo = 'NK' AND NOT nke_permitido)",
        "no_editables": "count_if(NOT es_editable)",
    }
    counts = elements.groupBy("json_id", "legible").agg(
        *[F.expr(expr).alias(name) for name, expr in checks.items()]
    )
    return counts.withColumn("valido", F.col("legible") & (F.greatest(*checks) == 0))


def compute_checksums(documents: DataFrame) -> DataFrame:
    """Compute each document's checksum and compare it with the previous one; the sort excludes document content."""
    hashed = documents.select(
        *_HISTORY_KEY,
        *_HISTORY_ORDER,
        F.sha2("contenido", 256).alias("checksum_sha256"),
    )
    return with_lag(
        hashed, _HISTORY_KEY, _HISTORY_ORDER, ["json_id", "checksum_sha256"]
    ).selectExpr(
        "json_id",
        *_HISTORY_KEY,
        "checksum_sha256",
        "previous.json_id AS json_id_anterior",
        """CASE WHEN previous IS NULL THEN 'first'
                WHEN previous.checksum_sha256 = checksum_sha256 THEN 'unchanged'
                ELSE 'changed' END AS cambio""",
    )


def get_latest_states(
    documents: DataFrame, audit_log: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each document's state after its latest logged validation or upload, if any.

    The output also includes ``passthrough_cols`` and the stored state, as ``estado_anterior`` and
    ``errores_anteriores``.
    """
    results = audit_log.filter(
        "json_id IS NOT NULL AND etapa IN ('fix_cli', 'import_etf')"
    )
    latest = keep_last(
        results.filter(F.col("resultado").isin(*RUN_RESULTS)),
        ["json_id"],
        "ejecutado_en",
        "log_id",
    )
    latest = latest.select("json_id", "log_id", "etapa", "resultado", "detalle")
    states = documents.select(
        "json_id", "estado", "errores_cli", *passthrough_cols
    ).join(latest, "json_id", "left")
    return states.selectExpr(
        "json_id",
        "estado AS estado_anterior",
        """CASE WHEN log_id IS NULL THEN estado
                WHEN resultado = 'error' THEN 'con_errores'
                WHEN etapa = 'fix_cli' THEN 'validado_cli'
                ELSE 'importado_etf' END AS estado""",
        "CASE WHEN log_id IS NULL THEN errores_cli WHEN resultado = 'error' THEN detalle END AS errores_cli",
        "log_id",
        "errores_cli AS errores_anteriores",
        *passthrough_cols,
    )


def _count_changes(numbered_elements: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged elements between documents with consecutive ``number`` values."""
    keyed_elements = numbered_elements.filter(
        "variable_uid IS NOT NULL AND anho IS NOT NULL"
    )
    value_pairs = (
        keyed_elements.selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy(F.expr("number + age AS number"), "variable_uid", "anho")
        .agg(
            F.expr("max_by(value, pos) FILTER (WHERE age = 1) AS old"),
            F.expr("max_by(value, pos) FILTER (WHERE age = 0) AS new"),
        )
    )
    return value_pairs.groupBy("number").agg(
        F.expr("count_if(old IS NULL) AS agregados"),
        F.expr("count_if(new IS NULL) AS quitados"),
        F.expr("count_if(old != new) AS cambiados"),
        F.expr("count_if(old = new) AS iguales"),
    )


def count_value_changes(documents: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged values between each readable document and the previous one.

    Each element is replicated for its two comparisons (previous and next document) and matched by
    aggregation, so documents are parsed once and no pair of documents has to fit in a single task.
    """
    history_cols = [*_HISTORY_KEY, *_HISTORY_ORDER]
    readable = _explode_elements(documents, *_HISTORY_KEY, "generado_en").filter(
        "legible"
    )
    elements = checkpoint_to_shared_dir(
        readable.select(
            *history_cols, "pos", "variable_uid", "anho", payload().alias("value")
        )
    )
    numbered_docs = with_row_number(
        elements.filter("coalesce(pos, 0) = 0").select(*history_cols),
        history_cols,
        "number",
    )
    counts = _count_changes(
        elements.join(numbered_docs.select("json_id", "number"), "json_id", "left")
    )
    previous_docs = numbered_docs.selectExpr(
        *_HISTORY_KEY, "number + 1 AS number", "json_id AS json_id_anterior"
    )
    pairs = numbered_docs.join(previous_docs, [*_HISTORY_KEY, "number"]).select(
        "number", "json_id", "json_id_anterior"
    )
    return pairs.join(counts, "number", "left").drop("number").fillna(0)


def reconcile(
    documents: DataFrame, values: DataFrame, variables: DataFrame
) -> DataFrame:
    """Reconcile each readable document with the reported values, counting matches, mismatches and missing facts."""
    join_keys = ["version_id", *VALUE_KEY]
    stored = keep_last(values, join_keys, "valor_etf_id").select(
        *join_keys, payload().alias("stored")
    )
    elements = join_variables(
        _explode_elements(documents, "version_id").filter("legible"), variables
    )
    submitted = elements.select(
        "json_id", "pos", *join_keys, payload().alias("submitted")
    )
    joined = null_safe_join(submitted, disable_broadcast(stored), join_keys, "left")
    counts = joined.groupBy("json_id").agg(
        F.count("pos").alias("valores"),
        F.expr("count_if(submitted = stored) AS iguales"),
        F.expr("count_if(submitted != stored) AS distintos"),
        F.expr("count(pos) - count(stored) AS sin_hecho"),
    )
    return counts.withColumn("vigente", F.col("iguales") == F.col("valores"))
