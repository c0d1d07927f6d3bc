"""Ingest large deliveries, where one JSON file contains all of a sector's time series.

These files are too large for a single ``raw_sector_json`` cell, so they stay in their source location.
``archivos_sector`` records each delivery and ``elementos_sector`` stores the elements, validated against the catalogue.
Redeliveries of a file with unchanged content share the same ``archivo_id``, and therefore the same elements.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ghg_ledger.execution import run_concurrently, materialize
from ghg_ledger.operators.keyed import null_safe_join, keep_last
from ghg_ledger.operators.numbering import with_row_number
from ghg_ledger.operators.sector_values import mark_current, screen_elements
from ghg_ledger.plans.auditing import Outcome, audited, warning_if
from ghg_ledger.plans.values_load import upsert_values
from ghg_ledger.schemas import VALUE_KEY
from ghg_ledger.sources.folders import Folder, list_files
from ghg_ledger.sources.json_pieces import PIECE_BYTES
from ghg_ledger.sources.sector_files import SectorFiles, read_sector_files
from ghg_ledger.sources.sector_json import ELEMENT_COLUMNS, VERSION_FIELDS
from ghg_ledger.table_names import SECTOR_ELEMENTS, SECTOR_FILES, VARIABLES
from ghg_ledger.warehouse import Warehouse

FILE_PATTERN = "*.json"


def _sector_from_filename() -> Column:
    """Extract the sector: the percent-decoded file name up to its first dot, as in ``energy.1990-2021.json``."""
    stem = F.substring_index(F.substring_index("ruta", "/", -1), ".", 1)
    return F.coalesce(F.try_url_decode(F.replace(stem, F.lit("+"), F.lit("%2B"))), stem)


def get_latest_files(warehouse: Warehouse) -> DataFrame:
    """Return the record of the latest readable delivery of each file."""
    return keep_last(warehouse.read(SECTOR_FILES), ["ruta"], "entrega_id")


def read_stored_elements(
    warehouse: Warehouse, files: DataFrame | None = None
) -> DataFrame:
    """Return the stored elements of ``files`` (by default the latest deliveries), with their ``sector`` and path."""
    files = get_latest_files(warehouse) if files is None else files
    file_metadata = files.select("carga_id", "archivo_id", "sector", "ruta")
    return warehouse.read(SECTOR_ELEMENTS).join(
        file_metadata, ["carga_id", "archivo_id"]
    )


def _build_delivery_records(
    warehouse: Warehouse, listed: DataFrame, parsed: SectorFiles
) -> DataFrame:
    """Build a record per readable file, reusing the ids of its latest delivery if the content is unchanged."""
    content_stats = parsed.elements.groupBy("ruta").agg(
        F.min("anho").alias("anho_desde"),
        F.max("anho").alias("anho_hasta"),
        F.bit_xor(
            F.xxhash64(F.to_json(F.struct("pos", *ELEMENT_COLUMNS, "con_valor")))
        ).alias("huella"),
    )
    file_metadata = (
        parsed.files.filter("legible")
        .join(listed, "ruta")
        .join(content_stats, "ruta", "left")
    )
    join_keys = ["ruta", "huella", *VERSION_FIELDS]
    existing_files = get_latest_files(warehouse).select(
        *join_keys, "archivo_id", "carga_id"
    )
    return null_safe_join(file_metadata, existing_files, join_keys, "left")


def _store_elements(
    warehouse: Warehouse, load_id: int, elements: DataFrame
) -> dict[str, int]:
    metrics = Observation()
    validated = screen_elements(
        elements, warehouse.read(VARIABLES), warehouse.years()
    ).observe(
        metrics,
        F.count_if(F.isnull("motivo")).alias("total_insertadas"),
        F.count("motivo").alias("filas_con_error_insercion"),
    )
    flagged = mark_current(
        materialize(validated.drop("ruta"), "elements"), "archivo_id"
    )
    warehouse.replace_slices(SECTOR_ELEMENTS, [(load_id,)], flagged)
    return metrics.get


def _store_deliveries(
    warehouse: Warehouse, folder: str, listed: DataFrame, parsed: SectorFiles
) -> dict[str, int]:
    """Write the elements first, then the delivery records that make them visible to readers.

    The load id is the load's first delivery id, so retrying an interrupted load overwrites its partial output.
    """
    metrics = Observation()
    first_id = warehouse.next_id(SECTOR_FILES)
    count_exprs = F.count("*").alias("all"), F.count_if(F.isnull("archivo_id")).alias(
        "new"
    )
    deliveries = materialize(
        _build_delivery_records(warehouse, listed, parsed).observe(
            metrics, *count_exprs
        ),
        "files",
    )
    records = with_row_number(
        deliveries,
        ["modificado_en", "ruta"],
        "entrega_id",
        first_id,
        metrics.get["all"],
    ).withColumns(
        {
            "archivo_id": F.coalesce("archivo_id", "entrega_id"),
            "carga_id": F.coalesce("carga_id", F.lit(first_id)),
            "sector": _sector_from_filename(),
            "ubicacion": F.concat(
                F.lit(f"{Folder(warehouse.spark, folder).absolute_path}/"), "ruta"
            ),
        }
    )
    new_files = records.filter(F.col("carga_id") == first_id).select(
        "ruta", "carga_id", "archivo_id"
    )
    counters = (
        _store_elements(warehouse, first_id, parsed.elements.join(new_files, "ruta"))
        if metrics.get["new"]
        else {}
    )
    if metrics.get["all"]:
        warehouse.append(SECTOR_FILES, records)
    return {"archivos": metrics.get["new"], **counters}


def _ingest(
    warehouse: Warehouse, folder: str, listed: DataFrame, piece_bytes: int
) -> Outcome:
    metrics = Observation()
    pending_files = listed.join(
        get_latest_files(warehouse), ["ruta", "bytes", "modificado_en"], "left_anti"
    )
    pending_files = materialize(
        pending_files.observe(metrics, F.sum("bytes").alias("bytes")), "files"
    )
    counters = dict.fromkeys(
        (
            "archivos",
            "archivos_ilegibles",
            "total_insertadas",
            "filas_con_error_insercion",
        ),
        0,
    )
    if metrics.get["bytes"] is not None:
        parsed = read_sector_files(
            pending_files, folder, metrics.get["bytes"], piece_bytes
        )
        unreadable_files = pending_files.join(
            parsed.files.filter("NOT legible"), "ruta", "left_semi"
        )
        write_counters, counters["archivos_ilegibles"] = run_concurrently(
            warehouse.spark,
            lambda: _store_deliveries(warehouse, folder, pending_files, parsed),
            lambda: warehouse.set_aside("sector_files_unreadable", unreadable_files),
        )
        counters |= write_counters
    message = (
        f"{counters['total_insertadas']:,} valores de {counters['archivos']:,} archivos"
    )
    has_errors = counters["archivos_ilegibles"] or counters["filas_con_error_insercion"]
    return Outcome(message, counters, warning_if(has_errors))


@audited("ingest_json")
def ingest_sector_files(
    warehouse: Warehouse,
    folder: str,
    listed: DataFrame | None = None,
    piece_bytes: int = PIECE_BYTES,
) -> Outcome:
    """Register the readable ``.json`` files under ``folder``, or those in ``listed``, and store all their elements.

    ``motivo`` holds an element's rejection reason, if any; ``vigente`` flags the last valid element per file,
    variable and year. Unreadable files are reported and do not supersede earlier deliveries.
    Files with unchanged size and modification time are skipped, and unchanged content is not stored again.
    """
    listed = (
        list_files(warehouse.spark, folder, FILE_PATTERN) if listed is None else listed
    )
    return _ingest(warehouse, folder, listed, piece_bytes)


@audited("ingest_json", of_active_version=True)
def load_sector_files(
    warehouse: Warehouse, folder: str, piece_bytes: int = PIECE_BYTES
) -> Outcome:
    """Ingest the files under ``folder`` and upsert their current values into the active version.

    If several files contain the same key, the most recently registered file takes precedence.
    """
    listed = materialize(list_files(warehouse.spark, folder, FILE_PATTERN), "files")
    outcome = _ingest(warehouse, folder, listed, piece_bytes)
    candidates = read_stored_elements(
        warehouse, get_latest_files(warehouse).join(listed, "ruta", "left_semi")
    ).filter("vigente")
    upserted_count = upsert_values(
        warehouse, keep_last(candidates, VALUE_KEY, "archivo_id"), "json_software"
    )
    return replace(
        outcome, counters={**outcome.counters, "valores_cargados": upserted_count}
    )
