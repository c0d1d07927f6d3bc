"""Read the platform's variable catalog from compressed JSON files or a table of extracted records.

Both sources are normalized to *records*: ``uid``, ``name``, ``role_node_uid`` and ``node_uid`` as strings, the three
flags as variants (null only if the key is missing) and ``orden``, a unique key that sorts in source order.
"""

import lzma
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ghg_ledger.execution import once, checkpoint_to_shared_dir, repartition_if_small
from ghg_ledger.functions.json_fields import json_boolean, parse_json
from ghg_ledger.sources.json_pieces import CARRIED, stitch
from ghg_ledger.sources.json_structure import cut_stream

CATALOG_SUFFIX = ".json.lzma"
RECORD_TEXT_KEYS = ("uid", "name", "role_node_uid", "node_uid")
RECORD_FLAG_KEYS = ("is_calculated", "is_editable", "nke_allowed")

_TEXT_FIELDS = ", ".join(f"{key}: string" for key in RECORD_TEXT_KEYS)
_FLAG_FIELDS = ", ".join(f"{key}: variant" for key in RECORD_FLAG_KEYS)
_CATALOG_SCHEMA = f"""struct<Metadata: array<struct<
    version: struct<name: string, publication_date: string>,
    variable: array<struct<{_TEXT_FIELDS}, {_FLAG_FIELDS}>>>>>"""
_RELEASE_FIELDS = ("name", "publication_date")
_OUTLINE = {
    "Metadata": [
        {
            "version": dict.fromkeys(_RELEASE_FIELDS, CARRIED),
            "variable": [{"uid": CARRIED}],
        }
    ]
}


def _iter_decompressed_chunks(
    compressed: pa.Buffer, piece_bytes: int
) -> Iterator[str | None]:
    """Yield a file's chunks as they are decompressed, ending with ``None`` if the file is corrupt."""
    try:
        with lzma.open(pa.BufferReader(compressed)) as stream:
            for chunk in cut_stream(
                iter(partial(stream.read, piece_bytes), b""), _OUTLINE
            ):
                yield chunk.decode("utf-8-sig")
    except (lzma.LZMAError, EOFError, UnicodeDecodeError):
        yield None


def _decompress(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["ruta"].to_pylist(), batch["contenido"], strict=True
        ):
            for chunk_index, text in enumerate(
                _iter_decompressed_chunks(content.as_buffer(), piece_bytes)
            ):
                yield pa.record_batch(
                    {
                        "ruta": [path],
                        "parte": [chunk_index],
                        "texto": pa.array([text], pa.string()),
                    }
                )


def read_catalogs(files_df: DataFrame, piece_bytes: int = 16 << 20) -> DataFrame:
    """Decompress and parse each catalog in ``files_df`` once, in chunks of about ``piece_bytes`` regardless of size.

    Each row is a chunk with its records in ``variable`` and the columns of
    :func:`ghg_ledger.sources.json_pieces.stitch`. A file is ``legible`` (readable) if it fully decompresses to JSON
    with an array of records in its first ``Metadata`` element. Python only decompresses and splits; Spark parses.
    """
    compressed_df = repartition_if_small(
        files_df.filter(F.col("ruta").endswith(CATALOG_SUFFIX)).select(
            "ruta", "contenido"
        )
    )
    text_df = compressed_df.mapInArrow(
        partial(_decompress, piece_bytes), "ruta string, parte long, texto string"
    )
    parsed_df = text_df.select(
        "ruta",
        "parte",
        once(parse_json(F.col("texto"), _CATALOG_SCHEMA)).alias("document"),
    )
    releases_df = parsed_df.selectExpr(
        "*", "document IS NOT NULL AS valid", "get(document.Metadata, 0) AS release"
    )
    chunks_df = releases_df.select(
        "ruta", "parte", "valid", "release.version.*", "release.variable"
    )
    observation = Observation()
    chunks_df = checkpoint_to_shared_dir(
        chunks_df.observe(observation, F.max("parte").alias("last_part"))
    )
    if not observation.get["last_part"]:
        release_exprs = (
            f"if(variable IS NULL, NULL, {name}) AS {name}" for name in _RELEASE_FIELDS
        )
        file_exprs = (
            "variable IS NOT NULL AS legible",
            "bigint(array_size(variable)) AS total",
            *release_exprs,
            "0L AS shift",
        )
        return chunks_df.selectExpr("ruta", "parte", "variable", *file_exprs)
    array_stats = {
        "items": F.array_size("variable"),
        "carried": F.get("variable", 0)["uid"].eqNullSafe(CARRIED),
    }
    metadata_df = stitch(
        chunks_df.withColumns(array_stats).drop("variable"), _RELEASE_FIELDS
    )
    return checkpoint_to_shared_dir(
        chunks_df.select("ruta", "parte", "variable").join(
            metadata_df, ["ruta", "parte"]
        )
    )


def release_info(catalogs_df: DataFrame) -> DataFrame:
    """Return one row per file, with its release, publication date and variable count if it is readable."""
    files_df = catalogs_df.filter("parte = 0").select(
        "ruta", "legible", *_RELEASE_FIELDS, "total"
    )
    return files_df.toDF(
        "ruta", "legible", "version_nombre", "fecha_publicacion", "variables"
    )


def find_unreadable_catalogs(catalogs_df: DataFrame) -> DataFrame:
    """Return the ``ruta`` of each file that could not be read."""
    return catalogs_df.filter("parte = 0 AND NOT legible").select("ruta")


def records_from_files(catalogs_df: DataFrame) -> DataFrame:
    """Return the records of all readable files, with ``ruta`` and their position ``pos`` in the file."""
    exploded_df = catalogs_df.dropna(subset="shift").select(
        "ruta", "shift", F.posexplode("variable").alias("pos", "record")
    )
    records_df = exploded_df.filter(
        ~F.col("record.uid").eqNullSafe(CARRIED)
    ).withColumn("pos", F.expr("int(shift + pos)"))
    return records_df.select(
        "ruta", "pos", F.struct("ruta", "pos").alias("orden"), "record.*"
    )


def with_boolean_flags(records_df: DataFrame) -> DataFrame:
    """Convert the flags to booleans; missing keys and JSON nulls both become null."""
    return records_df.withColumns(
        {flag: json_boolean(F.col(flag)) for flag in RECORD_FLAG_KEYS}
    )


def records_from_table(raw_df: DataFrame) -> DataFrame:
    """Return the records of a raw catalog table, parsing the flags from the JSON column ``atributos``."""
    flags = parse_json(F.col("atributos"), f"struct<{_FLAG_FIELDS}>")
    parsed_df = raw_df.withColumns({"orden": F.col("registro_id"), "flags": flags})
    return parsed_df.select("registro_id", "orden", *RECORD_TEXT_KEYS, "flags.*")
