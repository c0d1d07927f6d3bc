"""DataFrame helpers for reading documents, building join keys and persisting intermediate results."""

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import LONG_TEXT_OPTIONS, materialize
from ghg_ledger.session import setting
from ghg_ledger.sources.folders import Folder

# Once a result is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, used in place of the text in joins and aggregations."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ``doc_id`` is null or shared by different texts."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )


def store(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` in the shared directory so it survives executor loss, and clean up its shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, *partition_by, compression=None)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`store`, but write to the given ``path``, which must not exist yet."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**LONG_TEXT_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_or_compute(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Load a previously completed result from ``folder``, or call ``compute`` and write its result there.

    Each attempt writes to its own subdirectory, so incomplete output is never read and does not block a retry.
    """
    for name in folder.names("attempt-"):
        if (folder / name / "_SUCCESS").exists():
            return folder.spark.read.parquet((folder / name).path)
    return write_table(compute(), (folder / f"attempt-{uuid.uuid4().hex}").path)


def hash_file_metadata(*scans: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files that contribute rows to ``scans``."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    file_hashes = reduce(
        DataFrame.union, (scan.select(file_hash) for scan in scans)
    ).distinct()
    return file_hashes.select(F.hex(F.zeroifnull(F.bit_xor("file")))).first()[0]


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast materialized, narrow, fixed-width rows if there are few enough, to avoid shuffling the texts."""
    return F.broadcast(keys) if keys.count() <= _BROADCAST_ROWS else keys
