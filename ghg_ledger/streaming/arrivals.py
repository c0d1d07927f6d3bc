"""Input streams for the jobs: watch a folder or replay a stored table."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ghg_ledger.sources.folders import (
    FILE_SCHEMA,
    normalize_file_scan,
    list_files,
    filter_skipped_files,
    union_skipped_files,
)
from ghg_ledger.streaming.folder_source import watch_arrivals

logger = logging.getLogger(__name__)


def watch_folder(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1000,
    journal: str | None = None,
) -> DataFrame:
    """Stream the files that arrive under ``folder``, as ``ruta``, ``modificado_en`` and ``contenido``.

    If ``journal`` (a folder kept with the stream's checkpoint) is given, empty and hidden files are included.
    Otherwise they are skipped, and a warning is logged for each one present at startup.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    files_df = normalize_file_scan(
        reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        ).load(folder),
        folder,
    )
    if journal:
        return union_skipped_files(
            files_df, watch_arrivals(spark, folder, journal), folder
        )
    for file in filter_skipped_files(list_files(spark, folder)).toLocalIterator():
        logger.warning(
            "the stream on %s passes over the empty or hidden file %s",
            folder,
            file.ruta,
        )
    return files_df


def watch_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the rows of the Parquet files that arrive under ``folder``."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(folder)


def replay_table(df: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches to backfill a job; ``folder`` must not exist.

    Rows are hash-partitioned on the first column, so they arrive in no particular order.
    """
    partitioned_df = df.withColumn(
        "arrival", F.pmod(F.xxhash64(df.columns[0]), num_batches)
    )
    partitioned_df.write.partitionBy("arrival").parquet(folder)
    num_files = len(df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles())
    return watch_table(
        df.sparkSession, folder, df.schema, max(math.ceil(num_files / num_batches), 1)
    )
