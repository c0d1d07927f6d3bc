"""Helpers for shared scratch storage, checkpointing and parallelism."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# By default Parquet buffers 100 rows before checking the page size, which is too many when rows hold whole documents.
LONG_TEXT_OPTIONS = {"parquet.page.size.row.check.min": "1"}
# Uids, batch ids and JSON make up most of an inventory's bytes, and are about twice as large with Snappy.
COMPRESSION = "zstd"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory; on a cluster the directory must be configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="ghg-ledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame,
    prefix: str,
    *partition_by: str,
    compression: str | None = COMPRESSION,
) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike :func:`checkpoint_to_shared_dir`, this allows column pruning and predicate pushdown, and gives the planner
    accurate size statistics. If ``compression`` is None, the session's codec is used.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**LONG_TEXT_OPTIONS).partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive decoding; return a large scan unchanged.

    Spark divides a small input into at most one split per core, and often only a few splits contain a row group.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated only once per row; use at most one per projection.

    Catalyst inlines an ordinary column's expression into every filter it pushes down, which would
    parse a document several times. Filters on a generator's output are not pushed past the generator.
    """
    return F.explode(F.array(expr))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start a Spark action without blocking; the future's ``result`` waits for it and re-raises any exception."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future
