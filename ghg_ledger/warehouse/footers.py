"""Compute aggregates from Parquet footer statistics without scanning rows."""

from collections.abc import Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.schemas import Field, fields_to_ddl

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}


@lru_cache(maxsize=16)
def _create_footer_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session so concurrent jobs in ``spark`` are unaffected. File system options are copied."""
    session = spark.newSession()
    fs_options = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    for key, value in (fs_options | _AGGREGATE_PUSHDOWN_CONF).items():
        session.conf.set(key, value)
    return session


def _select_max(spark: SparkSession, paths: Sequence[str], field: Field) -> DataFrame:
    return (
        spark.read.schema(fields_to_ddl([field]))
        .parquet(*paths, recursiveFileLookup=True)
        .select(F.max(field.name))
    )


def read_footer_max(
    spark: SparkSession, paths: Sequence[str], field: Field
) -> DataFrame:
    """Return a single row with the maximum of ``field`` from the footer statistics of the files under ``paths``."""
    return _select_max(_create_footer_session(spark), paths, field)


def get_max_value(
    spark: SparkSession, paths: Sequence[str], field: Field
) -> int | None:
    """Return the maximum of an integer field, falling back to a scan if a footer has no maximum (e.g. all nulls)."""
    try:
        return read_footer_max(spark, paths, field).collect()[0][0]
    except (Py4JJavaError, PySparkException):
        return _select_max(spark, paths, field).collect()[0][0]
