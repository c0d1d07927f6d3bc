"""Read Parquet extracts (one ``<table>.parquet`` file or folder per table) and create literal DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ghg_ledger.schemas import DELIVERY_SCHEMAS, TABLES
from ghg_ledger.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from an extract using its declared schema; missing columns are null."""
    schema = DELIVERY_SCHEMAS[name] if name in DELIVERY_SCHEMAS else TABLES[name].ddl
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from an extract, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the extract."""
    return Folder(spark, f"{data_dir}/{name}.parquet").exists()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of constant rows as a local relation, which needs no Spark tasks to evaluate."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], schema.names), schema
    )
