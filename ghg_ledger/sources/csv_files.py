"""Read and write spreadsheet-compatible CSV that round-trips through Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_BYTE_ORDER_MARK = "\ufeff"
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, *partition_cols: str) -> None:
    """Write ``df`` to a new folder; every file starts with a byte-order mark (BOM) and a header.

    Nulls and empty strings are both written as empty fields. ``partition_cols`` become subfolders instead of fields.
    """
    # Spark has no encoding that writes the BOM, so prepend it to the first column name, which starts every file.
    first_col = next(column for column in df.columns if column not in partition_cols)
    bom_df = df.withColumnRenamed(first_col, _BYTE_ORDER_MARK + first_col)
    bom_df.write.options(**_DIALECT, emptyValue="").partitionBy(*partition_cols).csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files in the dialect of :func:`write_csv`, matching columns by position."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
