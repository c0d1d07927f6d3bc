"""A streaming data source that lists every file arriving in a folder.

Spark's built-in file stream loads each file into a single value and never reports empty, hidden or modified files.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ghg_ledger.sources.folders import (
    LISTING_SCHEMA,
    Folder,
    resolve_arrow_path,
    to_listing_table,
)

_JOURNAL_ENTRY_PREFIX = "arrivals-"


class _ArrivalsStreamReader(DataSourceStreamReader):
    """A stream reader whose offset counts journal entries, each listing the new or modified files found by one poll.

    Entries are immutable, so a replayed micro-batch lists the same files even if the folder has since changed.
    """

    def __init__(self, folder_uri: str, journal_uri: str):
        self._folder_uri = folder_uri
        self._journal_uri = journal_uri
        self._known: list[pa.Table] = []

    def _entry(self, index: int) -> pa.Table:
        fs, journal = resolve_arrow_path(self._journal_uri)
        return pq.read_table(
            f"{journal}/{_JOURNAL_ENTRY_PREFIX}{index}",
            filesystem=fs,
            partitioning=None,
        )

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        fs, root = resolve_arrow_path(self._folder_uri)
        new_files = to_listing_table(
            fs.get_file_info(pyarrow.fs.FileSelector(root, True, recursive=True)), root
        )
        fs, journal = resolve_arrow_path(self._journal_uri)
        names = (
            entry.base_name
            for entry in fs.get_file_info(pyarrow.fs.FileSelector(journal))
        )
        num_entries = sum(name.startswith(_JOURNAL_ENTRY_PREFIX) for name in names)
        self._known += map(self._entry, range(len(self._known), num_entries))
        if self._known:
            new_files = new_files.join(
                pa.concat_tables(self._known),
                new_files.column_names,
                join_type="left anti",
            )
        if not len(new_files):
            return {"entries": num_entries}
        temp_path = f"{journal}/_pending-{uuid.uuid4().hex}"
        pq.write_table(new_files, temp_path, filesystem=fs)
        fs.move(temp_path, f"{journal}/{_JOURNAL_ENTRY_PREFIX}{num_entries}")
        return {"entries": num_entries + 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(index) for index in range(start["entries"], end["entries"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield from self._entry(partition.value).to_batches()


class FolderArrivalsDataSource(DataSource):
    """A streaming source of files that are added to a folder or whose size or modification time changes."""

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ArrivalsStreamReader(self.options["folder"], self.options["journal"])


def watch_arrivals(spark: SparkSession, folder: str, journal: str) -> DataFrame:
    """Stream ``ruta``, ``bytes`` and ``modificado_en`` for every new or modified file under ``folder``.

    The ``journal`` folder is part of the stream's state and must be kept with its checkpoint.
    """
    spark.dataSource.register(FolderArrivalsDataSource)
    options = {
        "folder": Folder(spark, folder).uri,
        "journal": Folder(spark, journal).create().uri,
    }
    return (
        spark.readStream.format(FolderArrivalsDataSource.name())
        .options(**options)
        .load()
    )
