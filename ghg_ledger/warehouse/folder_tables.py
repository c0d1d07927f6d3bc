"""Parquet tables with atomic commits, so an interrupted job never leaves a table partially written.

Spark writes each change to a hidden staging directory, which is then renamed into place. Files are
never overwritten or deleted: a DataFrame keeps the snapshot it was read from, and older snapshots stay
on disk. Requires a single writer per table and a file system with atomic directory renames.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ghg_ledger.execution import COMPRESSION, LONG_TEXT_OPTIONS
from ghg_ledger.sources.folders import Folder
from ghg_ledger.sources.tables import create_literal_df

_GENERATION_PREFIX = "generation-"
_LOAD_PREFIX = "load-"
_REVISION_PREFIX = "revision="
_APPEND_SUFFIX = "-more"
# Spark's placeholder for null in partition directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

PartitionValues = tuple[int | None, ...]


class FolderTable:
    """A table stored as ``generation-<n>/<load>/``. Its current data is all loads in the latest generation."""

    def __init__(self, folder: Folder, ddl: str):
        self.folder = folder
        self.ddl = ddl

    def generation(self) -> int:
        """Return the current generation, or 0 if the table has never been replaced."""
        return max(
            (
                int(name.removeprefix(_GENERATION_PREFIX))
                for name in self.folder.names(_GENERATION_PREFIX)
            ),
            default=0,
        )

    def location(self, generation: int | None = None) -> Folder:
        """Return the directory for ``generation``, defaulting to the current generation."""
        return (
            self.folder
            / f"{_GENERATION_PREFIX}{self.generation() if generation is None else generation:06d}"
        )

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self.generation() == 0 and not self.location().names()

    def empty(self) -> DataFrame:
        return create_literal_df(self.folder.spark, [], self.ddl)

    def paths(self) -> list[str]:
        """Return the directories that contain the table's current data files."""
        location = self.location()
        return [location.path] if location.exists() else []

    def read(self) -> DataFrame:
        return self._read_folders(self.paths())

    def loads(self) -> list[str]:
        """List the loads that make up the table. Loads are immutable and their names are never reused."""
        generation_dir = f"{_GENERATION_PREFIX}{self.generation():06d}"
        return [
            f"{generation_dir}/{name}"
            for name in (self.folder / generation_dir).names()
        ]

    def read_loads(self, load_names: Iterable[str]) -> DataFrame:
        """Read only the given loads, named as returned by :meth:`loads`."""
        return self._read_folders([(self.folder / name).path for name in load_names])

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.empty()
        return self.folder.spark.read.schema(self.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(self, rows: DataFrame, generation: int | None = None) -> None:
        """Overwrite the table with ``rows``, committing the next generation or the given higher ``generation``."""
        self._publish(
            self._conform(rows).write, self._successor(generation), inside="base"
        )

    def has_load(self, load: str) -> bool:
        """Return whether the current generation contains the named load."""
        return (self.location() / f"{_LOAD_PREFIX}{load}").exists()

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append ``rows``. The write is idempotent when a ``load`` name is given."""
        if load is None or not self.has_load(load):
            self._publish(
                self._conform(rows).write,
                self.location() / f"{_LOAD_PREFIX}{load or uuid.uuid4().hex}",
            )

    def truncate(self) -> None:
        """Truncate the table by creating a new, empty generation."""
        self._successor().create()

    def _successor(self, generation: int | None = None) -> Folder:
        return self.location(
            self.generation() + 1 if generation is None else generation
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        return rows.to(StructType.fromDDL(self.ddl))

    def _publish(
        self,
        writer: DataFrameWriter,
        target_dir: Folder,
        inside: str = "",
        holding: Iterable[str] = (),
    ) -> None:
        """Write to the ``inside`` subdirectory of a staging directory, then rename the latter to ``target_dir``.

        The subdirectories listed in ``holding`` are created even if no rows are written to them.
        """
        staging_dir = self.folder / f"_pending/{uuid.uuid4().hex}"
        writer.options(**LONG_TEXT_OPTIONS).parquet(
            (staging_dir / inside).path, compression=COMPRESSION
        )
        for subdir in holding:
            (staging_dir / subdir).create()
        staging_dir.rename(target_dir)


def parse_partition_values(path: str) -> PartitionValues:
    """Parse the partition values from a path such as ``version_id=3/anho=1990``."""
    values = (part.partition("=")[2] for part in path.split("/"))
    return tuple(
        None if value == _NULL_PARTITION_VALUE else int(value) for value in values
    )


class PartitionedTable(FolderTable):
    """A table stored as ``generation-<n>/revision=<n>_<load>/<column>=<value>/...``, e.g. facts by version and year.

    The latest revision containing a partition holds all of its rows, so a partition can be updated without
    reading or rewriting the others. The exception is :meth:`extend`, whose revisions append to earlier ones.
    """

    def __init__(self, folder: Folder, ddl: str, sliced_by: Sequence[str]):
        super().__init__(folder, ddl)
        self._slice_columns = sliced_by
        # Committed revisions are immutable, so their directory listings are cached.
        self._listed: dict[str, list[str]] = {}

    @property
    def sliced_by(self) -> list[str]:
        return list(self._slicing())

    def _slicing(self, generation: int | None = None) -> dict[str, Column]:
        """Map each of a generation's partition columns to the expression that computes it."""
        return {name: F.col(name) for name in self._slice_columns}

    def revisions(
        self, after_load: str | None = None
    ) -> Iterator[dict[PartitionValues, Folder]]:
        """Yield each revision's partition directories, from the oldest or after the last load named ``after_load``."""
        location = self.location()
        names = location.names(_REVISION_PREFIX)
        start = max(
            (
                index
                for index, name in enumerate(names, 1)
                if name.partition("_")[2] == after_load
            ),
            default=0,
        )
        for revision in (location / name for name in names[start:]):
            if revision.path not in self._listed:
                paths = [""]
                for column in self.sliced_by:
                    paths = [
                        f"{path}{name}/"
                        for path in paths
                        for name in (revision / path).names(f"{column}=")
                    ]
                self._listed[revision.path] = [path.rstrip("/") for path in paths]
            yield {
                parse_partition_values(path): revision / path
                for path in self._listed[revision.path]
            }

    def slices(self) -> dict[PartitionValues, Folder]:
        """Return each partition's latest directory, which holds all its rows unless written by :meth:`extend`."""
        return {
            values: folder
            for revision in self.revisions()
            for values, folder in revision.items()
        }

    def slices_of(self, rows: DataFrame) -> list[PartitionValues]:
        """Return the distinct partition values of ``rows``."""
        return [
            tuple(row)
            for row in rows.select(*self._slicing().values()).distinct().collect()
        ]

    def paths(self, partitions: Collection[PartitionValues] | None = None) -> list[str]:
        active_paths: dict[PartitionValues, list[str]] = {}
        for revision in self.revisions():
            for values, folder in revision.items():
                active_paths[values] = [
                    *(
                        active_paths.get(values, ())
                        if _is_append_revision(folder)
                        else ()
                    ),
                    folder.path,
                ]
        return [
            path
            for values, paths in active_paths.items()
            if partitions is None or values in partitions
            for path in paths
        ]

    def read(self, partitions: Collection[PartitionValues] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        if not (paths := self.paths(partitions)):
            return self.empty()
        reader = self.folder.spark.read.schema(self.ddl).option(
            "basePath", self.location().path
        )
        return self._conform(reader.parquet(*paths))

    def replace(self, rows: DataFrame, generation: int | None = None) -> None:
        generation = self.generation() + 1 if generation is None else generation
        writer = self._writer(rows, generation=generation)
        self._publish(
            writer, self.location(generation), inside=_format_revision_name(0, "base")
        )

    def has_load(self, load: str) -> bool:
        return any(
            name.partition("_")[2] == load
            for name in self.location().names(_REVISION_PREFIX)
        )

    def append(
        self, rows: DataFrame, load: str | None = None, regroup: bool = True
    ) -> None:
        """Append ``rows`` by rewriting the affected partitions. Idempotent when a ``load`` name is given."""
        if load is None or not self.has_load(load):
            existing_df = self.read(self.slices_of(rows))
            self._publish(
                self._writer(self._conform(rows).unionByName(existing_df), regroup),
                self._next_revision(load),
            )

    def extend(self, rows: DataFrame, load: str, regroup: bool = True) -> None:
        """Append ``rows`` as additional partition directories without reading existing data. Idempotent per ``load``."""
        if not self.has_load(load):
            self._publish(
                self._writer(rows, regroup), self._next_revision(load, _APPEND_SUFFIX)
            )

    def replace_slices(
        self,
        partitions: Collection[PartitionValues],
        rows: DataFrame,
        load: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, along with any other partitions present in ``rows``.

        Pass ``regroup=False`` to skip the shuffle when each task already holds only a few table partitions.
        """
        encoded_values = (
            [_NULL_PARTITION_VALUE if value is None else value for value in values]
            for values in partitions
        )
        partition_cols = self.sliced_by
        paths = [
            "/".join(map("{}={}".format, partition_cols, values))
            for values in encoded_values
        ]
        self._publish(
            self._writer(rows, regroup and len(partitions) != 1),
            self._next_revision(load),
            holding=paths,
        )

    def regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` so that each task holds only a few table partitions, or part of a large one."""
        partition_exprs = self._slicing()
        return (
            rows.withColumns(partition_exprs)
            .hint("rebalance", *partition_exprs)
            .select(rows.columns)
        )

    def _writer(
        self, rows: DataFrame, regroup: bool = True, generation: int | None = None
    ) -> DataFrameWriter:
        """Build a partitioned writer. ``regroup`` rebalances to avoid small files but still splits large partitions."""
        partition_exprs = self._slicing(generation)
        rows = self._conform(rows).withColumns(partition_exprs)
        return (
            rows.hint("rebalance", *partition_exprs) if regroup else rows
        ).write.partitionBy(*partition_exprs)

    def _next_revision(self, load: str | None = None, suffix: str = "") -> Folder:
        location = self.location()
        return location / _format_revision_name(
            len(location.names(_REVISION_PREFIX)), load or uuid.uuid4().hex, suffix
        )


def _format_revision_name(revision_number: int, load: str, suffix: str = "") -> str:
    return f"{_REVISION_PREFIX}{revision_number:06d}{suffix}_{load}"


def _is_append_revision(folder: Folder) -> bool:
    return (
        folder.path.rpartition(_REVISION_PREFIX)[2]
        .partition("_")[0]
        .endswith(_APPEND_SUFFIX)
    )
