"""Folder operations and whole-file I/O on any file system that Spark can access."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import cached_property, lru_cache, partial
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import repartition_if_small

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LISTING_SCHEMA = "ruta string, bytes bigint, modificado_en timestamp"

# Paths that Spark's file sources skip as metadata or temporary files.
_HIDDEN_PATH = r"(^|/)[._]|\._COPYING_(/|$)"
# File systems limit names to 255 bytes, and some extend the name for a checksum file.
_MAX_FILENAME_LENGTH = 200


@lru_cache(maxsize=16)
def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


class Folder:
    """A path on the cluster's Hadoop file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _location(self) -> JavaObject:
        return _java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        """The absolute path, percent-encoded."""
        return self._system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> "Folder":
        # Hadoop would reapply permissions to an existing folder, which can spawn a subprocess.
        if not self.exists():
            self._system.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Fetch the paths as a single string, since one JVM call per entry would cost more than the listing.
        entries = self._system.listStatus(self._location)
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        joined_paths = (
            _java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (posixpath.basename(path) for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def rename(self, target: "Folder") -> None:
        """Move this folder or file to ``target`` in a single rename; ``target`` must not exist."""
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")


def normalize_file_scan(scan_df: DataFrame, folder: str) -> DataFrame:
    """Return a ``binaryFile`` scan as ``ruta`` (relative to ``folder``), ``modificado_en`` and ``contenido``."""
    root = urlsplit(Folder(scan_df.sparkSession, folder).uri).path
    encoded_path = F.substr(
        F.parse_url("_metadata.file_path", F.lit("PATH")), F.lit(len(root) + 2)
    )
    return scan_df.select(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("ruta"),
        F.col("modificationTime").alias("modificado_en"),
        F.col("content").alias("contenido"),
    )


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _scan_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile").schema(FILE_SCHEMA)
    return normalize_file_scan(
        reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
            str(folder)
        ),
        folder,
    )


def _read_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder_uri)
    for batch in batches:
        for index, (path, size) in enumerate(
            zip(batch["ruta"].to_pylist(), batch["bytes"].to_pylist(), strict=True)
        ):
            content = b""
            # A file that was empty when listed but has since grown is left to Spark's built-in file source.
            if size:
                with fs.open_input_stream(f"{root}/{path}", compression=None) as file:
                    content = file.read()
            yield batch[index : index + 1].drop_columns("bytes").append_column(
                "contenido", pa.array([content])
            )


def is_hidden(path: Column) -> Column:
    """Return whether Spark's file sources would skip a relative path as hidden."""
    return path.rlike(_HIDDEN_PATH)


def to_listing_table(entries: Iterable[pyarrow.fs.FileInfo], root: str) -> pa.Table:
    """Return the files in ``entries`` as a ``LISTING_SCHEMA`` table, with paths relative to ``root``."""
    files = [entry for entry in entries if entry.is_file]
    return pa.table(
        {
            "ruta": pa.array(
                [file.path[len(root) + 1 :] for file in files], pa.string()
            ),
            "bytes": pa.array([file.size for file in files], pa.int64()),
            "modificado_en": pa.array(
                [file.mtime for file in files], pa.timestamp("us", "UTC")
            ),
        }
    )


def _walk(
    folder_uri: str, pattern: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder_uri)
    folders = [root]
    while folders:
        entries = fs.get_file_info(pyarrow.fs.FileSelector(folders.pop()))
        folders += [
            entry.path
            for entry in entries
            if entry.type == pyarrow.fs.FileType.Directory
        ]
        yield from to_listing_table(
            (entry for entry in entries if fnmatchcase(entry.base_name, pattern)), root
        ).to_batches()


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List all files under ``folder`` whose names match ``pattern``, one subfolder at a time on an executor."""
    walk = partial(_walk, Folder(spark, folder).uri, pattern)
    return spark.range(1, numPartitions=1).mapInArrow(walk, LISTING_SCHEMA)


def filter_skipped_files(listing_df: DataFrame) -> DataFrame:
    """Filter a listing to the empty and hidden files that Spark's file sources skip."""
    return listing_df.filter((F.col("bytes") == 0) | is_hidden(F.col("ruta")))


def union_skipped_files(
    scan_df: DataFrame, listing_df: DataFrame, folder: str
) -> DataFrame:
    """Union Spark's scan of ``folder`` with the listed files it skips, which executors read directly."""
    read = partial(_read_batches, Folder(scan_df.sparkSession, folder).uri)
    return scan_df.filter(~is_hidden(F.col("ruta"))).union(
        filter_skipped_files(listing_df).mapInArrow(read, scan_df.schema)
    )


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each file under ``folder`` whose name matches ``pattern`` into one row, as in :func:`normalize_file_scan`.

    This includes empty files and paths with a component starting with ``.`` or ``_``, which executors read directly.
    """
    return union_skipped_files(
        _scan_files(spark, folder, pattern), list_files(spark, folder, pattern), folder
    )


def _write_batches(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder_uri)
    for batch in batches:
        for name, content in zip(
            batch["nombre"].to_pylist(), batch["contenido"], strict=True
        ):
            with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["nombre"])


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``contenido`` to the file ``nombre`` in a new ``folder``, from the executors.

    The folder is published only once it is complete. Task retries are idempotent: they rewrite the same files.
    """
    parent, name = posixpath.split(str(folder).rstrip("/"))
    temp_folder = Folder(
        files_df.sparkSession,
        posixpath.join(parent, f"_pending-{name}-{uuid.uuid4().hex}"),
    ).create()
    contents_df = files_df.select("nombre", F.col("contenido").cast("binary"))
    written_df = contents_df.mapInArrow(
        partial(_write_batches, temp_folder.uri), "nombre string"
    )
    written_df.write.format("noop").mode("append").save()
    temp_folder.rename(Folder(files_df.sparkSession, folder))


def restore_inbox(archive_df: DataFrame, folder: str) -> DataFrame:
    """Extract a table of archived files into ``folder`` and read them back.

    Every ``ruta`` is preserved: it is URL-encoded into a flat file name or, if that would be too long or hidden,
    the file is named by the path's hash and the path is recovered with a join.
    """
    spark = archive_df.sparkSession
    encoded_prefix = "inbox-"
    hashed_prefix = "sha256-"
    encoded_name = F.concat(
        F.lit(encoded_prefix), F.replace(F.url_encode("ruta"), F.lit("*"), F.lit("%2A"))
    )
    hashed_name = F.concat(F.lit(hashed_prefix), F.sha2("ruta", 256))
    is_valid_name = (F.length(encoded_name) <= _MAX_FILENAME_LENGTH) & ~is_hidden(
        encoded_name
    )
    name = F.when(is_valid_name, encoded_name).otherwise(hashed_name)
    observation = Observation()
    observed_df = repartition_if_small(archive_df).observe(
        observation, F.count_if(~is_valid_name).alias("files")
    )
    write_files(observed_df.select(name.alias("nombre"), "contenido"), folder)

    # Without coalescing, Spark would launch a task, and therefore a Python call, for every few small files.
    num_partitions = max(
        archive_df.rdd.getNumPartitions(), 2 * spark.sparkContext.defaultParallelism
    )
    original_path = F.url_decode(F.substr("ruta", F.lit(len(encoded_prefix) + 1)))
    restored_df = (
        read_files(spark, folder, f"{encoded_prefix}*")
        .coalesce(num_partitions)
        .withColumn("ruta", original_path)
    )
    if not observation.get["files"]:
        return restored_df
    paths_df = (
        archive_df.filter(~is_valid_name)
        .select(hashed_name.alias("nombre"), "ruta")
        .distinct()
    )
    hashed_df = (
        read_files(spark, folder, f"{hashed_prefix}*")
        .withColumnRenamed("ruta", "nombre")
        .join(paths_df, "nombre")
    )
    return restored_df.unionByName(hashed_df.drop("nombre"))
