"""Incremental line deduplication across documents, using only DataFrame functions.

Previously seen lines are stored as sorted runs of line hashes, as in an LSM tree. Each batch is anti-joined against
the runs with a sort-merge join, and its new lines are written as a new run. Once a level has ``fanout`` runs, they
are compacted into one run at the next level, so each batch joins a logarithmic number of runs. Runs are bucketed and
sorted by hash, so both joins and compactions can read them without a shuffle.
"""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import once, new_scratch_path
from ghg_ledger.llm.frames import document_key, store
from ghg_ledger.session import setting
from ghg_ledger.sources.folders import Folder

MIN_LINE_CHARS = 10

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, doc_id long"
_MERGE_SETTINGS = {
    # Let the planner use the sort order within buckets; each bucket is a single file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    stripped = F.btrim(line, F.lit(_ASCII_WHITESPACE))
    # For ASCII input, lower() is equivalent to translate() and many times faster.
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document ``key``, ``doc_id``, line index (``place``) and 128-bit hash of each long enough line."""
    lines = docs.select(document_key().alias("key"), "text")
    lines = lines.select(
        "key", F.posexplode(_split_lines(F.col("text"))).alias("place", "line")
    )
    meets_min_length = F.length(F.btrim("line", F.lit(_ASCII_WHITESPACE))) >= min_chars
    normalized = lines.filter(meets_min_length).withColumn(
        "line", _line_key(F.col("line"))
    )
    hash_cols = (F.xxhash64(F.lit(name), "line").alias(name) for name in _HASH_COLUMNS)
    return normalized.select("key", "key.doc_id", "place", *hash_cols)


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return each ``row`` with its ``n_lines``, ``n_dropped`` and deduplicated ``text``."""
    join_key = F.struct(*_HASH_COLUMNS, "doc_id").alias("entry")
    duplicates = lines.select("key", "place", join_key).join(
        first_occurrences.select(join_key), "entry", "left_anti"
    )
    dropped_by_doc = store(
        duplicates.groupBy("key").agg(F.collect_set("place").alias("dropped")),
        "dropped-lines",
    )
    joined = docs.select(document_key().alias("key"), F.struct("*").alias("row")).join(
        dropped_by_doc, "key", "left"
    )
    joined = joined.withColumn("lines", _split_lines(F.coalesce("row.text", F.lit(""))))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("row.text"))
        .otherwise(deduped_text)
        .alias("text"),
    )


def _to_documents(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


@dataclass(frozen=True, order=True)
class Run:
    """A sorted run of the lines first seen in batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int

    @property
    def name(self) -> str:
        return f"run-{self.first:08d}-{self.end:08d}"

    @property
    def batches(self) -> int:
        return self.end - self.first


class LineIndex:
    """An index that maps each line seen so far to the document that retains it, persisted across sessions.

    Runs are committed by renaming, so an interrupted job leaves the index unchanged. Compacted runs stay on disk
    because earlier results may still read them; they can be archived later. Choose ``buckets`` so that one task can
    handle one bucket of the full index. Each combination of ``buckets`` and ``min_chars`` gets a separate index
    under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int,
        fanout: int = 4,
        min_chars: int = MIN_LINE_CHARS,
    ):
        if fanout < 2:
            raise ValueError("fanout must be 2 or more")
        self.spark = spark
        self.buckets = buckets
        self.fanout = fanout
        self.min_chars = min_chars
        self._folder = Folder(spark, f"{folder}/buckets-{buckets}-chars-{min_chars}")

    def runs(self) -> list[Run]:
        """Return the active runs (those not superseded by compaction), oldest first."""
        stored_runs = sorted(
            Run(*map(int, name.split("-")[1:])) for name in self._folder.names("run-")
        )
        longest_by_start = {run.first: run for run in stored_runs}
        active_runs = []
        while (
            batch_id := active_runs[-1].end if active_runs else 0
        ) in longest_by_start:
            active_runs.append(longest_by_start[batch_id])
        return active_runs

    def add(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index the lines of batch ``batch_id`` and return its documents with duplicate lines removed.

        Batch ids start at 0. A line is retained in the earliest batch containing it, in the smallest ``doc_id``.
        Adding a batch is idempotent and returns the same result on retry, so this is safe to use in ``foreachBatch``.
        """
        lines = store(_hash_lines(docs, self.min_chars), "lines")
        return _to_documents(
            _drop_duplicate_lines(docs, lines, self.record(lines, batch_id))
        )

    def record(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch's hashed lines and return the new ones, each with the ``doc_id`` that retains it."""
        batch_run = Run(batch_id, batch_id + 1)
        if not (self._folder / batch_run.name).exists():
            if batch_id != (expected := sum(run.batches for run in self.runs())):
                raise ValueError(f"batch {expected} must come before batch {batch_id}")
            self._compact()
            new_lines = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            for run in self.runs():
                new_lines = new_lines.join(
                    self._read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self._write(new_lines, batch_run)
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            (self._folder / batch_run.name).path
        )

    def _compact(self) -> None:
        while (
            len(runs := self.runs()[-self.fanout :]) == self.fanout
            and runs[0].batches == runs[-1].batches
        ):
            self._write(
                reduce(DataFrame.union, map(self._read, runs)),
                Run(runs[0].first, runs[-1].end),
            )

    def _read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table. The DataFrame remains valid after the table is dropped from the catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        hash_cols = ", ".join(_HASH_COLUMNS)
        location = (
            (self._folder / run.name)
            .absolute_path.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        bucket_spec = f"CLUSTERED BY ({hash_cols}) SORTED BY ({hash_cols}) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df

    def _write(self, entries: DataFrame, run: Run) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        staging_dir = self._folder / f"_pending-{table}"
        # Match shuffle partitions to the bucket count, so a batch is shuffled once and each task writes one bucket.
        one_task_per_bucket = {
            "spark.sql.shuffle.partitions": str(self.buckets),
            "spark.sql.adaptive.enabled": "false",
        }
        with setting(self.spark, _MERGE_SETTINGS | one_task_per_bucket):
            writer = (
                entries.write.format("parquet")
                .bucketBy(self.buckets, *_HASH_COLUMNS)
                .sortBy(*_HASH_COLUMNS)
            )
            writer.option("path", staging_dir.absolute_path).saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        staging_dir.rename(self._folder / run.name)


def _clean_corpus(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """Deduplicate a corpus with a new index, in ascending ``doc_id`` ranges. Batching does not affect the result."""
    spark = docs.sparkSession
    ids = docs.select(F.col("doc_id").cast("double"))
    bounds = ids.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches + 1)], 0.01
    )[:-1]
    range_index = sum(
        ((F.col("doc_id").cast("double") > bound).cast("int") for bound in bounds),
        F.lit(0),
    )
    batch_id = F.coalesce(range_index, F.lit(len(bounds)))
    lines = store(
        _hash_lines(docs, min_chars).withColumn("batch", batch_id), "lines", "batch"
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = LineIndex(
        spark,
        new_scratch_path(spark, "line-index"),
        buckets,
        fanout=2,
        min_chars=min_chars,
    )
    first_occurrences = [
        index.record(lines.filter(F.col("batch") == i), i)
        for i in range(len(bounds) + 1)
    ]
    return _drop_duplicate_lines(
        docs, lines, reduce(DataFrame.union, first_occurrences)
    )


def repeated_line_report(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, batches: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` from :func:`drop_repeated_lines` for each row."""
    return _clean_corpus(docs, min_chars, batches).select(
        "row.doc_id", "n_lines", "n_dropped", "text"
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_LINE_CHARS,
    batches: int = 3,
    keep_emptied: bool = True,
) -> DataFrame:
    """Return all rows and columns of ``docs``, retaining each duplicate line only in the smallest ``doc_id``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lower-casing A-Z. Lines shorter
    than ``min_chars`` code points are never dropped. The document that retains a line keeps all its occurrences.
    Rows that share an id are treated as one document, as are rows with a null id, which sorts last. A null text
    counts as one empty line and stays null; a text with all lines dropped becomes empty. If ``keep_emptied`` is
    false, rows that lose lines and have only whitespace left are filtered out. Empty input returns no rows.
    """
    cleaned = _clean_corpus(docs, min_chars, batches)
    if not keep_emptied:
        has_content = (F.col("n_dropped") == 0) | (
            F.btrim("text", F.lit(_ASCII_WHITESPACE)) != ""
        )
        cleaned = cleaned.withColumn("text", once(F.col("text"))).filter(has_content)
    return _to_documents(cleaned)
