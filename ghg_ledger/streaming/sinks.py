"""Idempotent sink tables that apply each micro-batch exactly once, even if Spark replays it after a restart.

A table's generation is the ID of the last batch merged or compacted into it, plus one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ghg_ledger.operators.keyed import keep_last
from ghg_ledger.sources.folders import Folder
from ghg_ledger.warehouse.folder_tables import FolderTable


def get_batch_load_name(batch_id: int) -> str:
    """Return the load name used to append a micro-batch and to detect replays of it."""
    return f"batch{batch_id}"


class SummaryTable(FolderTable):
    """An aggregate table that is small relative to its input and is rewritten on every micro-batch."""

    def fold(
        self,
        batch_id: int,
        partial_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge the batch's partial aggregates into the table using ``merge_fn``, skipping replayed batches."""
        if batch_id >= self.generation():
            self.replace(
                merge_fn(self.read().unionByName(partial_df)), generation=batch_id + 1
            )


class UpsertTable(FolderTable):
    """A merge-on-read table whose current rows are the last per ``keys`` when ordered by ``order``.

    Each micro-batch appends only its own changes, so its cost is independent of table size.
    Compaction drops superseded rows every ``compact_every`` batches. Files are sorted by the
    ``sorted_by`` columns so that filters on them can skip most Parquet pages.
    """

    def __init__(
        self,
        folder: Folder,
        ddl: str,
        keys: Sequence[str],
        order: Sequence[str],
        compact_every: int = 32,
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(folder, ddl)
        self.keys = keys
        self.order = order
        self.compact_every = compact_every
        self.sorted_by = sorted_by

    def _conform(self, rows: DataFrame) -> DataFrame:
        rows = super()._conform(rows)
        return rows.sortWithinPartitions(*self.sorted_by) if self.sorted_by else rows

    def latest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest row per key."""
        return keep_last(rows, self.keys, *self.order)

    def current(self) -> DataFrame:
        """Return the current snapshot of the table, with one row per key."""
        return self.latest(self.read())

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        load_name = get_batch_load_name(batch_id)
        if batch_id < self.generation() or self.has_load(load_name):
            # A stateful query commits its state only if the replayed batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
        elif batch_id + 1 - self.generation() < self.compact_every:
            self.append(updates_df, load_name)
        else:
            self.replace(
                self.latest(self.read().union(self._conform(updates_df))),
                generation=batch_id + 1,
            )
