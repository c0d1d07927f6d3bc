"""Hash bucketing within the partitions of a large table, to limit the data that small updates read and rewrite."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.schemas import Field
from ghg_ledger.sources.folders import Folder
from ghg_ledger.warehouse.folder_tables import PartitionValues, PartitionedTable

BUCKET_COLUMN = "cubo"

_BUCKET_SETTING_PREFIX = "buckets-"


class BucketedTable(PartitionedTable):
    """A partitioned table that can use a hash bucket of ``key`` as its last partition column; initially unbucketed.

    Partition values that omit the bucket refer to every bucket in that partition.

    An empty marker directory ``buckets-<n>-<generation>-<count>`` sets the bucket count from that generation onward.
    """

    def __init__(
        self, folder: Folder, ddl: str, sliced_by: Sequence[str], key: Sequence[Field]
    ):
        super().__init__(folder, ddl, sliced_by)
        self._key = key

    def buckets(self, generation: int | None = None) -> int:
        """Return the bucket count for ``generation``, defaulting to the current generation."""
        for marker in reversed(self.folder.names(_BUCKET_SETTING_PREFIX)):
            start_generation, num_buckets = map(int, marker.split("-")[2:])
            if start_generation <= (
                self.generation() if generation is None else generation
            ):
                return num_buckets
        return 1

    def rebucket(self, num_buckets: int) -> None:
        """Rewrite the table with ``num_buckets`` buckets per partition. The layout change is atomic for readers."""
        if num_buckets < 1:
            raise ValueError("a table needs at least one bucket")
        start_generation = 0 if self.is_new() else self.generation() + 1
        (
            self.folder
            / f"{_BUCKET_SETTING_PREFIX}{len(self.folder.names(_BUCKET_SETTING_PREFIX)):06d}-{start_generation}-{num_buckets}"
        ).create()
        if start_generation:
            self.replace(self.read(), start_generation)

    def paths(self, partitions: Collection[PartitionValues] | None = None) -> list[str]:
        return super().paths(partitions and self._with_buckets(partitions))

    def replace_slices(
        self,
        partitions: Collection[PartitionValues],
        rows: DataFrame,
        load: str | None = None,
        regroup: bool = True,
    ) -> None:
        super().replace_slices(self._with_buckets(partitions), rows, load, regroup)

    def _with_buckets(
        self, partitions: Collection[PartitionValues]
    ) -> set[PartitionValues]:
        num_partition_cols = len(self.sliced_by)
        bucket_ids = range(self.buckets())
        partial_specs = {
            values for values in partitions if len(values) < num_partition_cols
        }
        return {*partitions} - partial_specs | {
            (*values, bucket) for values in partial_specs for bucket in bucket_ids
        }

    def _slicing(self, generation: int | None = None) -> dict[str, Column]:
        if (num_buckets := self.buckets(generation)) == 1:
            return super()._slicing()
        # Cast to the declared types, because equal numbers of different types hash differently.
        key_cols = (F.col(field.name).cast(field.type) for field in self._key)
        return super()._slicing() | {
            BUCKET_COLUMN: F.pmod(F.xxhash64(*key_cols), num_buckets).cast("int")
        }
