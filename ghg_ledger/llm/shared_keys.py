"""Count how many of each owner's hashed keys are shared with other owners, when one row per key is too expensive.

Keys are shuffled as packed 12-byte entries, with one row per bucket and batch. A key held by several owners in the
same batch is already known to be shared, so its entries get a per-batch salt and only a single placeholder is sent to
the key's original bucket. This avoids skew, even for a hot key held by a third of all owners.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import (
    coalesce_batches,
    limit_arrow_batch_size,
    rebatch_by_group,
)

_BATCH_BYTES = 1 << 22
_BUCKET_KEYS = 1 << 18
_PLACEHOLDER = 0
# The high 32 bits of a key select its bucket, and the low 32 bits identify it within the bucket.
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("owner", "<i8")])


def _partition_keys(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _BATCH_BYTES):
        batch = batch.filter(arrays.run_start_mask(batch["owner"].to_numpy()))
        keys = batch["keys"].flatten().to_numpy().view(np.uint64)
        owners = batch["owner"].to_numpy()
        salt = owners[:1].view(np.uint64)
        key_order = np.argsort(keys)
        keys = keys[key_order]
        owners = np.repeat(owners, batch["keys"].value_lengths().to_numpy())[key_order]
        is_run_start = arrays.run_start_mask(keys)
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        placeholder_keys = keys[is_run_start & is_shared]
        keys[is_shared] = arrays.mix64(keys[is_shared] + salt)
        keys = np.append(keys, placeholder_keys)
        owners = np.append(owners, np.full(len(placeholder_keys), _PLACEHOLDER))

        bucket_ids = ((keys >> 32) * np.uint64(buckets) >> 32).view(np.int64)
        bucket_order = np.argsort(bucket_ids, kind="stable")
        entries = np.empty(len(keys), _ENTRY_DTYPE)
        entries["key"], entries["owner"], bucket_ids = (
            keys[bucket_order],
            owners[bucket_order],
            bucket_ids[bucket_order],
        )
        bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
        packed = arrays.binary_array(
            entries.view(np.uint8),
            np.append(bucket_starts, len(keys)) * _ENTRY_DTYPE.itemsize,
        )
        yield pa.record_batch({"bucket": bucket_ids[bucket_starts], "entries": packed})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket", "entries"):
        data, offsets = arrays.flatten_bytes(batch["entries"])
        entries = data.view(_ENTRY_DTYPE)
        keys = (
            np.repeat(
                batch["bucket"].to_numpy(), np.diff(offsets) // _ENTRY_DTYPE.itemsize
            )
            << 32
            | entries["key"]
        )
        key_order = np.argsort(keys)
        owners, key_ids = entries["owner"][key_order], np.cumsum(
            is_run_start := arrays.run_start_mask(keys[key_order])
        )
        is_shared = np.zeros(len(keys) + 1, bool)
        is_shared[key_ids[arrays.run_start_mask(owners) & ~is_run_start]] = True
        yield pa.record_batch(
            list(np.unique(owners[is_shared[key_ids]], return_counts=True)),
            ["owner", "shared"],
        )


def count_shared_keys(key_sets: DataFrame, total_keys: int) -> DataFrame:
    """Return ``shared``, an upper bound on the number of shared keys, for each ``owner`` that has any.

    ``key_sets`` has the columns ``owner`` (long) and ``keys`` (array of 64-bit hashes), and may contain duplicate
    rows. Only those duplicates and hash collisions (one key in 16,000) cause overcounting. ``total_keys`` determines
    the number of buckets.
    """
    limit_arrow_batch_size(key_sets.sparkSession)
    n_buckets = total_keys // _BUCKET_KEYS + 1
    # Sort so that a retried task produces the same batches and therefore sends every key to the same bucket.
    sorted_sets = key_sets.select("owner", "keys").sortWithinPartitions("owner")
    bucketed_keys = sorted_sets.mapInArrow(
        partial(_partition_keys, n_buckets), "bucket long, entries binary"
    )
    counts = (
        bucketed_keys.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count, "owner long, shared long")
    )
    return counts.groupBy("owner").agg(F.sum("shared").alias("shared"))
