"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard gets an exponentially distributed score for a record's key, with its weight as the rate, and the record is
assigned to the lowest-scoring shard. The underlying hash depends only on the key and the shard index, so adding a
shard only moves records to the new shard, and changing one weight only moves records to or from that shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.execution import checkpoint_to_shared_dir
from ghg_ledger.operators.numbering import rank_within

_DRAW_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the zero-based shard of ``key``. Shard ``i``'s share is proportional to ``weights[i]``; 0 disables it.

    The key is hashed as a string, so its shard is stable across type changes. All null keys map to the same shard.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 64 - _DRAW_BITS) + 0.5
        ) / 2.0**_DRAW_BITS
        return F.when(
            weight > 0,
            F.struct((-F.log(uniform) / weight).alias("time"), shard.alias("shard")),
        )

    return F.array_min(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` in it (consecutive from 0), replacing any columns with those names.

    Slots are ordered by key hash, which gives each shard a reproducible pseudorandom order. Numbering is distributed,
    so neither a shard nor a hot key has to fit in one task. Records with the same key, including null, share a shard
    and get distinct slots. Empty input returns no rows. All columns go through a sort, so pass only those needed.
    """
    sharded_records = records.select(
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.xxhash64(F.col(key).cast("string")).alias("order"),
        F.monotonically_increasing_id().alias("arrival"),
        F.struct("*").alias("record"),
    )
    ranked_records = rank_within(
        checkpoint_to_shared_dir(sharded_records), ["shard"], ["order", "arrival"]
    )
    record = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - 1)
    )
    return ranked_records.select(record.alias("record")).select("record.*")


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records whose shard changes under the new weights, adding ``from_shard`` and ``to_shard``."""
    shard_columns = {
        "from_shard": rendezvous_shard(F.col(key), old_weights),
        "to_shard": rendezvous_shard(F.col(key), new_weights),
    }
    return records.withColumns(shard_columns).filter("from_shard != to_shard")


def write_shards(
    records: DataFrame, output_dir: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write the records to a new ``output_dir`` as Parquet partitioned by ``shard``; large shards get several files."""
    sharded_records = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    sharded_records.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )
