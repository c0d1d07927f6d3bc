import math
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ghg_ledger.llm.sharding import (
    assign_shards,
    find_moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_rows


def compute_reference_rendezvous_shard(key, weights):
    # Spark's xxhash64 starts with seed 42, uses each column's hash as the next seed, and skips nulls.
    key_hash = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)
    seed = xxh64_intdigest(struct.pack("<Q", key_hash), 42)
    uniform_draws = [
        ((xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5) / 2**52
        for shard in range(len(weights))
    ]
    return min(
        (-math.log(uniform_draws[shard]) / weight, shard)
        for shard, weight in enumerate(weights)
        if weight
    )[1]


def test_rendezvous_shard_matches_python_reference(spark):
    keys = [None, *range(-300, 300), 2**62]
    weights = [1, 0, 2.5, 1, 4]
    assignments_df = documents(spark, [(key, "") for key in keys]).select(
        "doc_id", rendezvous_shard(F.col("doc_id"), weights)
    )
    assert collect_rows(assignments_df.toDF("key", "shard")) == [
        (key, compute_reference_rendezvous_shard(key, weights)) for key in keys
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    by_shard = spark.range(20_000).groupBy(
        rendezvous_shard(F.col("id"), [1, 0, 3, 4]).alias("shard")
    )
    assert dict(collect_rows(by_shard.count())) == pytest.approx(
        {0: 2500, 2: 7500, 3: 10_000}, rel=0.06
    )


def test_resharding_moves_records_only_to_added_or_from_removed_shards(spark):
    records_df = spark.range(10_000)
    target_shards = collect_rows(
        find_moved_records(records_df, [1] * 9, [1] * 10, "id"), "to_shard"
    )
    assert set(target_shards) == {(9,)}
    assert len(target_shards) == pytest.approx(1000, rel=0.1)
    assert set(
        collect_rows(
            find_moved_records(records_df, [1, 1, 1], [1, 0, 1], "id"), "from_shard"
        )
    ) == {(1,)}


def test_slots_are_contiguous_with_hot_key(spark):
    docs = documents(spark, make_edge_case_rows() + [(7, "hot")] * 300)
    assignments_df = assign_shards(docs, [1, 1, 2])
    assert collect_rows(assignments_df, "doc_id", "text", "record") == collect_rows(
        docs, "doc_id", "text", "record"
    )
    slots = collect_rows(assignments_df, "shard", "slot")
    assert slots == [
        (shard, slot)
        for shard, size in Counter(row[0] for row in slots).items()
        for slot in range(size)
    ]
    assert len(set(collect_rows(assignments_df, "doc_id", "shard"))) == len(
        set(collect_rows(docs, "doc_id"))
    )
    assert collect_rows(assign_shards(documents(spark, []), [1])) == []


def test_written_shard_assignment_is_independent_of_key_type(spark, tmp_path):
    write_shards(
        spark.range(50).selectExpr("string(id) AS doc_id"),
        str(tmp_path / "shards"),
        [1, 1, 1],
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).selectExpr(
        "bigint(doc_id) AS doc_id", "shard"
    )
    assert collect_rows(written_df) == collect_rows(
        assign_shards(spark.range(50), [1, 1, 1], "id"), "id", "shard"
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)
