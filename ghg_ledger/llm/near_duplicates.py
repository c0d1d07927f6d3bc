"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature has ``chunks * chunk_symbols`` 16-bit symbols, and corresponding symbols match with probability equal to
the texts' Jaccard similarity. If two signatures differ in fewer than ``chunks * (chunk_errors + 1)`` symbols, some
chunk has at most ``chunk_errors`` mismatches. Each chunk is therefore indexed once per way of masking that many
symbols, which guarantees that any two signatures within that distance share a bucket (Norouzi et al., 2012).

Close signatures that share a bucket are connected into candidate groups. Each text is then shuffled once, to its
group, where candidate pairs are verified on the full shingle sets. A large group of similar but non-duplicate texts,
such as pages built from one template, is first split by its rare shingles, which introduces no false negatives.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import apply_batched, clean_up_finished_jobs
from ghg_ledger.llm.components import component_members
from ghg_ledger.llm.frames import broadcast_if_small, document_key, store, text_digest
from ghg_ledger.llm.group_links import BlockSize, PairPredicate, link_within_groups
from ghg_ledger.llm.shingles import (
    Similarity,
    verify_candidates,
    shingle_sets,
    with_components,
)
from ghg_ledger.operators.keyed import null_safe_join, keep_first, disable_broadcast

_SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class HammingIndex:
    """Configuration for MinHash signatures and their Hamming index.

    With the defaults, signatures that differ in at most 31 of 96 symbols always share a bucket, and a pair of texts
    with similarity 0.8 is missed with probability 4e-8.
    """

    chunks: int = 16
    chunk_symbols: int = 6
    chunk_errors: int = 1
    seed: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def plausible_distance(self, similarity: float, miss_rate: float = 1e-7) -> int:
        """Return a distance cutoff, at least ``radius``, exceeded by at most ``miss_rate`` of pairs this similar."""
        n = self.symbols
        cdf = accumulate(
            comb(n, d) * (1 - similarity) ** d * similarity ** (n - d)
            for d in range(n + 1)
        )
        return max(
            self.radius,
            next(
                distance for distance, prob in enumerate(cdf) if prob >= 1 - miss_rate
            ),
        )


def _compute_sketches(
    shingle_words: int, index: HammingIndex, texts: pa.Array
) -> pa.StructArray:
    sets = shingle_sets(shingle_words, texts)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    non_empty = np.flatnonzero(sizes)
    hashes = sets.flatten().to_numpy().astype(np.uint32) | 1
    starts = sets.offsets.to_numpy()[non_empty]
    signatures = np.zeros((len(texts), index.symbols), _SYMBOL_DTYPE)
    for symbol, multiplier in enumerate(
        arrays.odd_multipliers(index.symbols, index.seed)
    ):
        signatures[non_empty, symbol] = (
            np.minimum.reduceat(hashes * multiplier, starts) >> 1
        )
    return pa.StructArray.from_arrays(
        [sizes, [row.tobytes() for row in signatures]], ["n_shingles", "signature"]
    )


def minhash_sketch(
    text: Column, shingle_words: int, index: HammingIndex = HammingIndex()
) -> Column:
    """Return a struct of the text's distinct shingle count (``n_shingles``) and MinHash ``signature``."""
    return apply_batched(
        partial(_compute_sketches, shingle_words, index),
        text,
        "struct<n_shingles: long, signature: binary>",
    )


def _build_candidate_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return (``group``, ``node``) rows for buckets with more than one member.

    Near duplicates share most of their buckets, so buckets with the same minimum node are merged into one group.
    This preserves every candidate pair and compares each duplicate a few times instead of once per bucket.
    """
    mask = F.lit(bytes(_SYMBOL_DTYPE.itemsize))
    chunk_bytes = index.chunk_symbols * _SYMBOL_DTYPE.itemsize
    chunks = F.array(
        *(
            F.substring("payload", 1 + chunk * chunk_bytes, chunk_bytes)
            for chunk in range(index.chunks)
        )
    )
    bucket_keys = []
    for pattern, positions in enumerate(
        combinations(range(index.chunk_symbols), index.chunk_errors)
    ):
        masked = reduce(
            lambda acc, pos: F.overlay(acc, mask, 1 + pos * _SYMBOL_DTYPE.itemsize),
            positions,
            F.col("symbols"),
        )
        bucket_keys.append(F.xxhash64("chunk", F.lit(pattern), masked))
    # Each signature explodes into many rows, so set the partition count explicitly rather than by input size.
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    entries = signatures.repartition(num_partitions, "node").select(
        "node", F.posexplode(chunks).alias("chunk", "symbols")
    )
    entries = entries.select(F.explode(F.array(*bucket_keys)).alias("bucket"), "node")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("group"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        null_safe_join(entries, shared_buckets.hint("shuffle_hash"), ["bucket"])
        .select("group", "node")
        .distinct()
    )


def _make_hamming_predicate(distance: int, signatures: pa.Array) -> PairPredicate:
    symbols = (
        arrays.flatten_bytes(signatures)[0]
        .view(_SYMBOL_DTYPE)
        .reshape(len(signatures), -1)
    )
    return (
        lambda left, right: np.count_nonzero(symbols[left] != symbols[right], axis=1)
        <= distance
    )


def hamming_links(
    signatures: DataFrame,
    index: HammingIndex,
    distance: int,
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Link signatures (``node``, ``payload``) within Hamming ``distance``, with full recall up to the index radius."""
    candidates = _build_candidate_buckets(signatures, index).join(
        disable_broadcast(signatures), "node"
    )
    return link_within_groups(
        candidates, partial(_make_hamming_predicate, distance), block_size
    )


def _sketch_documents(
    docs: DataFrame, shingle_words: int, index: HammingIndex, is_original: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the texts and their materialized sketches, both with ``doc_id``, ``original`` and ``digest``.

    Originals use separate digests and hash functions, so one pass can deduplicate both sets of texts independently.
    """
    digest = text_digest()
    if is_original:
        digest = F.concat(digest, F.lit(b"\1"))
        index = replace(index, seed=index.seed + 1)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.lit(is_original).alias("original"),
        digest.alias("digest"),
        "text",
    )
    sketches = texts.withColumn(
        "sketch", minhash_sketch(F.col("text"), shingle_words, index)
    )
    return texts, store(
        sketches.select("doc_id", "original", "digest", "sketch.*"), "minhash"
    )


def _components(
    docs: DataFrame,
    similarity: Similarity,
    index: HammingIndex,
    block_size: BlockSize,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``original``, ``digest``, ``n_shingles``, ``root`` and ``component_id`` for every row.

    The result includes the ``originals`` whose ids appear in ``docs``. These are linked only to other originals.
    """
    texts, sketches = _sketch_documents(docs, similarity.shingle_words, index, False)
    if originals is not None:
        original_texts, original_sketches = _sketch_documents(
            originals, similarity.shingle_words, index, True
        )
        # Filter the sketches rather than the texts to avoid shuffling the texts.
        original_sketches = store(
            original_sketches.join(
                disable_broadcast(docs.select("doc_id")), "doc_id", "left_semi"
            ),
            "minhash",
        )
        texts = texts.union(original_texts)
        sketches = sketches.union(original_sketches)
    # Collapse exact duplicates into a single node.
    unique_sketches = keep_first(
        sketches.filter("n_shingles > 0"), ["digest"], "doc_id"
    )
    nodes = store(
        unique_sketches.select(
            F.monotonically_increasing_id().alias("node"), "digest", "signature"
        ),
        "nodes",
    )

    signatures = nodes.select("node", F.col("signature").alias("payload"))
    distance = index.plausible_distance(similarity.threshold)
    candidate_groups = component_members(
        hamming_links(signatures, index, distance, block_size)
    )
    candidates = store(
        candidate_groups.join(nodes.select("node", "digest"), "node"), "neighbours"
    )
    group = (2 * F.col("group") + F.col("original").cast("int")).alias("group")
    candidate_texts = texts.join(broadcast_if_small(candidates), "digest").select(
        group, "node", F.col("text").alias("payload")
    )
    links = verify_candidates(
        keep_first(candidate_texts, ["node"], "group"), similarity, block_size
    )
    return with_components(sketches.drop("signature"), nodes, links)


def near_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    index: HammingIndex = HammingIndex(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one
    shingle; a null or blank text yields none and is never linked. ``component_id`` is the minimum ``doc_id`` in the
    row's connected component, and ``kept`` is true for rows with that id. Links depend only on the text, regardless
    of duplicate ids. A null id is the minimum only if the component has no other id. Other columns are ignored,
    and empty input returns no rows.
    """
    components = _components(docs, similarity, index, block_size)
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def _find_original_duplicates(components: DataFrame) -> DataFrame:
    """Return the ids for which every original shares a component with the original of a smaller id."""
    max_component_ids = (
        components.filter("original")
        .groupBy("doc_id")
        .agg(F.max("component_id").alias("component_id"))
    )
    return store(
        max_component_ids.filter("component_id < doc_id").select("doc_id"),
        "former-copies",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    index: HammingIndex = HammingIndex(),
    block_size: BlockSize = BlockSize(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per component of :func:`near_duplicate_components`, preserving all columns.

    The row with the smallest ``doc_id`` is kept. If several rows tie, only one is kept, even if they are identical.
    All rows without words are kept.

    ``originals`` optionally holds the texts of the same ids before a step, such as line deduplication, made duplicates
    diverge. Rows that were near duplicates of a smaller id are then dropped too; rows with no original are unaffected.
    """
    components = store(
        _components(docs, similarity, index, block_size, originals), "components"
    )
    linked = components.filter("root IS NOT NULL AND NOT original")
    key_counts = linked.groupBy(
        "root", F.struct("doc_id", "digest").alias("key")
    ).count()
    first_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    duplicate_keys = null_safe_join(
        key_counts, key_counts.groupBy("root").agg(first_key.alias("first")), ["root"]
    )
    duplicate_keys = duplicate_keys.select(
        "key", "count", (F.col("key") == F.col("first")).alias("stays")
    )
    duplicate_keys = store(
        duplicate_keys.filter("count > 1 OR NOT stays"), "duplicates"
    )

    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduped = keyed_docs.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        deduped = deduped.union(
            keep_first(
                keyed_docs.join(tied_keys, "key", "left_semi"),
                ["key"],
                F.to_json("row"),
            )
        )
    if originals is not None:
        clean_up_finished_jobs()
        duplicate_ids = _find_original_duplicates(components)
        deduped = deduped.join(
            broadcast_if_small(duplicate_ids),
            F.col("key.doc_id") == duplicate_ids["doc_id"],
            "left_anti",
        )
    return deduped.select("row.*")
