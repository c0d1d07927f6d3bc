"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using PartEnum signatures.

Similar texts always share a known number of :mod:`ghg_ledger.llm.part_enum` signatures, so no match is missed:

1. Count shared signatures across all texts, in packed form. A text that shares too few, even with all other texts
   combined, cannot have a match and is pruned.
2. Apply prefix filtering: each remaining text emits its rarest signatures, one more than the number that may be
   unshared. Signatures from templates or common passages sort last and are excluded. Texts connected by a shared
   prefix signature form candidate groups.
3. Verify links on the full shingle sets within each candidate group.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm.batches import apply_batched
from ghg_ledger.llm.frames import broadcast_if_small, store, text_digest
from ghg_ledger.llm.group_links import BlockSize, count_neighbours
from ghg_ledger.llm.part_enum import SIGNATURES_TYPE, PartEnum
from ghg_ledger.llm.prefix_filter import group_by_rare_elements
from ghg_ledger.llm.shared_keys import count_shared_keys
from ghg_ledger.llm.shingles import (
    Similarity,
    verify_candidates,
    shingle_sets,
    texts_alike,
    with_components,
)
from ghg_ledger.operators.keyed import null_safe_join, keep_first, disable_broadcast


def _compute_signatures(
    similarity: Similarity, scheme: PartEnum, texts: pa.Array
) -> pa.StructArray:
    shingles = shingle_sets(similarity.shingle_words, texts)
    fields = {
        "n_shingles": shingles.value_lengths().cast(pa.int64()),
        "bands": scheme.sign(shingles, similarity.ratio),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _text_band_key() -> Column:
    """Return a hash key that identifies a (text, band) pair."""
    return F.xxhash64("digest", "band").alias("owner")


class JaccardJoin:
    """A similarity self-join of ``docs``, computed and materialized on construction.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single
    shingle; null and blank texts have no shingles and never match. Rows are linked by text only, regardless of
    duplicate ids, and very long texts get no special handling. Other columns are ignored, and empty input returns
    no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        scheme: PartEnum = PartEnum(),
        block_size: BlockSize = BlockSize(),
    ):
        self._similarity = similarity
        self._scheme = scheme
        self._block_size = block_size
        texts = docs.select(
            F.col("doc_id").cast("long"),
            text_digest().alias("digest"),
            F.col("text").alias("payload"),
        )
        band_sizes = F.transform(
            "bands",
            lambda band: band.withField("signatures", F.size(band["signatures"])),
        )
        self._rows = store(
            self._signed(texts).select(
                "doc_id", "digest", "n_shingles", band_sizes.alias("bands")
            ),
            "sets",
        )
        # Collapse exact duplicates into a single node.
        deduplicated = (
            self._rows.filter("n_shingles > 0")
            .groupBy("digest", "bands")
            .agg(F.count("*").alias("weight"))
        )
        self._nodes = store(
            deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        candidates = texts.join(
            broadcast_if_small(self._hopeful_nodes(texts)), "digest"
        )
        self._texts = store(
            keep_first(
                candidates.select("node", "hopeful", "payload"), ["node"], "node"
            ),
            "candidates",
        )
        members = disable_broadcast(self._texts.drop("hopeful")).join(
            self._neighbourhoods(), "node"
        )
        links = verify_candidates(members, similarity, block_size)
        self._components = with_components(
            self._rows.drop("bands"), self._nodes.select("digest", "node"), links
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        ``component_id`` is null only if every id in the component is null.
        """
        return self._components.select("doc_id", "n_shingles", "component_id")

    def link_counts(self) -> DataFrame:
        """Return :meth:`components` plus ``n_links``, the number of other rows each row matches, including duplicates.

        Unlike :meth:`components`, this requires a blockwise comparison of every pair of distinct texts in a component.
        """
        roots = (
            self._components.filter("root IS NOT NULL")
            .select("digest", F.col("root").alias("group"))
            .distinct()
        )
        members = disable_broadcast(self._texts).join(
            self._nodes.join(roots, "digest"), "node"
        )
        members = store(
            members.select("group", "node", "weight", "payload"), "component-texts"
        )
        neighbour_counts = count_neighbours(
            members, partial(texts_alike, self._similarity), self._block_size
        )
        n_links = (F.col("weight") - 1 + F.zeroifnull("partners")).alias("n_links")
        counts = self._nodes.join(neighbour_counts, "node", "left").select(
            "digest", n_links
        )
        with_counts = null_safe_join(
            self._components, counts, ["digest"], "left"
        ).fillna({"n_links": 0})
        return with_counts.select("doc_id", "n_shingles", "component_id", "n_links")

    def _signed(self, texts: DataFrame) -> DataFrame:
        signature_fn = partial(_compute_signatures, self._similarity, self._scheme)
        schema = f"struct<n_shingles: long, bands: {SIGNATURES_TYPE}>"
        with_signatures = texts.withColumn(
            "signed", apply_batched(signature_fn, F.col("payload"), schema)
        )
        return with_signatures.select(*texts.columns, "signed.*")

    def _hopeful_nodes(self, texts: DataFrame) -> DataFrame:
        """Return the candidate nodes that share enough signatures, with their qualifying bands in ``hopeful``."""
        node_bands = self._nodes.select("node", "digest", F.inline("bands"))
        n_signatures = node_bands.select(F.zeroifnull(F.sum("signatures"))).first()[0]
        # Use an outer explode: an inner one would add a filter that recomputes the signatures.
        bands = (
            self._signed(texts)
            .select("digest", F.inline_outer("bands"))
            .filter("band IS NOT NULL")
        )
        shared_counts = count_shared_keys(
            bands.select(_text_band_key(), F.col("signatures").alias("keys")),
            n_signatures,
        )
        candidates = (
            node_bands.select("*", _text_band_key())
            .join(disable_broadcast(shared_counts), "owner")
            .filter("shared >= needed")
        )
        return store(
            candidates.groupBy("node", "digest").agg(
                F.collect_set("band").alias("hopeful")
            ),
            "hopeful-nodes",
        )

    def _neighbourhoods(self) -> DataFrame:
        bands = self._signed(self._texts).select(
            "node", "hopeful", F.inline_outer("bands")
        )
        signature_sets = bands.filter(
            F.array_contains("hopeful", F.col("band"))
        ).select(
            F.col("band").alias("group"),
            "node",
            F.col("signatures").alias("elements"),
            (F.size("signatures") - F.col("needed") + 1).alias("prefix"),
        )
        return group_by_rare_elements(signature_sets)
