"""Word shingling, exact Jaccard verification of candidates, and clustering by connected components."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import apply_batched
from ghg_ledger.llm.components import connected_components
from ghg_ledger.llm.group_links import BlockSize, PairPredicate, link_within_groups
from ghg_ledger.llm.prefix_filter import split_by_rare_elements
from ghg_ledger.llm.words import TokenizedTexts
from ghg_ledger.operators.keyed import null_safe_join, disable_broadcast


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that comparisons avoid rounding errors."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def shingle_sets(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    """Return the 64-bit hashes of each text's distinct shingles."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    columns = words.shingle_columns(words.hashes(), shingle_words)
    shingles = reduce(
        lambda acc, column: arrays.mix64(acc * arrays.GOLDEN_GAMMA + column), columns
    )
    counts = words.shingle_counts(shingle_words)
    offsets = arrays.lengths_to_offsets(counts)
    non_empty = np.flatnonzero(counts)
    starts = offsets[non_empty]
    for start, end in zip(starts, offsets[non_empty + 1], strict=True):
        shingles[start:end].sort()
    distinct = arrays.run_start_mask(shingles)
    distinct[starts] = True
    return arrays.list_array(
        shingles[distinct].view(np.int64), arrays.lengths_to_offsets(distinct)[offsets]
    )


def texts_alike(similarity: Similarity, texts: pa.Array) -> PairPredicate:
    """Build an exact Jaccard predicate for a batch of texts. Shingles are dictionary-encoded, not hashed."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    columns = words.shingle_columns(words.numbers(), similarity.shingle_words)
    shingles = reduce(
        lambda acc, column: arrays.factorize(acc << 32 | column)[1], columns
    )
    keys = np.sort(
        arrays.lengths_to_parent_indices(words.shingle_counts(similarity.shingle_words))
        << 32
        | shingles
    )
    keys = keys[arrays.run_start_mask(keys)]
    set_sizes = np.bincount(keys >> 32, minlength=len(texts))
    shingles = keys & 0xFFFFFFFF
    is_shared = np.bincount(shingles)[shingles] > 1
    keys, shingles = keys[is_shared], shingles[is_shared]
    n_shared = np.bincount(keys >> 32, minlength=len(texts))
    offsets = arrays.lengths_to_offsets(n_shared)
    numerator, denominator = similarity.ratio

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_overlap = -(
            -numerator
            * (set_sizes[left] + set_sizes[right])
            // (numerator + denominator)
        )
        n_probes = np.where(
            np.minimum(n_shared[left], n_shared[right]) >= min_overlap,
            n_shared[left],
            0,
        )
        probe_keys = (
            np.repeat(right << 32, n_probes)
            | shingles[arrays.ranges(offsets[left], n_probes)]
        )
        found = keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
        return (
            np.diff(
                arrays.lengths_to_offsets(found)[arrays.lengths_to_offsets(n_probes)]
            )
            >= min_overlap
        )

    return meets_threshold


def _split_neighbourhoods(similarity: Similarity, members: DataFrame) -> DataFrame:
    shingles = apply_batched(
        partial(shingle_sets, similarity.shingle_words), F.col("payload"), "array<long>"
    )
    subgroups = split_by_rare_elements(
        members.select("group", "node", shingles.alias("elements")),
        similarity.threshold,
    )
    return disable_broadcast(members.drop("group")).join(subgroups, "node")


def verify_candidates(
    members: DataFrame, similarity: Similarity, block_size: BlockSize
) -> DataFrame:
    """Link the texts (``group``, ``node``, ``payload``) in each candidate group by exact Jaccard similarity."""
    build_predicate = partial(texts_alike, similarity)
    split_groups = partial(_split_neighbourhoods, similarity)
    return link_within_groups(members, build_predicate, block_size, split_groups)


def with_components(df: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` node of each row's connected component, and its smallest ``doc_id`` as ``component_id``.

    ``nodes`` maps each text's ``digest`` to its ``node``. A row with no node forms a singleton component.
    """
    roots = nodes.join(connected_components(edges), "node", "left")
    with_root = df.join(
        roots.select("digest", F.coalesce("root", "node").alias("root")),
        "digest",
        "left",
    )
    min_doc_ids = (
        with_root.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("doc_id").alias("lowest"))
    )
    joined = null_safe_join(with_root, min_doc_ids, ["root"], "left")
    return joined.withColumn("component_id", F.coalesce("lowest", "doc_id")).drop(
        "lowest"
    )
