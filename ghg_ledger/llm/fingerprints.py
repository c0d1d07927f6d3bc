"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by term frequency. Every sample in a fingerprint selects one word and a quantized
weight, using gamma draws that depend only on the word and the sample index. The probability that two texts match on a
sample equals their generalised Jaccard similarity, ``sum(min(a, b)) / sum(max(a, b))`` over their weights.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import apply_batched
from ghg_ledger.llm.words import TokenizedTexts

_SAMPLE_DTYPE = np.dtype("<u4")
_DRAWS_PER_SAMPLE = 5
_TEXT_BYTES_PER_BATCH = 5 << 20


def _draw_uniform(seeds: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Return a uniform draw from the open interval (0, 1) for each odd seed."""
    return ((seeds * multiplier) >> 8 | 1).view(np.int32).astype(
        np.float32
    ) * np.float32(2.0**-24)


@dataclass(frozen=True)
class WeightedSampler:
    """Computes weighted MinHash fingerprints of ``samples`` 32-bit values each.

    Texts are split on ASCII whitespace, with A-Z lowercased. ``weigh`` maps word counts to positive weights, for
    example ``numpy.sqrt``. Null, empty and blank texts get an all-zero fingerprint.
    """

    samples: int = 128
    seed: int = 2
    weigh: Callable[[np.ndarray], np.ndarray] = np.asarray

    def sample(self, texts: pa.Array) -> np.ndarray:
        """Return one row of samples for each text."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        terms, term_ids = arrays.factorize(words.hashes())
        doc_terms, counts = np.unique(
            arrays.lengths_to_parent_indices(words.counts) << 32 | term_ids,
            return_counts=True,
        )
        # Draw once per distinct (term, count) pair, regardless of how many texts share it.
        pairs, pair_ids = arrays.factorize(counts << 32 | doc_terms & 0xFFFFFFFF)
        hashes = terms[pairs & 0xFFFFFFFF]
        seeds = (hashes >> 32).astype(np.uint32) | 1
        low_bits = hashes.astype(np.uint32)
        log_weights = np.log(self.weigh(pairs >> 32)).astype(np.float32)
        doc_starts = np.flatnonzero(arrays.run_start_mask(doc_terms >> 32))
        nonempty_docs = doc_terms[doc_starts] >> 32

        samples = np.zeros((len(texts), self.samples), _SAMPLE_DTYPE)
        # Positive floats sort like their bit patterns, so the minimum packed entry holds the lowest score and its name.
        entries = np.empty(len(pairs), [("name", "<u4"), ("score", "<f4")])
        multipliers = arrays.odd_multipliers(
            self.samples * _DRAWS_PER_SAMPLE, self.seed
        )
        for sample_idx, sample_multipliers in enumerate(
            multipliers.reshape(self.samples, -1)
        ):
            u1, u2, u3, u4, phase = (
                _draw_uniform(seeds, multiplier) for multiplier in sample_multipliers
            )
            step_size = -np.log(u1 * u2)
            scale = -np.log(u3 * u4)
            step = np.floor(log_weights / step_size + phase)
            entries["score"] = scale * np.exp(step_size * (phase - step - 1))
            entries["name"] = low_bits + step.astype(np.int32).view(np.uint32) * seeds
            samples[nonempty_docs, sample_idx] = np.minimum.reduceat(
                entries.view("<u8").take(pair_ids), doc_starts
            )
        return samples

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").dictionary_encode()
        return pa.array(
            [row.tobytes() for row in self.sample(encoded.dictionary)]
        ).take(encoded.indices)

    def fingerprint(self, text: Column) -> Column:
        """Return the binary fingerprint of the full text."""
        return apply_batched(self._fingerprints, text, "binary", _TEXT_BYTES_PER_BATCH)

    def fingerprints(self, *texts: Column) -> Column:
        """Return an array of fingerprints for several text columns, such as revisions, reusing draws across them."""

        def fingerprint_batch(text_lists: pa.ListArray) -> pa.Array:
            offsets = arrays.lengths_to_offsets(text_lists.value_lengths().to_numpy())
            return arrays.list_array(self._fingerprints(text_lists.flatten()), offsets)

        return apply_batched(
            fingerprint_batch, F.array(*texts), "array<binary>", _TEXT_BYTES_PER_BATCH
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate text similarity as the fraction of matching samples in two fingerprints."""
        size = F.lit(_SAMPLE_DTYPE.itemsize)
        positions = F.sequence(
            F.lit(1), F.lit(self.samples * _SAMPLE_DTYPE.itemsize), size
        )
        return (
            F.size(
                F.filter(
                    positions,
                    lambda pos: left.substr(pos, size) == right.substr(pos, size),
                )
            )
            / self.samples
        )


def fingerprint_documents(
    docs: DataFrame, sampler: WeightedSampler = WeightedSampler()
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from each row's full ``text``, without a shuffle.

    Rows are processed independently, so null or duplicate ids, duplicate rows and empty input need no special handling.
    """
    return docs.withColumn("fingerprint", sampler.fingerprint(F.col("text")))


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: list[str],
    sampler: WeightedSampler = WeightedSampler(),
) -> DataFrame:
    """Fingerprint ``text_col`` and ``other_cols``, and estimate each other column's similarity to ``text_col``.

    Adds or replaces ``<column>_fingerprint`` for all of these columns and ``<column>_likeness`` for ``other_cols``.
    """
    fingerprints = sampler.fingerprints(*map(F.col, [text_col, *other_cols]))
    fingerprint_cols = {
        f"{name}_fingerprint": fingerprints[i]
        for i, name in enumerate([text_col, *other_cols])
    }
    base = F.col(f"{text_col}_fingerprint")
    similarity_cols = {
        f"{name}_likeness": sampler.likeness(base, F.col(f"{name}_fingerprint"))
        for name in other_cols
    }
    return df.withColumns(fingerprint_cols).withColumns(similarity_cols)
