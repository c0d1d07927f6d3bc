"""Vectorized word tokenization for a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ghg_ledger.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_parent_indices,
    ranges,
    hash_spans,
)


class TokenizedTexts:
    """Texts split on ASCII whitespace, or on all non-alphanumeric ASCII characters if ``punctuation`` is false.

    Words ``bounds[i]`` to ``bounds[i + 1]`` belong to text ``i``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, punctuation: bool = True):
        self.data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        if punctuation:
            is_word_byte = (self.data != 32) & (self.data - 9 > 4)
        else:
            is_word_byte = (
                (self.data > 127)
                | ((self.data | 32) - ord("a") < 26)
                | (self.data - ord("0") < 10)
            )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_spans(self.data, self.starts, self.stops - self.starts)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free ids starting at 1, valid only within this batch."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        words = binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count each text's ``width``-word shingles. A shorter text with at least one word has one shingle."""
        return np.minimum(self.counts, np.maximum(self.counts - width + 1, 1))

    def shingle_columns(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield the ``values`` of all shingles one word position at a time, zero-padded past the end of a text."""
        counts = self.shingle_counts(width)
        starts = ranges(self.bounds[:-1], counts)
        word_counts = self.counts[lengths_to_parent_indices(counts)]
        for offset in range(width):
            yield values.take(starts + offset, mode="clip") * (offset < word_counts)
