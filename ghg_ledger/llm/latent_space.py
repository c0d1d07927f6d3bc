"""Latent semantic analysis using a distributed randomised SVD of TF-IDF passages (Halko, Martinsson and Tropp, 2011).

The matrix ``A`` has one L2-normalised row per passage and one column per hashed term. It is never materialised: tasks
stream their passages and accumulate ``A.T @ (A @ probe)``, whose size depends only on the settings. That sum
determines an orthonormal basis ``Q`` of ``A @ probe`` and the small matrix ``Q.T @ A``, whose right singular vectors
approximate those of ``A``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import (
    split_batches,
    limit_arrow_batch_size,
    clean_up_finished_jobs,
    returning_memory,
)
from ghg_ledger.llm.frames import sanitize_text
from ghg_ledger.llm.words import TokenizedTexts

BLOCK_WORDS = 8
PASSAGE_WORDS = 64

_ROWS_PER_STEP = 512
_PASSAGES_PER_STEP = 3072
_RARE_COUNT = 32
_CELLS_PER_ROW = 1 << 14
_SPLITS_PER_TASK = 16
_PASSAGES_PER_TASK = 1 << 20
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30fc}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
_NON_ASCII_SEPARATOR_PATTERN = r"[^[:ascii:]\P{P}]|[^[:ascii:]\P{Z}]"


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-case words, ignoring punctuation. Scripts without spaces are split per character."""
    data, offsets = arrays.flatten_bytes(texts)
    # Skip the regexes for texts with only ASCII and Latin letters (UTF-8 lead bytes C3 to CC).
    needs_regex = np.zeros(len(texts), bool)
    needs_regex[
        np.searchsorted(
            offsets, np.flatnonzero((data > 0xCC) | (data == 0xC2)), "right"
        )
        - 1
    ] = True
    if needs_regex.any():
        cleaned = pc.replace_substring_regex(
            texts.filter(needs_regex), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        texts = pc.replace_with_mask(
            texts,
            needs_regex,
            pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \0 "),
        )
    return TokenizedTexts(pc.utf8_lower(texts), punctuation=False)


def pad_rows(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return consecutive segments of ``values`` as zero-padded rows of ``width``, and each segment's row count."""
    row_counts = -(-counts // width)
    padded = np.zeros(row_counts.sum() * width, values.dtype)
    padded[
        arrays.ranges(arrays.lengths_to_offsets(row_counts)[:-1] * width, counts)
    ] = values
    return padded.reshape(-1, width), row_counts


def gather_and_sum(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``, in chunks that fit in the CPU cache."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_PER_STEP):
        for column in indices[start : start + _ROWS_PER_STEP].T:
            sums[start : start + _ROWS_PER_STEP] += table.take(column, axis=0)
    return sums


def hash_to_term_ids(hashes: np.ndarray, terms: int) -> np.ndarray:
    """Map word hashes to term ids in ``[1, terms)``. Id 0 is reserved for padding."""
    return ((hashes >> 32) * (terms - 1) >> 32).astype(np.int32) + 1


def _iter_passages(texts: pa.Array, terms: int) -> Iterator[np.ndarray]:
    """Split the texts into consecutive passages and yield them in batches, as rows of sorted term ids."""
    words = tokenize_words(texts)
    passages, _ = pad_rows(
        hash_to_term_ids(words.hashes(), terms), words.counts, PASSAGE_WORDS
    )
    for start in range(0, len(passages), _PASSAGES_PER_STEP):
        yield np.sort(passages[start : start + _PASSAGES_PER_STEP], axis=1)


def _count_terms(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term id and count for every distinct term in each passage."""
    starts = np.flatnonzero(np.diff(passages, prepend=-1))
    return (
        starts // PASSAGE_WORDS,
        passages.ravel()[starts],
        np.diff(starts, append=passages.size),
    )


def _add_document_frequencies(total: np.ndarray, passages: np.ndarray) -> None:
    """Add the number of passages containing each term to ``total``. Index 0 (padding) counts all passages."""
    total[1:] += np.bincount(_count_terms(passages)[1], minlength=len(total))[1:]
    total[0] += len(passages)


def _add_gram_product(
    shared: Broadcast, total: np.ndarray, passages: np.ndarray
) -> None:
    """Add these passages' contribution to ``A.T @ (A @ probe)``, omitting each term's left-hand IDF factor."""
    idf, weighted_probe = shared.value
    rows, terms, counts = _count_terms(passages)
    squared_norms = np.bincount(rows, (idf[terms] * counts) ** 2).astype(np.float32)
    projections = gather_and_sum(weighted_probe, passages) / squared_norms[:, None]
    postings = np.sort(
        (passages.astype(np.int64) << 32 | np.arange(len(passages))[:, None])[
            passages > 0
        ]
    )
    starts = np.flatnonzero(arrays.run_start_mask(postings >> 32))
    terms, counts, passage_ids = (
        postings[starts] >> 32,
        np.diff(starts, append=len(postings)),
        postings & 0xFFFFFFFF,
    )
    # Sum rare terms in batches and frequent terms individually.
    for count in np.unique(counts[counts <= _RARE_COUNT]):
        rare_indices = np.flatnonzero(counts == count)
        for chunk in np.array_split(
            rare_indices, -(-len(rare_indices) // _ROWS_PER_STEP)
        ):
            total[terms[chunk]] += gather_and_sum(
                projections, passage_ids[starts[chunk, None] + np.arange(count)]
            )
    for term, start, count in zip(
        *(array[counts > _RARE_COUNT].tolist() for array in (terms, starts, counts))
    ):
        total[term] += np.ones(count, projections.dtype) @ projections.take(
            passage_ids[start : start + count], axis=0
        )


def _sum_over_passages(
    texts: DataFrame,
    add_fn: Callable[[np.ndarray, np.ndarray], None],
    out: np.ndarray,
    weight: float = 1,
) -> None:
    """Aggregate each task's passages with ``add_fn``, then add the partial sums, times ``weight``, to ``out``."""
    shape, dtype = out.shape, out.dtype

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in split_batches(batches, "text"):
            for passages in _iter_passages(batch["text"], shape[0]):
                add_fn(total, passages)
        for start in range(0, total.size, _CELLS_PER_ROW):
            if (chunk := total.ravel()[start : start + _CELLS_PER_ROW]).any():
                yield pa.record_batch({"first": [start], "cells": [chunk.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(
                batch["first"].to_pylist(), batch["cells"], strict=True
            ):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    chunk.as_buffer(), dtype
                ).astype(np.float64)
        for start, chunk in sums.items():
            yield pa.record_batch(
                {"first": [start], "cells": [chunk.astype(dtype).tobytes()]}
            )

    limit_arrow_batch_size(texts.sparkSession)
    # Each task emits one array, so coalesce input splits while keeping enough tasks for all cores.
    texts = texts.select(sanitize_text().alias("text"))
    num_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        texts.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    partial_sums = texts.coalesce(num_tasks).mapInArrow(
        compute_partial_sums, "first long, cells binary"
    )
    for start, chunk in (
        partial_sums.repartition("first")
        .mapInArrow(merge_partial_sums, partial_sums.schema)
        .collect()
    ):
        out.reshape(-1, copy=False)[
            start : start + _CELLS_PER_ROW
        ] += weight * np.frombuffer(chunk, dtype)


def _coalesce_small_splits(texts: DataFrame, passages: int) -> DataFrame:
    """Coalesce small input splits so that shuffle size scales with the passage count rather than the file count."""
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(
        max(num_cores, passages * _SPLITS_PER_TASK // _PASSAGES_PER_TASK)
    )


@dataclass(frozen=True)
class SvdSettings:
    """The number of hashed ``terms`` and latent dimensions. Each power iteration adds a pass over the corpus."""

    terms: int = 1 << 15
    rank: int = 120
    oversampling: int = 8
    power_iterations: int = 0
    seed: int = 3


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``vectors`` holds IDF-weighted term embeddings, which are summed to embed a passage.

    The projection preserves nearly all of a common word's norm and little of a rare word's, which would make any two
    passages in the same language look similar. To compensate, each term vector is also divided by the square root of
    its projected norm.
    """

    passages: int
    idf: np.ndarray
    singular_values: np.ndarray
    vectors: np.ndarray

    def rarity(self, hashes: np.ndarray) -> float:
        """Return the words' total IDF, roughly the negative log probability that a passage contains them all."""
        return float(self.idf[hash_to_term_ids(hashes, len(self.idf))].sum())

    def embed(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding of each row of word hashes, treating 0 as padding."""
        return gather_and_sum(
            self.vectors, hash_to_term_ids(hashes, len(self.vectors)) * (hashes != 0)
        )


def _compute_whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``gram = X.T @ X``, return the whitening matrix and singular values of ``X``, largest first."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues.max(initial=0))[::-1]
    singular_values = np.sqrt(eigenvalues[top_indices])
    return (eigenvectors[:, top_indices] / singular_values).astype(
        gram.dtype
    ), singular_values


def _project_in_place(matrix: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ projection`` in place, in chunks so that BLAS keeps no packed copy of the full matrix."""
    projected = matrix[:, : projection.shape[1]]
    for start in range(0, len(matrix), _ROWS_PER_STEP):
        projected[start : start + _ROWS_PER_STEP] = (
            matrix[start : start + _ROWS_PER_STEP] @ projection
        )
    return projected


def _gram_product(
    weighted: Sequence[tuple[DataFrame, float]], idf: np.ndarray, probe: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``A.T @ A @ probe`` and ``probe.T @ A.T @ A @ probe``. Overwrites ``probe`` to save memory."""
    probe *= idf[:, None]
    broadcast = weighted[0][0].sparkSession.sparkContext.broadcast((idf, probe))
    product = np.zeros_like(probe)
    for texts, weight in weighted:
        _sum_over_passages(
            texts, partial(_add_gram_product, broadcast), product, weight
        )
        clean_up_finished_jobs()
    broadcast.destroy()
    gram = probe.T @ product
    product *= idf[:, None]
    return product, gram


@returning_memory()
def fit_latent_space(
    collections: Sequence[DataFrame], settings: SvdSettings = SvdSettings()
) -> LatentSpace:
    """Fit a latent space to all passages in the ``text`` column, giving each collection the same total weight.

    Equal weighting lets a small benchmark influence the space as much as a large corpus.
    """
    frequencies = np.zeros(settings.terms, np.int64)
    weighted = []
    for texts in collections:
        previous_count = frequencies[0]
        _sum_over_passages(texts, _add_document_frequencies, frequencies)
        num_passages = max(1, int(frequencies[0] - previous_count))
        weighted.append((_coalesce_small_splits(texts, num_passages), 1 / num_passages))
    idf = np.log1p((frequencies[0] + 1) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0

    shape = (settings.terms, settings.rank + settings.oversampling)
    sketch, gram = _gram_product(
        weighted,
        idf,
        np.random.default_rng(settings.seed).standard_normal(shape, np.float32),
    )
    for _ in range(settings.power_iterations):
        sketch, gram = _gram_product(
            weighted,
            idf,
            _project_in_place(sketch, _compute_whitening(sketch.T @ sketch)[0]),
        )
    sketch = _project_in_place(sketch, _compute_whitening(gram)[0])
    to_right_vectors, singular_values = _compute_whitening(sketch.T @ sketch)
    vectors = np.ascontiguousarray(
        _project_in_place(sketch, to_right_vectors[:, : settings.rank])
    )
    vectors *= (idf / np.einsum("ij,ij->i", vectors, vectors).clip(min=1e-20) ** 0.25)[
        :, None
    ]
    return LatentSpace(
        int(frequencies[0]), idf, singular_values[: settings.rank], vectors
    )
