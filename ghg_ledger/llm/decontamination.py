"""Detect verbatim and paraphrased benchmark items in a corpus.

Each item, and separately each of its long lines, is split into overlapping passages of at most 64 words. Sliding
windows of roughly a passage's length cover every document in full. A window is a candidate if its cosine similarity to
the passage in the latent space exceeds a threshold, or if it shares a short n-gram with the passage, so detection of
verbatim leaks never depends on the latent space. A candidate is confirmed as a leak if its context contains most of the
passage as a subsequence, a substantial part of it plus its answer, or a long contiguous quotation. The same logic
applies to all item lengths and scripts; :mod:`ghg_ledger.llm.benchmark_passages` computes the match thresholds.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import cached_property, partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import split_batches, returning_memory, broadcast_model
from ghg_ledger.llm.benchmark_passages import (
    LeakRules,
    deduplicate_items,
    build_search_passages,
)
from ghg_ledger.llm.frames import broadcast_if_small, document_key, store, sanitize_text
from ghg_ledger.llm.latent_space import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    SvdSettings,
    fit_latent_space,
    pad_rows,
    tokenize_words,
)
from ghg_ledger.llm.word_runs import NgramIndex, PrefixHashes
from ghg_ledger.operators.keyed import null_safe_join
from ghg_ledger.operators.numbering import with_row_number

logger = logging.getLogger(__name__)

_WINDOW_BLOCKS = np.array([2, 4, 8])
_COSINES_PER_STEP = 1 << 19
_WINDOWS_PER_STEP = 2048
_CANDIDATES_PER_STEP = 2048
_MARKS = 256
_LEAK_SCHEMA = "key struct<doc_id: long, digest: binary>, passage long, cosine double, overlap double, has_answer boolean"


def _unpack_word_hashes(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(packed.combine_chunks())
    lengths = np.diff(offsets) // 8
    return pad_rows(data.view(np.uint64), lengths, PASSAGE_WORDS)[0], lengths


def _embed_normalized(space: LatentSpace, words: np.ndarray) -> np.ndarray:
    vectors = space.embed(words)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-20)


class _TextBatch:
    """A batch of texts as blocks of ``BLOCK_WORDS`` word hashes; ``owners`` maps each block to its text's index."""

    def __init__(self, texts: pa.Array):
        words = tokenize_words(texts)
        self.blocks, block_counts = pad_rows(words.hashes(), words.counts, BLOCK_WORDS)
        self.owners = arrays.lengths_to_parent_indices(block_counts)
        self._bounds = arrays.lengths_to_offsets(block_counts)
        self._marks = self.blocks.astype(np.uint8).view(np.uint64)

    @cached_property
    def _running(self) -> PrefixHashes:
        return PrefixHashes(self.blocks.ravel())

    def _around(
        self, blocks: np.ndarray, windows: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        block_ids = windows[:, None] + np.arange(-before, after)
        text_ids = self.owners[windows, None]
        in_bounds = (block_ids >= self._bounds[text_ids]) & (
            block_ids < self._bounds[text_ids + 1]
        )
        context = blocks.take(block_ids, axis=0, mode="clip") * in_bounds[:, :, None]
        return context.reshape(len(windows), (before + after) * blocks.shape[1])

    def words_around(self, windows: np.ndarray, before: int, after: int) -> np.ndarray:
        """Return the word hashes at block offsets ``[-before, after)`` from each window's start, 0 outside its text."""
        return self._around(self.blocks, windows, before, after)

    def marks_around(self, windows: np.ndarray, before: int, after: int) -> np.ndarray:
        """Like :meth:`words_around`, but return only the low byte of each hash."""
        return self._around(self._marks, windows, before, after).view(np.uint8)

    def count_runs(
        self, windows: np.ndarray, span: tuple, lengths: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of each window's target n-gram that start or end within the ``span`` around it."""
        text_start, text_end = (
            self._bounds[self.owners[windows, None] + offset] * BLOCK_WORDS
            for offset in (0, 1)
        )
        positions = windows[:, None] * BLOCK_WORDS + np.arange(
            -span[0] * BLOCK_WORDS, span[1] * BLOCK_WORDS
        )
        lengths, hashes, shifted = (
            lengths[:, None],
            hashes.view(np.uint64)[:, None],
            positions - lengths[:, None] + 1,
        )

        def matches_at(starts: np.ndarray) -> np.ndarray:
            return (
                (starts >= text_start)
                & (starts + lengths <= text_end)
                & self._running.match(starts, lengths, hashes)
            )

        return matches_at(positions).sum(axis=1) + (
            matches_at(shifted) & (shifted < positions[:, :1])
        ).sum(axis=1)


class _PassageIndex:
    """A search index over a bounded set of passages. Queries must use the ``space`` it was built with."""

    def __init__(self, passages: pa.Table, space: LatentSpace, rules: LeakRules):
        self._rules, (words, self._lengths) = rules, _unpack_word_hashes(
            passages["words"]
        )
        self._of = {
            name: passages[name].to_numpy()
            for name in {*passages.column_names} - {"item_id", "words"}
        }
        self._directions = _embed_normalized(space, words)
        size_mismatch = np.abs(
            np.log(self._lengths[:, None] / (_WINDOW_BLOCKS * BLOCK_WORDS))
        )
        self._window_blocks = _WINDOW_BLOCKS[size_mismatch.argmin(axis=1)]
        # Map each (passage, word) pair to a bitmask of the word's positions in the passage.
        passage, pos = np.nonzero(words)
        self._keys, slots = np.unique(
            words[passage, pos] + passage.astype(np.uint64), return_inverse=True
        )
        self._places = np.zeros(len(self._keys), np.uint64)
        np.bitwise_or.at(
            self._places, slots, bits := np.uint64(1) << pos.astype(np.uint64)
        )
        # Also index the bitmasks by the low byte of the word hash, for direct lookup without a binary search.
        self._marked_places = np.zeros(len(words) * _MARKS, np.uint64)
        np.bitwise_or.at(
            self._marked_places,
            passage * _MARKS + words[passage, pos].astype(np.uint8),
            bits,
        )
        # Every quotation spans at least one n-gram; a passage shorter than n words is indexed as a single n-gram.
        widths = np.minimum(self._lengths, min(rules.run_words, rules.quoted_words))[
            passage
        ]
        starts = passage * PASSAGE_WORDS + pos
        in_bounds = pos + widths <= self._lengths[passage]
        self._runs = []
        for width in np.unique(widths[widths > 0]).tolist():
            ngram_starts = starts[in_bounds & (widths == width)]
            self._runs.append(
                (ngram_starts, NgramIndex(words.ravel(), ngram_starts, width))
            )

    def _close_windows(
        self, space: LatentSpace, texts: _TextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start block, passage) indices for windows above the cosine similarity threshold."""
        for offset in range(0, len(texts.blocks), _WINDOWS_PER_STEP):
            block_slice = slice(offset, offset + _WINDOWS_PER_STEP + _WINDOW_BLOCKS[-1])
            sums = space.embed(texts.blocks[block_slice])
            text_ids = texts.owners[block_slice]
            for size in _WINDOW_BLOCKS:
                half = size // 2
                next_sums = sums[half:].copy()
                next_sums[text_ids[half:] != text_ids[:-half]] = 0
                sums[:-half] += next_sums
                windows = sums[:_WINDOWS_PER_STEP]
                passages = np.flatnonzero(self._window_blocks == size)
                cutoffs = self._rules.min_cosine * np.sqrt(
                    np.einsum("ij,ij->i", windows, windows)
                )
                for start in range(
                    0,
                    len(passages),
                    chunk_size := _COSINES_PER_STEP // _WINDOWS_PER_STEP,
                ):
                    chunk = passages[start : start + chunk_size]
                    passage, window = np.divmod(
                        np.flatnonzero(self._directions[chunk] @ windows.T > cutoffs),
                        len(cutoffs),
                    )
                    yield offset + window, chunk[passage]

    def _sharing_windows(
        self, texts: _TextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (start block, passage) indices for shared n-grams, aligning each window with the passage's start."""
        blocks, text_ids = texts.blocks, texts.owners
        for starts, index in self._runs:
            for position, ngram in index.find(blocks.ravel()):
                passage, offset = np.divmod(starts[ngram], PASSAGE_WORDS)
                text_id = text_ids[position // BLOCK_WORDS]
                window = np.maximum(
                    (position - offset) // BLOCK_WORDS,
                    np.searchsorted(text_ids, text_id),
                )
                in_same_text = (
                    text_id == text_ids[(position + index.width - 1) // BLOCK_WORDS]
                )
                yield np.divmod(
                    np.unique((passage * len(blocks) + window)[in_same_text]),
                    len(blocks),
                )[::-1]

    def _in_steps(
        self, candidates: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Rebatch candidates by window size, buffering them to amortize the per-batch overhead."""
        buffer = np.zeros((2, 0), np.int64)
        for chunk in chain(candidates, [None]):
            buffer = buffer if chunk is None else np.hstack([buffer, chunk])
            if chunk is None or buffer.shape[1] >= 4 * _CANDIDATES_PER_STEP:
                for size in _WINDOW_BLOCKS:
                    bucket = buffer[:, self._window_blocks[buffer[1]] == size]
                    for start in range(0, bucket.shape[1], _CANDIDATES_PER_STEP):
                        yield bucket[:, start : start + _CANDIDATES_PER_STEP]
                buffer = buffer[:, :0]

    def _places_in(self, passages: np.ndarray, context_words: np.ndarray) -> np.ndarray:
        """Return a bitmask of each context word's positions in the passage, indexed by (position, candidate)."""
        keys = np.ascontiguousarray(context_words.T) + passages.astype(np.uint64)
        slots = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return self._places[slots] * (self._keys[slots] == keys)

    def _match_limits(self, passages: np.ndarray, low_bytes: np.ndarray) -> np.ndarray:
        """Return upper bounds on the match lengths using only ``low_bytes``, which are equal for equal words."""
        offsets = passages * _MARKS
        return self._matches(
            passages,
            (self._marked_places.take(offsets + column) for column in low_bytes.T),
        )

    def _matches(
        self, passages: np.ndarray, position_masks: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Compute longest common subsequence lengths with the bit-vector algorithm of Crochemore et al. (2001)."""
        unmatched = np.full(len(passages), ~np.uint64(0))
        for masks in position_masks:
            matches = unmatched & masks
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.bitwise_count(~unmatched)

    def _has_quotation(
        self, passages: np.ndarray, context_words: np.ndarray
    ) -> np.ndarray:
        """Check for a contiguous match of ``quoted_words`` words, extending matches by one word per iteration."""
        start_masks = self._places_in(passages, context_words)
        for _ in range(self._rules.quoted_words - 1):
            start_masks = start_masks[:-1] & (start_masks[1:] >> np.uint64(1))
        return start_masks.any(axis=0)

    def leaks(
        self, space: LatentSpace, texts: _TextBatch
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the windows confirmed as leaks; ``row`` is the text's index in ``texts``."""
        cols = self._of
        min_match = np.minimum(
            cols["needed_alone"], cols["needed_with_further_answer"]
        ).clip(max=self._rules.quoted_words)
        for window, passage in self._in_steps(
            chain(self._close_windows(space, texts), self._sharing_windows(texts))
        ):
            size = self._window_blocks[passage[0]]
            span = (size // 2 + 1, size + size // 2 + 1)
            context = (_WINDOW_BLOCKS[-1], 2 * size + _WINDOW_BLOCKS[-1])
            may_match = (
                self._match_limits(passage, texts.marks_around(window, *span))
                >= min_match[passage]
            )
            window = window[may_match]
            passage = passage[may_match]
            if not len(window):
                continue
            lcs_len = self._matches(
                passage, self._places_in(passage, texts.words_around(window, *span))
            )
            n_answers = texts.count_runs(
                window,
                context,
                cols["answer_words"][passage],
                cols["answer_hash"][passage],
            )
            is_leak = lcs_len >= cols["needed_alone"][passage]
            is_leak |= (n_answers > 0) & (
                lcs_len >= cols["needed_with_answer"][passage]
            )
            is_leak |= (n_answers > cols["answers_within"][passage]) & (
                lcs_len >= cols["needed_with_further_answer"][passage]
            )
            if not is_leak.all():
                is_leak[~is_leak] = self._has_quotation(
                    passage[~is_leak], texts.words_around(window[~is_leak], *context)
                )
            embeddings = _embed_normalized(
                space, texts.words_around(window[is_leak], 0, size)
            )
            yield {
                "row": texts.owners[window[is_leak]],
                "passage": cols["passage"][passage[is_leak]],
                "cosine": np.einsum(
                    "ij,ij->i", embeddings, self._directions[passage[is_leak]]
                ).astype(float),
                "overlap": lcs_len[is_leak] / self._lengths[passage[is_leak]],
                "has_answer": n_answers[is_leak] > 0,
            }


def _search_batches(
    space: Broadcast, search: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for leaks in search.value.leaks(space.value, _TextBatch(batch["text"])):
            yield pa.record_batch({"key": batch["key"].take(leaks.pop("row")), **leaks})


def _find_items_without_passages(items: DataFrame, passages: DataFrame) -> DataFrame:
    return null_safe_join(
        items.select("item_id").distinct(),
        passages.select("item_id"),
        ["item_id"],
        "left_anti",
    )


def find_unsearchable_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    svd: SvdSettings = SvdSettings(),
) -> DataFrame:
    """Return the ``item_id`` of each item that has no words, or whose words and answer are too common in ``docs``."""
    items = deduplicate_items(benchmark)
    space = broadcast_model(docs.sparkSession, fit_latent_space([docs, items], svd))
    return _find_items_without_passages(
        items, build_search_passages(items, space, rules)
    )


@returning_memory()
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    svd: SvdSettings = SvdSettings(),
) -> DataFrame:
    """Return one row per document ``key`` and leaked ``item_id``, with the maximum ``cosine`` and ``overlap``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case, punctuation and line breaks are ignored.
    Null and empty texts on either side never match, and duplicate rows count once. Logs a warning with the number of
    skipped items; see :func:`find_unsearchable_items`.
    """
    spark = docs.sparkSession
    items = deduplicate_items(benchmark)
    space_bc = broadcast_model(spark, space := fit_latent_space([docs, items], svd))
    passages = build_search_passages(items, space_bc, rules)
    passages = with_row_number(passages, passages.columns, "passage", start=0)
    if count := _find_items_without_passages(items, passages).count():
        logger.warning(
            "%d benchmark items are not searched: they have no word, or are too common to tell",
            count,
        )

    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    window_dfs = [spark.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for start in range(0, passages.count(), rules.passages_per_search):
        passage_batch = passages.filter(
            F.col("passage").between(start, start + rules.passages_per_search - 1)
        )
        index_bc = broadcast_model(
            spark, _PassageIndex(passage_batch.toArrow(), space, rules)
        )
        window_dfs.append(
            store(
                texts.mapInArrow(
                    partial(_search_batches, space_bc, index_bc), _LEAK_SCHEMA
                ),
                "windows",
            )
        )
        index_bc.destroy()
    leaks = reduce(DataFrame.union, window_dfs).join(
        passages.select("passage", "item_id"), "passage"
    )
    max_exprs = (
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    )
    return leaks.groupBy("key", "item_id").agg(*max_exprs)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    svd: SvdSettings = SvdSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the leaked ``item_ids`` and the maximum ``overlap`` per row of ``docs``.

    Each row is evaluated on its own text, regardless of its id. Clean rows have no items and an overlap of 0; with an
    empty benchmark, all rows are clean. Other columns are ignored, and empty input returns no rows.
    """
    leaks = find_leaks(docs, benchmark, rules, svd).groupBy("key")
    leaks = leaks.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    joined = docs.select(document_key().alias("key")).join(
        store(leaks, "leaks"), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    svd: SvdSettings = SvdSettings(),
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated, preserving all columns."""
    contaminated_keys = store(
        find_leaks(docs, benchmark, rules, svd).select("key").distinct(), "leaks"
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")
