"""Exact substring deduplication: remove every byte covered by a window that also occurs elsewhere in the corpus.

Duplicate windows are found by sorting suffixes on their first ``window`` bytes only. Shuffling every suffix would
multiply the data volume, so they are partitioned by their *anchor* (minimizer), the minimum hash of the shorter
substrings in their window. Identical windows have the same anchor, and adjacent windows usually share one and are
shuffled together as a *segment*. A segment whose anchor occurs nowhere else cannot have duplicates, so its content is
never shuffled. Hashes are only used for partitioning: duplicates are confirmed by comparing bytes.

A skewed anchor with too many windows is salted across several tasks. Each task forwards one copy of every distinct
window to the next round, with longer anchors that separate these windows, until every anchor fits in a single task.

A passage of many short words can be shorter than a window. To report those too, the same search runs over the texts
with each word replaced by a fixed-width hash.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import (
    split_batches,
    limit_arrow_batch_size,
    rebatch_by_group,
)
from ghg_ledger.llm.frames import store, text_digest
from ghg_ledger.llm.suffix_sort import find_duplicate_windows
from ghg_ledger.llm.words import TokenizedTexts
from ghg_ledger.operators.keyed import null_safe_join, keep_first

_SCAN_BYTES = 1 << 16
_MAX_SEGMENT_LENGTH = 1 << 12
_WORD_BYTES = 4
_SEGMENT_SCHEMA = "digest binary, start long, windows long, anchor long, recurs boolean"
_SEGMENT_CONTENT_SCHEMA = f"{_SEGMENT_SCHEMA}, content binary"
_FLAG_COLUMN = "has_repeated_passage"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary, {_FLAG_COLUMN} boolean"


def _with_memory_release(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Release unused Arrow memory after a task, so it does not accumulate in workers reused across stages."""

    @wraps(task)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from task(*args)
        pa.default_memory_pool().release_unused()

    return wrapper


def _rolling_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend rolling aggregates over ``width`` positions to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _select_anchors(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor (minimum hash of its ``choices`` substrings) and the anchors repeated in ``data``."""
    length = window - choices + 1
    hashes = arrays.mix64(
        arrays.sliding_uint64_view(data) & arrays.LOW_BYTE_MASKS[min(length, 8)]
    )
    hashes = _rolling_reduce(
        hashes,
        min(length, 8),
        length,
        lambda left, right: (left ^ left >> 29) * arrays.GOLDEN_GAMMA + right,
    )
    hashes = hashes[: len(data) - length + 1].view(np.int64)
    anchors = _rolling_reduce(hashes, 1, choices, np.minimum)
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    return anchors, candidate_hashes[~arrays.run_start_mask(candidate_hashes)]


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, choices: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the segments of the texts at ``offsets``; ``row`` is the text's index, ``start`` the offset within it."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - window + 1, 0)
    # Pages start at fixed offsets within their text, so identical texts produce identical segments in any batch.
    page_counts = -(-window_counts // _MAX_SEGMENT_LENGTH)
    rows = arrays.lengths_to_parent_indices(page_counts)
    starts_in_text = arrays.ranges(0, page_counts) * _MAX_SEGMENT_LENGTH
    page_sizes = np.minimum(window_counts[rows] - starts_in_text, _MAX_SEGMENT_LENGTH)
    for chunk in arrays.slice_by_size(page_sizes + window, _SCAN_BYTES):
        chunk_start = offsets[rows[chunk.start]] + starts_in_text[chunk.start]
        page_starts = offsets[rows[chunk]] + starts_in_text[chunk] - chunk_start
        page_ends = page_starts + page_sizes[chunk]
        anchors, repeated_anchors = _select_anchors(
            data[chunk_start : chunk_start + page_ends[-1] + window - 1],
            window,
            choices,
        )
        is_boundary = np.append(arrays.run_start_mask(anchors), True)
        is_boundary[page_starts] = is_boundary[page_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        page_idx = np.searchsorted(page_starts, boundaries[:-1], "right") - 1
        in_page = boundaries[:-1] < page_ends[page_idx]
        segment_starts = boundaries[:-1][in_page]
        page_idx = page_idx[in_page]
        yield {
            "row": rows[chunk][page_idx],
            "start": segment_starts
            - page_starts[page_idx]
            + starts_in_text[chunk][page_idx],
            "windows": np.diff(boundaries)[in_page],
            "anchor": anchors[segment_starts],
            "recurs": np.isin(anchors[segment_starts], repeated_anchors),
        }


@_with_memory_release
def _segment_batches(
    window: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        data, offsets = arrays.flatten_bytes(batch["content"])
        for segments in _iter_segments(data, offsets, window, choices):
            rows = segments.pop("row")
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    **segments,
                    "n_bytes": np.diff(offsets)[rows],
                }
            )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        [
            view[start : start + n]
            for start, n in zip(starts.tolist(), lengths.tolist(), strict=True)
        ],
        pa.binary(),
    )


@_with_memory_release
def _extract_segment_content(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        data, offsets = arrays.flatten_bytes(batch["content"])
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        rows = arrays.lengths_to_parent_indices(
            batch["wanted"].value_lengths().to_numpy()
        )
        starts = offsets[rows] + candidates["start"].to_numpy()
        lengths = candidates["windows"].to_numpy() + window - 1
        for chunk in arrays.slice_by_size(lengths, 16 * _SCAN_BYTES):
            segments = candidates[chunk].append_column(
                "digest", batch["digest"].take(rows[chunk])
            )
            yield segments.append_column(
                "content", _slice_bytes(data, starts[chunk], lengths[chunk])
            )


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


@_with_memory_release
def _suffix_sort_segments(
    window: int, next_choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows (with null ``content``) and, for salted anchors, the next round's segments."""
    for batch in rebatch_by_group(batches, "block", "content"):
        segments = batch["content"].dictionary_encode()
        data, offsets = arrays.flatten_bytes(segments.dictionary)
        row_to_segment = segments.indices.to_numpy()
        starts = batch["start"].to_numpy()
        _, first_row, segment_counts = np.unique(
            row_to_segment, return_index=True, return_counts=True
        )
        window_counts = np.diff(offsets) - window + 1
        suffixes = arrays.ranges(offsets[:-1], window_counts)
        duplicates, is_group_start = find_duplicate_windows(data, suffixes, window)

        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = np.repeat(segment_counts > 1, window_counts)
        is_repeated[duplicates] = True
        run_starts, run_lengths = _runs(is_repeated)
        first_run = np.searchsorted(run_starts, offsets)
        run_counts = np.diff(first_run)[row_to_segment]
        rows, run_idx = arrays.lengths_to_parent_indices(run_counts), arrays.ranges(
            first_run[row_to_segment], run_counts
        )
        run_columns = [
            batch["digest"].take(rows),
            starts[rows] + run_starts[run_idx] - offsets[row_to_segment[rows]],
            run_lengths[run_idx],
        ]
        null_columns = [
            pa.nulls(len(rows), dtype)
            for dtype in (pa.int64(), pa.bool_(), pa.binary())
        ]
        yield pa.record_batch(
            [*run_columns, *null_columns],
            ["digest", "start", "windows", "anchor", "recurs", "content"],
        )

        is_salted = batch["blocks"].to_numpy()[first_row] > 1
        if not is_salted.any():
            continue
        is_pending = np.zeros(len(data), bool)
        is_pending[suffixes] = np.repeat(is_salted, window_counts)
        group_starts = np.flatnonzero(is_group_start)
        first_occurrence = np.repeat(
            np.minimum.reduceat(duplicates, group_starts),
            np.diff(group_starts, append=len(duplicates)),
        )
        is_pending[duplicates[duplicates != first_occurrence]] = False
        run_starts, run_lengths = _runs(is_pending)
        run_to_segment = np.searchsorted(offsets, run_starts, "right") - 1
        pending_data, pending_offsets = arrays.flatten_bytes(
            _slice_bytes(data, run_starts, run_lengths + window - 1)
        )
        for next_segments in _iter_segments(
            pending_data, pending_offsets, window, next_choices
        ):
            run_idx = next_segments.pop("row")
            content = _slice_bytes(
                pending_data,
                pending_offsets[run_idx] + next_segments["start"],
                next_segments["windows"] + window - 1,
            )
            rows = first_row[run_to_segment[run_idx]]
            next_segments["start"] += (
                starts[rows] + run_starts[run_idx] - offsets[run_to_segment[run_idx]]
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    **next_segments,
                    "content": content,
                }
            )


def _filter_candidate_segments(
    segments: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Keep segments whose anchor occurs more than once, and add ``blocks``, the anchor's number of salt buckets."""
    position_hash = F.xxhash64("digest", "start")
    anchor_stats = segments.groupBy("anchor").agg(
        ((F.min(position_hash) != F.max(position_hash)) | F.bool_or("recurs")).alias(
            "again"
        ),
        F.least(
            F.ceil(F.sum(F.col("windows") + window) / block_bytes),
            F.ceil(F.count("*") / 4),
        ).alias("blocks"),
    )
    return null_safe_join(
        segments, anchor_stats.filter("again").drop("again"), ["anchor"]
    )


def _find_repeated_ranges(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return ranges (``digest``, ``start``, ``stop``), possibly overlapping, that cover all repeated windows."""
    choices = window - window // 3
    segment_metadata = texts.mapInArrow(
        partial(_segment_batches, window, choices), f"{_SEGMENT_SCHEMA}, n_bytes long"
    )
    segment_metadata = store(segment_metadata, "stretches")
    duplicate_texts = (
        segment_metadata.filter("start = 0")
        .groupBy("digest", "start", "n_bytes")
        .count()
        .filter("count > 1")
    )
    range_dfs = [
        duplicate_texts.select("digest", "start", F.col("n_bytes").alias("stop"))
    ]

    candidates = _filter_candidate_segments(
        segment_metadata, window, block_bytes
    ).groupBy("digest")
    candidates = candidates.agg(
        F.collect_set(F.struct("start", "windows", "anchor", "blocks")).alias("wanted")
    )
    candidate_texts = keep_first(texts, ["digest"], "digest").join(
        store(candidates, "wanted-stretches"), "digest"
    )
    segments = candidate_texts.mapInArrow(
        partial(_extract_segment_content, window),
        "start long, windows long, anchor long, blocks long, digest binary, content binary",
    )
    while True:
        choices = max(1, choices // 4)
        salted_key = F.xxhash64(
            "anchor",
            F.pmod(F.xxhash64("digest", "start", F.lit(len(range_dfs))), "blocks"),
        )
        partitioned = segments.select(
            salted_key.alias("block"), "blocks", "digest", "start", "content"
        ).repartition("block")
        round_result = partitioned.sortWithinPartitions("block").mapInArrow(
            partial(_suffix_sort_segments, window, choices), _SEGMENT_CONTENT_SCHEMA
        )
        round_result = store(round_result, "sorted-suffixes")
        stop = F.col("start") + F.col("windows") + window - 1
        range_dfs.append(
            round_result.filter("anchor IS NULL").select("digest", "start", stop)
        )
        if (pending_segments := round_result.filter("anchor IS NOT NULL")).count() == 0:
            return reduce(DataFrame.union, range_dfs)
        segments = _filter_candidate_segments(pending_segments, window, block_bytes)


@_with_memory_release
def _encode_words(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the texts that have at least ``words`` words, with each word replaced by a fixed-width hash."""
    for batch in split_batches(batches, "content"):
        tokenized = TokenizedTexts(batch["content"])
        hash_bytes = tokenized.hashes().astype(f"<u{_WORD_BYTES}").view(np.uint8)
        content = arrays.binary_array(hash_bytes, tokenized.bounds * _WORD_BYTES)
        yield pa.record_batch({"digest": batch["digest"], "content": content}).filter(
            tokenized.counts >= words
        )


def _find_texts_with_repeated_passage(
    texts: DataFrame, words: int, block_bytes: int
) -> DataFrame:
    """Return the ``digest`` of each text with a repeated sequence of ``words`` words. May contain duplicates."""
    window = words * _WORD_BYTES
    encoded_texts = texts.mapInArrow(
        partial(_encode_words, words), "digest binary, content binary"
    )
    # Align to a word boundary: a range can start inside a word hash whose last bytes match by chance.
    aligned_start = F.col("start") + F.pmod(-F.col("start"), _WORD_BYTES)
    return (
        _find_repeated_ranges(encoded_texts, window, block_bytes)
        .filter(F.col("stop") - aligned_start >= window)
        .select("digest")
    )


@_with_memory_release
def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        data, offsets = arrays.flatten_bytes(batch["content"])
        rows = arrays.lengths_to_parent_indices(
            batch["ranges"].value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            column.to_numpy() for column in batch["ranges"].flatten().flatten()
        )
        # Adding the row index to the shift prevents ranges from adjacent texts from being merged.
        shift = offsets[rows] + rows
        max_stops = np.maximum.accumulate(stops + shift)
        is_span_start = starts + shift > np.append(-1, max_stops)[:-1]
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        stops = (max_stops - shift)[np.roll(is_span_start, -1)]

        boundaries = np.column_stack([starts, stops]).ravel() + np.repeat(
            offsets[rows], 2
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        spans = arrays.list_array(
            pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), span_offsets
        )
        kept_bytes = arrays.binary_array(
            data[keep_mask],
            offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": spans,
            "kept": kept_bytes,
        }
        yield pa.record_batch(
            {**columns, _FLAG_COLUMN: batch[_FLAG_COLUMN].fill_null(False)}
        )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 400,
    block_bytes: int = 2 << 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row of ``docs``.

    A UTF-8 byte is removed if it is covered by a substring of ``window`` bytes that also occurs at another position,
    including in the same text. All occurrences are removed. ``spans`` lists the maximal removed ranges as ``start``
    and ``stop``. They can split a character, so ``kept`` is binary. Null texts are treated as empty, and texts
    shorter than a window are unchanged. Ids are not compared, so a duplicate row counts as repeated text. Other
    columns are ignored, and empty input returns no rows. A task sorts at most about ``block_bytes`` per anchor.

    If ``passage_words`` is set, a second search adds ``has_repeated_passage``: whether a sequence of that many words
    also occurs at another position, regardless of byte length and whitespace. It removes nothing. Words are compared
    by 32-bit hash, so there are no false negatives, and two different words collide about once in four billion.
    """
    if window < 2:
        raise ValueError("a window must have 2 bytes or more")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage must have a word or more")
    limit_arrow_batch_size(docs.sparkSession)
    content = F.col("text").cast("binary").alias("content")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_digest().alias("digest"), content
    )
    ranges = _find_repeated_ranges(
        texts.drop("doc_id").filter(F.length("content") >= window), window, block_bytes
    )
    matches = ranges.select("digest", F.struct("start", "stop").alias("range"))
    if passage_words:
        passage_matches = _find_texts_with_repeated_passage(
            texts.drop("doc_id"), passage_words, block_bytes
        )
        matches = matches.unionByName(passage_matches, allowMissingColumns=True)
    matches = matches.groupBy("digest").agg(
        F.sort_array(F.collect_list("range")).alias("ranges"),
        F.bool_or(F.isnull("range")).alias(_FLAG_COLUMN),
    )
    texts_with_ranges = texts.join(
        store(matches, "repeated-ranges"), "digest", "left"
    ).drop("digest")
    deduplicated_docs = texts_with_ranges.mapInArrow(_remove_ranges, _RESULT_SCHEMA)
    return deduplicated_docs if passage_words else deduplicated_docs.drop(_FLAG_COLUMN)
