"""Count tokens without materializing them, using a transducer vectorized over all chunks of all texts.

A chunk's *state map* maps an entry state to the exit state and the number of tokens emitted. Maps compose
associatively, so a parallel prefix scan gives the cumulative count at every chunk in a logarithmic number of steps
(Hillis and Steele, 1986). A map is computed only for the entry states it needs: one predicted from the characters
just before the chunk, and any other exit state of the previous chunk.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import apply_batched, broadcast_model
from ghg_ledger.llm.counting_transducer import (
    END_OF_TEXT,
    SPECIAL_TOKEN,
    START,
    CountingTransducer,
)
from ghg_ledger.llm.frames import sanitize_text

CHUNK_CHARS = 128
_LOOKBACK_CHARS = 16
_CHARS_PER_SCAN = 1 << 20
# Texts without these characters are already in NFC.
_MAY_COMPOSE = re.compile("[^\x00-\u02ff]")


@dataclass(frozen=True)
class StateMaps:
    """A transition table with one row per chunk and entry state, sorted by ``keys`` (``chunk << 32 | state``)."""

    keys: np.ndarray
    exits: np.ndarray
    emitted: np.ndarray

    def prefix_scan(self, n_chunks: int) -> "StateMaps":
        """Compose each chunk's map with all preceding maps.

        After the step of width ``w``, entry ``(i, s)`` describes the ``2w`` chunks up to ``i``, entered in state ``s``.
        """
        maps, width = self, 1
        while width < n_chunks:
            n_complete, n_shifted = np.searchsorted(
                maps.keys, [width << 32, (n_chunks - width) << 32]
            )
            keys = maps.keys[:n_shifted] + (width << 32)
            successors = np.searchsorted(
                maps.keys, keys >> 32 << 32 | maps.exits[:n_shifted]
            )
            maps = StateMaps(
                np.concatenate([maps.keys[:n_complete], keys]),
                np.concatenate([maps.exits[:n_complete], maps.exits[successors]]),
                np.concatenate(
                    [
                        maps.emitted[:n_complete],
                        maps.emitted[:n_shifted] + maps.emitted[successors],
                    ]
                ),
            )
            width *= 2
        return maps


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(len(states), np.int64)
    for characters in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, characters)
        total += emitted
    return states, total


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Build the state maps of consecutive chunks so that each covers every exit state of the previous chunk."""
    count = len(chunks)
    padded = np.pad(
        chunks.ravel(), (_LOOKBACK_CHARS, 0), constant_values=ord(END_OF_TEXT)
    )
    lookback = np.lib.stride_tricks.sliding_window_view(padded, _LOOKBACK_CHARS)[
        :: chunks.shape[1]
    ][:count]
    predicted, _ = _run_transducer(transducer, np.full(count, START), lookback)
    pending = np.arange(count) << 32 | np.append(initial_state, predicted[1:])
    table, width = np.zeros((3, 0), np.int64), 1
    while len(pending):
        exits, emitted = _run_transducer(
            transducer, pending & 0xFFFFFFFF, chunks[pending >> 32]
        )
        table = np.concatenate([table, [pending, exits, emitted]], axis=1)
        missing = np.setdiff1d((pending >> 32) + 1 << 32 | exits, table[0])[:, None]
        # Periodic text repeats a misprediction, so also try the missing state on later chunks with the same prediction.
        lookahead = missing + (
            np.arange(min(width, max(1, count // max(1, len(missing))))) << 32
        )
        matches = predicted.take(lookahead >> 32, mode="clip") == predicted.take(
            missing >> 32, mode="clip"
        )
        pending = np.setdiff1d(lookahead[matches & (lookahead >> 32 < count)], table[0])
        width = min(2 * width, count)
    return StateMaps(*table[:, np.argsort(table[0])])


class TokenCounter:
    """Counts the tokens that the tokenizers library would produce with no special tokens added."""

    def __init__(self, transducer: CountingTransducer, chunk_chars: int = CHUNK_CHARS):
        self._transducer = transducer
        self._chunk_chars = chunk_chars
        longest_first = sorted(transducer.special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "|".join(map(re.escape, [*longest_first, SPECIAL_TOKEN]))
        )

    def _prepare(self, text: str) -> str:
        """Mark special tokens, normalize to NFC, and pad to a chunk boundary with at least one end-of-text marker."""
        parts = self._special.split(text)
        text = SPECIAL_TOKEN.join(
            NFC().normalize_str(part) if _MAY_COMPOSE.search(part) else part
            for part in parts
        )
        return text + END_OF_TEXT * (self._chunk_chars - len(text) % self._chunk_chars)

    def count(self, texts: pa.Array) -> pa.Array:
        prepared = [self._prepare(text) for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(prepared).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        chunks = code_points.reshape(-1, self._chunk_chars)
        totals = [np.zeros(1, np.int64)]
        state = START
        chunks_per_scan = _CHARS_PER_SCAN // self._chunk_chars
        for start in range(0, len(chunks), chunks_per_scan):
            batch = chunks[start : start + chunks_per_scan]
            prefixes = build_state_maps(
                self._transducer, batch, self._transducer.trim(state)
            ).prefix_scan(len(batch))
            totals.append(totals[-1][-1] + prefixes.emitted)
            state = prefixes.exits[-1]
        offsets = (
            arrays.lengths_to_offsets(np.array([len(text) for text in prepared]))
            // self._chunk_chars
        )
        return pa.array(np.diff(np.concatenate(totals)[offsets]))


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Return the token count of the full text. A special token's literal string counts as one token."""
    counter = broadcast_model(spark, TokenCounter(CountingTransducer(tokenizer_path)))
    return apply_batched(
        lambda texts: counter.value.count(texts), sanitize_text(text), "long"
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``n_tokens`` column without a shuffle.

    Null, empty and blank texts have no tokens. Rows are processed independently, so null or duplicate ids,
    duplicate rows and an empty table need no special handling.
    """
    return docs.withColumn(
        "n_tokens", token_count(docs.sparkSession, F.col("text"), tokenizer_path)
    )
