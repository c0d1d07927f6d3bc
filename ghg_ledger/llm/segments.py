"""Cached tokenization: split texts into independently tokenizable segments and encode each distinct one once."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ghg_ledger.llm.arrays import binary_array, list_array


def build_byte_pair_table(texts: Iterable[str]) -> np.ndarray:
    """Return a 256 x 256 boolean lookup table of the adjacent byte pairs that occur in any of ``texts``."""
    table = np.zeros((256, 256), bool)
    for data in (np.frombuffer(text.encode(), np.uint8) for text in texts):
        table[data[:-1], data[1:]] = True
    return table


def look_up_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the table entry for each (previous byte, current byte) pair in ``data``."""
    return table.ravel().take(np.roll(data, 1).astype(np.uint16) << 8 | data)


class SegmentCache:
    """A cache of token ids by segment. Evicts the least frequently used half when it exceeds ``capacity`` bytes."""

    def __init__(self, capacity: int = 24 << 20):
        self._capacity = capacity
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_boundary: np.ndarray,
        encode_fn: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of the texts at ``offsets`` in ``data``; ``is_boundary`` marks segment start bytes."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = (
            binary_array(data, segment_offsets).view(pa.string()).dictionary_encode()
        )
        cache_indices = self._find(segments.dictionary, encode_fn)
        token_ids = self._ids.take(cache_indices[segments.indices.to_numpy()])
        self._forget()
        return list_array(
            token_ids.flatten(),
            token_ids.offsets.to_numpy()[np.searchsorted(segment_offsets, offsets)],
        )

    def _find(
        self, segments: pa.Array, encode_fn: Callable[[pa.Array], pa.ListArray]
    ) -> np.ndarray:
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            token_ids = encode_fn(segments.take(misses))
            cache_indices[misses] = np.arange(len(misses)) + len(self._segments)
            self._segments = pa.concat_arrays([self._segments, segments.take(misses)])
            self._ids = pa.concat_arrays([self._ids, token_ids])
            self._uses = np.pad(self._uses, (0, len(misses)))
        return cache_indices

    def _forget(self) -> None:
        while self._segments.nbytes + self._ids.nbytes > self._capacity and len(
            self._uses
        ):
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._segments, self._ids = self._segments.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used] // 2
