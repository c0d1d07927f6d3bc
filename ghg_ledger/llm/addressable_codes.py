"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, and level
``k + 1`` stores the next chunk of only those values that have one. A continuation bitmap per level flags these values.
The rank of a position (the number of set bits before it), looked up in a rank directory, is the value's position on
the next level.

The binary format is a sequence of little-endian 64-bit words: the number of levels; the chunk width and chunk count of
each level; then each level's packed chunks and, except for the last level, its bitmap and rank directory.
"""

import copy
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

_WORD = np.dtype("<u8")
# The rank directory has two words per 512-bit block: the block's absolute rank, and 9-bit relative ranks of its words.
_WORDS_PER_ENTRY = 8
_RANK_BITS = 9
_BITS_PER_FLAG = 1 + 2 / _WORDS_PER_ENTRY


def _word_count(bits: int) -> int:
    return -(-bits // 64)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of ``values``, including bitmaps and rank directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best_plans: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best_plans[low] = min(
            (
                chunk_counts[low] * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_plans.items()
        )
    return best_plans[0][1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks of ``width`` bits. Each group of 64 chunks fills ``width`` words."""
    words = np.zeros((_word_count(len(chunks)), width), _WORD)
    for i in range(64):
        column = chunks[i::64].astype(np.uint64)
        word_idx, shift = divmod(i * width, 64)
        words[: len(column), word_idx] |= column << shift
        if shift + width > 64:
            words[: len(column), word_idx + 1] |= column >> (64 - shift)
    return words.ravel()[: _word_count(len(chunks) * width)]


def _build_bitmap_and_directory(flags: np.ndarray) -> list[np.ndarray]:
    packed = np.packbits(flags, bitorder="little")
    bitmap = np.pad(packed, (0, -len(packed) % (8 * _WORDS_PER_ENTRY))).view(_WORD)
    cum_counts = (
        np.bitwise_count(bitmap)
        .reshape(-1, _WORDS_PER_ENTRY)
        .cumsum(axis=1, dtype=np.uint64)
    )
    shifts = np.arange(_WORDS_PER_ENTRY - 1, dtype=np.uint64) * _RANK_BITS
    block_ranks = cum_counts[:, -1].cumsum() - cum_counts[:, -1]
    word_ranks = (cum_counts[:, :-1] << shifts).sum(axis=1)
    return [bitmap, np.column_stack([block_ranks, word_ranks]).ravel()]


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned ``values`` with the given chunk ``widths``, defaulting to the optimal widths."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        high_bits = values >> width
        header += [width, len(values)]
        body.append(_pack(values - (high_bits << width), width))
        if level < len(widths):
            body += _build_bitmap_and_directory(high_bits > 0)
            values = high_bits[high_bits > 0]
    return np.concatenate([np.array(header, _WORD), *body], dtype=_WORD).tobytes()


class FileWords:
    """A 64-bit word view of a file that cannot be memory-mapped. Pages are loaded lazily on first access."""

    def __init__(self, file: pa.NativeFile, page_words: int = 1 << 13):
        self._file = file
        self._page_words = page_words
        self._places = range(file.size() // _WORD.itemsize)
        self._words, self._fetched = np.zeros(len(self), _WORD), np.zeros(
            len(self) // page_words + 1, bool
        )

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, indices: slice | np.ndarray) -> "FileWords | np.ndarray":
        if not isinstance(indices, slice):
            return self.take(indices)
        view = copy.copy(self)
        view._places = self._places[indices]
        return view

    def take(self, indices: np.ndarray | int, mode: str = "raise") -> np.ndarray:
        indices = self._places.start + (
            np.clip(indices, 0, len(self) - 1) if mode == "clip" else indices
        )
        pages = np.atleast_1d(indices) // self._page_words
        for page in np.unique(pages[~self._fetched[pages]]).tolist():
            words = self._words[page * self._page_words : (page + 1) * self._page_words]
            words[:] = np.frombuffer(
                self._file.read_at(
                    words.nbytes, page * self._page_words * _WORD.itemsize
                ),
                _WORD,
            )
            self._fetched[page] = True
        return self._words[indices]


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.width
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        high_bits = self.chunks.take(word_idx + 1, mode="clip") << 1 << (63 - shift)
        return (self.chunks[word_idx] >> shift | high_bits) & ((1 << self.width) - 1)

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).view(np.uint64) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits in the bitmap before each index."""
        word_idx = indices >> 6
        entry = word_idx // _WORDS_PER_ENTRY * 2
        offset = (word_idx & (_WORDS_PER_ENTRY - 1)).view(np.uint64)
        word_rank = (
            self.directory[entry + 1] >> (offset - 1) * _RANK_BITS
            & (1 << _RANK_BITS) - 1
        ) * (offset > 0)
        bit_rank = np.bitwise_count(
            self.bitmap[word_idx] << 1 << (63 - (indices & 63).view(np.uint64))
        )
        return (self.directory[entry] + word_rank + bit_rank).view(np.int64)


class AddressableCodes:
    """A random-access view of encoded bytes, such as a memory-mapped file. Lookups read only a few words per level."""

    def __init__(self, buffer: bytes | memoryview | FileWords):
        words = (
            buffer if isinstance(buffer, FileWords) else np.frombuffer(buffer, _WORD)
        )
        header_end = 1 + 2 * int(words.take(0))
        level_specs, words = (
            words.take(np.arange(1, header_end)).reshape(-1, 2).tolist(),
            words[header_end:],
        )
        self._length = level_specs[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_specs, 1):
            num_entries = (
                -(-_word_count(count) // _WORDS_PER_ENTRY)
                if level < len(level_specs)
                else 0
            )
            sizes = [
                _word_count(count * width),
                num_entries * _WORDS_PER_ENTRY,
                num_entries * 2,
            ]
            if len(words) < sum(sizes):
                raise ValueError("the codes are cut short")
            *sections, words = (
                words[start:stop]
                for start, stop in pairwise([0, *accumulate(sizes), len(words)])
            )
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.take([position])[0])

    def take(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Return the values at ``positions``, which need not be sorted."""
        indices = np.ascontiguousarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = self._levels[0].chunks_at(indices)
        pending = np.arange(len(indices))
        shift = 0
        for level, next_level in zip(self._levels, self._levels[1:], strict=False):
            continuing = np.flatnonzero(level.continues(indices))
            indices = level.rank(indices[continuing])
            pending = pending[continuing]
            shift = shift + level.width
            values[pending] |= next_level.chunks_at(indices) << shift
        return values
