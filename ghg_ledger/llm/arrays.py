"""Ragged arrays and hashes in numpy, shared by the operators' tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Return ``count`` pseudo-random odd 32-bit numbers that depend on nothing but ``seed``."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * GOLDEN_GAMMA
        ).astype(np.uint32)
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where consecutive runs of these lengths start, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the number of its run for each element of consecutive runs of these lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Mark the elements that differ from the one before them."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes add up to ``limit`` at most; a larger item stands alone."""
    bounds, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, last)
        first = last


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct numbers in order of appearance, and each element's place among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts end to end, and the bounds of each text. A null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View the bytes between consecutive ``bounds`` as an Arrow array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Group the values between consecutive ``bounds`` into lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at every position as one little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``."""
    limbs = sliding_uint64_view(data)

    def limb_hashes(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (limbs[places] & LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = limb_hashes(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) >> 3
    span = np.repeat(longer, further)
    skipped = ranges(1, further) * 8
    np.add.at(
        hashes, span, limb_hashes(starts[span] + skipped, lengths[span] - skipped)
    )
    return hashes
