"""A depth-limited most-significant-digit radix sort of suffixes."""

import numpy as np

from ghg_ledger.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    ranges,
    run_start_mask,
)

_DIGIT_BYTES = 8


def find_duplicate_windows(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``suffixes`` of ``data`` that share their first ``depth`` bytes with another of them, sorted.

    The second array marks the start of each group of equal prefixes. Each pass refines the groups by the next
    eight-byte digit, sorting only the groups that the digit splits and dropping singletons.
    """
    if len(suffixes) < 2:
        return suffixes[:0], np.zeros(0, bool)
    digits_at = sliding_uint64_view(data).byteswap()
    suffixes, is_group_start = suffixes.copy(), np.arange(len(suffixes)) == 0
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digits = digits_at[byte_offset:].take(suffixes)
        if depth - byte_offset < _DIGIT_BYTES:
            digits &= LOW_BYTE_MASKS[depth - byte_offset].byteswap()
        splits = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if not len(splits):
            continue
        group_offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        groups = np.searchsorted(group_offsets, splits, "right") - 1
        groups = groups[run_start_mask(groups)]
        sizes = group_offsets[groups + 1] - group_offsets[groups]
        indices = ranges(group_offsets[groups], sizes)
        by_digit = np.argsort(digits[indices])
        by_group = (
            np.sort(np.repeat(groups, sizes)[by_digit] << 32 | np.arange(len(indices)))
            & 0xFFFFFFFF
        )
        order = indices[by_digit[by_group]]
        suffixes[indices] = suffixes[order]
        is_group_start[indices] |= run_start_mask(digits[order])
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return suffixes, is_group_start
