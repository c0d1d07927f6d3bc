"""PartEnum signatures for Jaccard set-similarity joins (Arasu, Ganti and Kaushik, 2006).

Sets are assigned to bands by size, and a set large enough to match one in the next band gets signatures for that band
too. Within a band, two similar sets differ in at most ``k`` elements. The element domain is partitioned into parts,
and each part into ``subparts``. Each way of omitting ``errors`` subparts from a part yields one signature: the hash
of the set's elements in the remaining subparts. Two sets that differ in at most ``errors`` elements of a part share a
signature for it, and a band has enough parts that ``k`` differences cannot exceed that limit in all of them.

Bands also have extra parts, so that similar sets share many signatures and the most frequent ones can be ignored.
Empty signatures, the most frequent of all, are never emitted.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from ghg_ledger.llm import arrays

SIGNATURES_TYPE = "array<struct<band: long, needed: long, signatures: array<long>>>"

# Without extra parts, the elements of a small set would often hash into too few parts.
_EXTRA_PARTS = 3


@dataclass(frozen=True)
class PartEnum:
    """PartEnum parameters, which affect signature count and selectivity but never recall.

    Bands grow by at least ``band_growth`` and have ``spare`` times the parts needed to guarantee one shared signature.
    """

    subparts: int = 3
    errors: int = 1
    band_growth: float = 1.5
    spare: float = 1.25

    def __post_init__(self):
        if not 0 <= self.errors < self.subparts or self.spare < 1:
            raise ValueError(
                "errors must be fewer than subparts, and spare must be 1 or more"
            )

    def _band_limits(self, max_size: int, threshold: tuple[int, int]) -> np.ndarray:
        """Return the maximum set size of each band. Similar sets are never more than one band apart."""
        limits = [1]
        while (last := limits[-1]) < max_size:
            limits.append(
                max(
                    last + 1,
                    int(last * self.band_growth),
                    last * threshold[1] // threshold[0],
                )
            )
        return np.array(limits)

    def sign(self, sets: pa.ListArray, threshold: tuple[int, int]) -> pa.ListArray:
        """Return each set's signatures per band, as ``SIGNATURES_TYPE``. An empty set has none.

        ``sets`` must hold distinct 64-bit hashes in ascending unsigned order. Any two sets with Jaccard similarity of
        at least ``threshold`` have a band in which their shared signature count meets the ``needed`` value of both.
        """
        numerator, denominator = threshold
        set_sizes = sets.value_lengths().to_numpy().astype(np.int64)
        max_match_sizes = set_sizes * denominator // numerator
        limits = self._band_limits(max_match_sizes.max(initial=0), threshold)
        base_bands = np.searchsorted(limits, set_sizes)
        band_counts = (np.searchsorted(limits, max_match_sizes) - base_bands + 1) * (
            set_sizes > 0
        )
        set_indices = arrays.lengths_to_parent_indices(band_counts)
        bands = arrays.ranges(base_bands, band_counts)
        sizes = set_sizes[set_indices]
        limits = limits[bands]

        def get_max_distance(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
            return (
                (size + other_size)
                * (denominator - numerator)
                // (denominator + numerator)
            )

        min_parts = (get_max_distance(limits, limits) + 1) / (self.errors + 1)
        part_counts = np.ceil(self.spare * min_parts).astype(np.int64) + _EXTRA_PARTS
        part_offsets = arrays.lengths_to_offsets(part_counts)
        element_indices = arrays.ranges(
            arrays.lengths_to_offsets(set_sizes)[set_indices], sizes
        )
        elements = sets.flatten().to_numpy().view(np.uint64)[element_indices]
        # Subparts are hash ranges, so each is a contiguous slice of the sorted elements.
        subpart_ids = (elements >> 32).view(np.int64) * np.repeat(
            part_counts * self.subparts, sizes
        ) >> 32
        subpart_ids += np.repeat(part_offsets[:-1] * self.subparts, sizes)
        occupancy = np.bincount(subpart_ids, minlength=part_offsets[-1] * self.subparts)
        sums = np.diff(
            np.cumulative_sum(elements, include_initial=True)[
                arrays.lengths_to_offsets(occupancy)
            ]
        )
        sums, occupancy = (
            sums.reshape(-1, self.subparts),
            occupancy.reshape(-1, self.subparts) > 0,
        )

        subsets = list(combinations(range(self.subparts), self.subparts - self.errors))
        subset_salts = (
            np.arange(1, len(subsets) + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        subset_sums = np.column_stack(
            [sum(sums[:, subpart] for subpart in subset) for subset in subsets]
        )
        non_empty = np.column_stack(
            [sum(occupancy[:, subpart] for subpart in subset) > 0 for subset in subsets]
        )
        band_salts = arrays.mix64(bands.astype(np.uint64) + arrays.GOLDEN_GAMMA)
        signatures = arrays.mix64(
            (subset_sums + subset_salts + np.repeat(band_salts, part_counts)[:, None])[
                non_empty
            ]
        )
        offsets = arrays.lengths_to_offsets(non_empty.ravel())[
            part_offsets * len(subsets)
        ]

        # A part yields a shared signature unless more than `errors` subparts, or all non-empty ones, differ.
        error_budget = np.diff(
            arrays.lengths_to_offsets(np.minimum(sum(occupancy.T), self.errors + 1))[
                part_offsets
            ]
        )
        min_overlap = error_budget - get_max_distance(
            sizes, np.minimum(max_match_sizes[set_indices], limits)
        )
        # Similar sets that share only empty parts both exhaust their budget, so the band salt is a fallback signature.
        needs_fallback = min_overlap < 1
        signatures = np.insert(
            signatures, offsets[1:][needs_fallback], band_salts[needs_fallback]
        )
        signature_lists = arrays.list_array(
            signatures.view(np.int64),
            offsets + arrays.lengths_to_offsets(needs_fallback),
        )
        band_entries = pa.StructArray.from_arrays(
            [bands, min_overlap.clip(min=1), signature_lists],
            ["band", "needed", "signatures"],
        )
        return arrays.list_array(band_entries, arrays.lengths_to_offsets(band_counts))
