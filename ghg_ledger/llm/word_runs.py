"""Hash-based matching of word n-grams at every position of a text."""

from collections.abc import Iterator

import numpy as np

from ghg_ledger.llm import arrays

_FILTER_BITS = 22
_MATCHES_PER_STEP = 1 << 17


def _ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` word hashes."""
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for offset in range(width):
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


class NgramIndex:
    """A hash index of the ``width``-word n-grams at ``starts`` in ``words``, with ids in ``starts`` order."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, width: int):
        hashes = _ngram_hashes(words, width)[starts]
        self.width, self._runs = width, np.argsort(hashes)
        self._hashes = hashes[self._runs]
        # Prefilter on the leading hash bits so that most positions skip the binary search.
        self._present = np.zeros(1 << _FILTER_BITS, bool)
        self._present[hashes >> (64 - _FILTER_BITS)] = True

    def find(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and n-gram ids of all matches in ``words``, in bounded chunks."""
        hashes = _ngram_hashes(words, self.width)
        positions = np.flatnonzero(self._present[hashes >> (64 - _FILTER_BITS)])
        starts = np.searchsorted(self._hashes, hashes[positions])
        counts = np.searchsorted(self._hashes, hashes[positions], "right") - starts
        for chunk in arrays.slice_by_size(counts, _MATCHES_PER_STEP):
            yield np.repeat(positions[chunk], counts[chunk]), self._runs[
                arrays.ranges(starts[chunk], counts[chunk])
            ]


def _powers(count: int) -> np.ndarray:
    return np.cumulative_prod(np.full(count, arrays.GOLDEN_GAMMA))


def hash_ngram(words: np.ndarray) -> np.uint64:
    """Return the polynomial hash of any number of word hashes, for use with :class:`PrefixHashes`."""
    return (words * _powers(len(words))).sum()


class PrefixHashes:
    """Checks in constant time whether an n-gram of any length occurs at a given position in ``words``."""

    def __init__(self, words: np.ndarray):
        self._powers = np.append(np.uint64(1), _powers(len(words)))
        self._sums = np.cumulative_sum(words * self._powers[1:], include_initial=True)

    def match(
        self, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Compare the n-grams at ``starts`` with ``hashes`` from :func:`hash_ngram`. The spans must be in bounds."""
        span_hashes = self._sums.take(starts + lengths, mode="clip") - self._sums.take(
            starts, mode="clip"
        )
        return span_hashes == hashes * self._powers.take(starts, mode="clip")
