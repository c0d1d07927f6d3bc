"""Pairwise token compatibility checks for byte-pair encoding (BPE).

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(van Antwerpen and Neubeck, 2024). Each prefix of a text therefore has exactly one possible last token, which can be
derived from the last tokens of shorter prefixes without running the merges.
"""

from collections.abc import Mapping
from math import inf

_PAIR_CACHE_SIZE = 170_000

MergeStep = tuple[float, str, str]
"""The rank of a token's next merge, and the token's first and last parts before that merge."""


class MergeRules:
    """BPE merges, starting from single characters and applied in ascending rank order, leftmost first on ties."""

    def __init__(self, ranks: Mapping[tuple[str, str], float]):
        self._ranks = ranks
        self._histories: dict[str, list[MergeStep]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}

    def _history(self, token: str) -> list[MergeStep]:
        """Return the merge steps for a token's characters. The last step has infinite rank."""
        if token not in self._histories:
            parts, steps = list(token), []
            while True:
                ranks = [
                    self._ranks.get(pair, inf)
                    for pair in zip(parts, parts[1:], strict=False)
                ]
                steps.append((rank := min(ranks, default=inf), parts[0], parts[-1]))
                if rank == inf:
                    break
                index = ranks.index(rank)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[token] = steps
        return self._histories[token]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both tokens' merges in order and check that no merge across their boundary takes precedence."""
        right_steps = self._history(right)
        if right_steps[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = self._history(left)
        left_index = 0
        right_index = 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_rank = self._ranks.get((left_suffix, right_prefix), inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def compatible(self, left: str, right: str) -> bool:
        """Return whether ``right`` can follow ``left`` in an encoding. An empty ``left`` marks the start of a text."""
        is_compatible = self._verdicts.get((left, right))
        if is_compatible is None:
            if len(self._verdicts) >= _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            is_compatible = self._verdicts[left, right] = self._stay_apart(left, right)
        return is_compatible
