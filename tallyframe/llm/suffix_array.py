"""Suffix array over one shard of word ids, with vectorised multi-pattern search.

Most pattern suffixes stop matching after a few symbols, so they are searched one symbol at a time.
That is quadratic in the match length, so suffixes that reach a given depth switch to a rank-based
search, which compares prefixes of any length in logarithmic time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyframe.llm.batches import concat_ranges

# Terminates every sequence and never matches any symbol, including itself.
SENTINEL = 0


class Matches(NamedTuple):
    """The ``length`` pattern symbols from ``starts[i]`` occur at ``order[low[i]:high[i]]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, selector: np.ndarray) -> "Matches":
        """Select matches by boolean mask or index array."""
        return Matches(
            self.length, self.starts[selector], self.low[selector], self.high[selector]
        )

    def distinct(self) -> "Matches":
        """Deduplicate matches by symbol sequence, keeping the first of each."""
        return self.where(np.unique(self.low, return_index=True)[1])


class SuffixArray:
    """A suffix array whose ``order`` lists all non-sentinel positions, sorted by suffix."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        *_, (self.order, _) = _sort_by_prefix_doubling(symbols)

    def search_suffixes(self, patterns: np.ndarray, depth: int) -> Iterator[Matches]:
        """Binary-search every suffix of ``patterns``, extending matches by one symbol per step.

        A suffix is yielded until it reaches its longest match or ``depth``. Use ``follow`` to
        extend matches beyond ``depth``.
        """
        starts = np.flatnonzero(patterns != SENTINEL)
        matches = Matches(
            0, starts, np.zeros_like(starts), np.full_like(starts, len(self.order))
        )
        while matches.length < depth:
            next_symbols = patterns[matches.starts + matches.length]
            low = self._first_at_least(
                next_symbols, matches.length, matches.low, matches.high
            )
            high = self._first_at_least(
                next_symbols + 1, matches.length, low, matches.high
            )
            extended = Matches(matches.length + 1, matches.starts, low, high)
            matches = extended.where((low < high) & (next_symbols != SENTINEL))
            if not len(matches.starts):
                return
            yield matches

    def occurrences(self, matches: Matches) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and match index of every occurrence of ``matches``."""
        match_indices = np.repeat(
            np.arange(len(matches.starts)), matches.high - matches.low
        )
        return self.order[concat_ranges(matches.low, matches.high)], match_indices

    def first(self, matches: Matches) -> np.ndarray:
        """Return the position of the first occurrence of each match."""
        return _range_min(self.order, matches.low, matches.high)

    def follow(self, matches: Matches) -> tuple["RankedSuffixes", "RankedSuffixes"]:
        """Return the ranked shard suffixes and pattern suffixes for all matches of one length.

        A longer match is a run of these matches at consecutive positions on both sides. Each match
        therefore becomes one symbol of a reduced sequence that omits unmatched positions.
        """
        distinct = matches.distinct()
        positions, match_indices = self.occurrences(distinct)
        sort_order = np.argsort(positions)
        all_positions = np.append(
            positions[sort_order], len(self.symbols) + matches.starts
        )
        slots = np.cumsum(np.minimum(np.diff(all_positions, prepend=0), 2))
        sequence = np.full(slots[-1] + 2, SENTINEL)
        sequence[slots] = 1 + np.append(
            distinct.low[match_indices[sort_order]], matches.low
        )
        ranks = [
            rank.astype(np.uint32) for _, rank in _sort_by_prefix_doubling(sequence)
        ]
        return (
            RankedSuffixes(
                positions[sort_order], slots[: len(positions)], ranks, matches.length
            ),
            RankedSuffixes(
                matches.starts, slots[len(positions) :], ranks, matches.length
            ),
        )

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each ``order`` range whose symbol at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        active_ranges = np.flatnonzero(low < high)
        while len(active_ranges):
            middle = (low[active_ranges] + high[active_ranges]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active_ranges]
            low[active_ranges[is_below]] = middle[is_below] + 1
            high[active_ranges[~is_below]] = middle[~is_below]
            active_ranges = active_ranges[low[active_ranges] < high[active_ranges]]
        return low


class RankedSuffixes:
    """Suffixes at ascending ``starts``, each matching at least ``depth`` symbols on the other side.

    Two slots have equal ``ranks[k]`` if and only if the ``2 ** k`` symbols starting there match.
    """

    def __init__(
        self, starts: np.ndarray, slots: np.ndarray, ranks: list[np.ndarray], depth: int
    ) -> None:
        self.starts = starts
        self._slots = slots
        self._ranks = ranks
        self._depth = depth
        self._order = np.argsort(ranks[-1][slots])

    def longest_in(self, other: "RankedSuffixes") -> np.ndarray:
        """Return the length of each suffix's longest match in ``other``."""
        indices = other._place_of(self._slots)
        return np.maximum(
            other._shared(self._slots, indices - 1), other._shared(self._slots, indices)
        )

    def first_in(
        self, other: "RankedSuffixes", starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the first position in ``other`` of each match, given its start and length."""
        slots = self._slots[np.searchsorted(self.starts, starts)]
        low = high = other._place_of(slots)
        for step in 1 << np.arange(len(other.starts).bit_length())[::-1]:
            low = low - step * (other._shared(slots, low - step) >= lengths)
            high = high + step * (other._shared(slots, high + step - 1) >= lengths)
        return other.starts[_range_min(other._order, low, high)]

    def _place_of(self, slots: np.ndarray) -> np.ndarray:
        """Return the insertion points of the other side's suffixes in this side's sort order."""
        return np.searchsorted(
            self._ranks[-1][self._slots[self._order]], self._ranks[-1][slots]
        )

    def _shared(self, slots: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return common prefix lengths with sorted suffixes at ``indices``; 0 if out of bounds."""
        own_slots = self._slots[self._order.take(indices, mode="clip")]
        length = np.zeros_like(slots)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (rank[slots + length] == rank[own_slots + length]) * 2**level
        return (length + self._depth - 1) * (
            (indices >= 0) & (indices < len(self._order))
        )


def _range_min(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each ``values[low[i]:high[i]]``, scanning duplicate ranges once."""
    bounds, inverse = np.unique(
        np.column_stack([low, high]), axis=0, return_inverse=True
    )
    return np.minimum.reduceat(np.append(values, 0), bounds.ravel())[::2][
        inverse.ravel()
    ]


def _sort_by_prefix_doubling(
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix order and ranks by the first 1, 2, 4, ... symbols, updated in place.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    order = np.flatnonzero(symbols != SENTINEL)
    # Sentinels keep their positions as ranks, which are unique and lower than all other ranks.
    rank = np.arange(size)
    slots = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while True:
        key_order = np.argsort(keys)
        order[slots] = starts = order[slots][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[starts] = size + np.maximum.accumulate(np.where(is_group_start, slots, 0))
        yield order, rank
        tied = ~(is_group_start & np.roll(is_group_start, -1))
        if not tied.any():
            return
        slots, starts = slots[tied], starts[tied]
        keys = rank[starts] * (2 * size) + rank[starts + prefix_length]
        prefix_length *= 2
