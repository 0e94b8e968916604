"""A suffix array over one shard of documents, with vectorized phrase search."""

import numpy as np

from tillhouse.llm.arrays import changes


class SuffixArray:
    """A suffix array over a sequence of non-negative symbols that ends in a unique sentinel.

    Attributes:
        order: Suffix start offsets in lexicographic order. A phrase's occurrences form one contiguous range.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Build the array by prefix doubling, re-sorting only tied suffixes each pass (Larsson and Sadakane, 2007)."""
        size = len(symbols)
        bits_per_symbol = int(symbols.max() + 1).bit_length()
        prefix_length = 63 // bits_per_symbol
        padded = np.concatenate([symbols, np.zeros(prefix_length, np.int64)])
        keys = np.zeros(size, np.int64)
        for offset in range(prefix_length):
            keys = keys << bits_per_symbol | padded[offset : offset + size]

        self.order = np.arange(size)
        self._rank = np.empty(size, np.int64)
        tied = np.arange(size)
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied][sort_order]
            is_group_start = changes(keys[sort_order])
            self.order[tied] = suffixes
            self._rank[suffixes] = np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            still_tied = ~(is_group_start & np.roll(is_group_start, -1))
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = self._rank[suffixes] * size + self._rank[suffixes + prefix_length]
            prefix_length *= 2
        self._heads = symbols[self.order]

    def starting_with(self, symbols: np.ndarray) -> np.ndarray:
        """Return the range of suffixes starting with each symbol, as two rows of lower and upper bounds."""
        return np.stack(
            [np.searchsorted(self._heads, symbols, side) for side in ("left", "right")]
        )

    def continued(
        self, ranges: np.ndarray, prefix_lengths: np.ndarray, next_ranges: np.ndarray
    ) -> np.ndarray:
        """Narrow each range to the suffixes whose remainder after `prefix_lengths` symbols is in `next_ranges`."""
        is_nonempty = next_ranges[0] < next_ranges[1]
        low = np.tile(ranges[0], 2)
        high = np.tile(np.where(is_nonempty, ranges[1], ranges[0]), 2)
        prefix_lengths = np.tile(prefix_lengths, 2)
        targets = next_ranges.ravel()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            too_low = (
                self._rank[self.order[middle] + prefix_lengths[active]]
                < targets[active]
            )
            low[active[too_low]] = middle[too_low] + 1
            high[active[~too_low]] = middle[~too_low]
        return low.reshape(2, -1)


class SuffixSearch:
    """Binary search for a query's suffixes in a suffix array. Negative symbols never match.

    Ranges are precomputed for all phrases of length 1, 2, 4, ..., each by combining its two halves.
    Any match is a concatenation of a few such phrases, so long matches cost little more than short ones.
    """

    def __init__(self, index: SuffixArray, query: np.ndarray) -> None:
        self._index = index
        self._levels = []
        ranges = index.starting_with(np.append(query, -1))
        starts = np.arange(len(query) + 1)
        while (ranges[0] < ranges[1]).any():
            length = 2 ** len(self._levels)
            self._levels.append(ranges)
            next_ranges = ranges[:, np.minimum(starts + length, len(query))]
            ranges = index.continued(ranges, np.full(len(starts), length), next_ranges)

    def longest(
        self, starts: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and suffix array range of the longest match at each start, capped at `max_lengths`."""
        match_lengths = np.zeros(len(starts), np.int64)
        ranges = np.stack([match_lengths, match_lengths + len(self._index.order)])
        for level, phrase_ranges in reversed(list(enumerate(self._levels))):
            active = np.flatnonzero(match_lengths + 2**level <= max_lengths)
            extended_ranges = self._index.continued(
                ranges[:, active],
                match_lengths[active],
                phrase_ranges[:, (starts + match_lengths)[active]],
            )
            has_match = extended_ranges[0] < extended_ranges[1]
            ranges[:, active[has_match]] = extended_ranges[:, has_match]
            match_lengths[active[has_match]] += 2**level
        return match_lengths, ranges
