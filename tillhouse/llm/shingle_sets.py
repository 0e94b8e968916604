"""Shingle sets for a block of texts, and the two filters the Jaccard join uses to prune candidate pairs."""

from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    TokenizedBlock,
    changes,
    counts_to_offsets,
    ragged_indices,
    mix64,
)

# A partition's signature stores its size band index in the low bits.
BAND_MASK = 0xFF

_BITMAP_BITS_PER_SHINGLE = 4


class ShingleSets:
    """Each text's distinct shingles of `width` lowercased words, as a sorted array of 64-bit hashes.

    A text shorter than `width` words has one shingle; a text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = TokenizedBlock(texts, lower=True)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        doc_indices, positions = ragged_indices(counts)
        word_offsets = words.bounds[doc_indices] + positions
        hashes = words.run_hashes(
            word_offsets,
            np.minimum(word_offsets + width, words.bounds[doc_indices + 1]),
        )
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct_mask = changes(hashes) | changes(doc_indices)
        self.hashes = hashes[distinct_mask]
        self.owners = doc_indices[distinct_mask]
        self.sizes = np.bincount(self.owners, minlength=len(counts))
        self.bounds = counts_to_offsets(self.sizes)

    def of(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `members` and the hash of every shingle in the given sets."""
        member_indices, positions = ragged_indices(self.sizes[members])
        return (
            member_indices,
            self.hashes[self.bounds[members][member_indices] + positions],
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit values that together fingerprint each set."""
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(sums[0], self.owners, self.hashes)
        np.add.at(sums[1], self.owners, mix64(self.hashes))
        return tuple(sums.view(np.int64))


class SizeBands:
    """Size bands and signatures that generate candidate pairs with no false negatives.

    A set belongs to its own band, and also to the next if it could match a set there. Within a band,
    shingles are hashed into more partitions than two similar sets can have differences, so such sets
    are identical in some partitions (Arasu, Ganti and Kaushik, 2006).
    """

    def __init__(self, threshold: Fraction) -> None:
        self._threshold = threshold
        growth_factor = max(threshold**-2, Fraction(5, 4))
        limits = [1]
        while limits[-1] < 2**31:
            limits.append(int(limits[-1] * growth_factor) + 1)
        self._limits = np.array(limits)
        max_differences = self._differences(2 * self._limits)
        # Extra partitions let a set drop the signatures it shares with many other sets.
        self._parts = np.where(
            max_differences > 0, max_differences + 1 + 3 + max_differences // 8, 0
        )

    def _differences(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two sets that meet the threshold."""
        ratio = (1 - self._threshold) / (1 + self._threshold)
        return size_sums * ratio.numerator // ratio.denominator

    def memberships(
        self, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band and minimum number of partitions shared with a match, per (set, band) pair."""
        max_match_sizes = (
            sizes * self._threshold.denominator // self._threshold.numerator
        )
        base_bands = np.searchsorted(self._limits, sizes)
        members, band_offsets = ragged_indices(
            np.where(
                sizes > 0,
                np.searchsorted(self._limits, max_match_sizes) - base_bands + 1,
                0,
            )
        )
        bands = base_bands[members] + band_offsets
        size_sums = sizes[members] + np.minimum(
            max_match_sizes[members], self._limits[bands]
        )
        return members, bands, self._parts[bands] - self._differences(size_sums)

    def signatures(
        self, sets: ShingleSets, members: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each partition of each (set, band) pair, return the set index and a hash of band, partition and contents."""
        has_partitions = self._parts[bands] > 0
        members, bands, partition_counts = (
            members[has_partitions],
            bands[has_partitions],
            self._parts[bands[has_partitions]],
        )
        shingle_members, hashes = sets.of(members)
        shingle_partitions = (hashes >> 33).view(np.int64) * partition_counts[
            shingle_members
        ] >> 31
        partition_members, partition_ids = ragged_indices(partition_counts)
        partition_hashes = mix64((partition_ids + 1).view(np.uint64))
        np.add.at(
            partition_hashes,
            counts_to_offsets(partition_counts)[shingle_members] + shingle_partitions,
            hashes,
        )
        return (
            members[partition_members],
            mix64(partition_hashes).view(np.int64) & ~BAND_MASK
            | bands[partition_members],
        )


class Tile:
    """A batch of sets from one size band, each with a bitmap in which every shingle flips one hashed bit.

    Shared shingles cancel out when two bitmaps are XORed, so their Hamming distance is at most the size of the
    symmetric difference. This gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020).
    """

    def __init__(
        self, sets: ShingleSets, members: np.ndarray, threshold: Fraction
    ) -> None:
        self._sets = sets
        self._members = members
        self._threshold = threshold
        self._sizes = sets.sizes[members]

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        num_bits = 64 * (1 + _BITMAP_BITS_PER_SHINGLE * int(self._sizes.mean()) // 64)
        member_indices, hashes = self._sets.of(self._members)
        flip_counts = np.zeros(len(self._members) * num_bits, np.uint8)
        np.add.at(
            flip_counts,
            member_indices * num_bits + (hashes % num_bits).view(np.int64),
            np.uint8(1),
        )
        return (
            np.packbits(flip_counts & 1).view(np.uint64).reshape(len(self._members), -1)
        )

    def matches(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold against member `probe`, and their Jaccard similarities."""
        size_sums = self._sizes[probe] + self._sizes[candidates]
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(self._sizes[probe], self._sizes[candidates]),
        )
        may_match = self._enough(max_overlap, size_sums)
        candidates = candidates[may_match]
        size_sums = size_sums[may_match]
        if not len(candidates):
            return candidates, np.empty(0)

        probe_hashes = self._sets.hashes[
            slice(*self._sets.bounds[self._members[probe] :][:2])
        ]
        candidate_indices, candidate_hashes = self._sets.of(self._members[candidates])
        is_shared = (
            probe_hashes.take(
                np.searchsorted(probe_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        overlap = np.bincount(candidate_indices[is_shared], minlength=len(candidates))
        is_match = self._enough(overlap, size_sums)
        return candidates[is_match], (overlap / (size_sums - overlap))[is_match]

    def _enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union_sizes = size_sums - overlap
        return (overlap > 0) & (
            overlap * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
