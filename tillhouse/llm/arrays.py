"""Executor-side NumPy helpers for tokenizing and hashing blocks of texts and building Arrow results."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separator bytes. All are ASCII, so UTF-8 can be split without decoding it.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BLOCK_BYTES = 2**20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedBlock:
    """A block of texts tokenized into words, indexed across the whole block. Null texts have no words.

    Attributes:
        starts, ends: Start and end byte offsets of each word in the block.
        origins: Start byte offset of each text in the block.
        bounds: Word offsets. Text `i` contains the `counts[i]` words in `bounds[i]:bounds[i + 1]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, *, lower: bool = False
    ) -> None:
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        translation = bytes.maketrans(separators, b" " * len(separators))
        joined = b" ".join([b"", *encoded, b" " * 8]).translate(
            translation.lower() if lower else translation
        )
        self._bytes = np.frombuffer(joined, np.uint8)
        self._in_word = self._bytes != _SPACE
        word_boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.origins = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self._bytes[self._in_word]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words joined and surrounded by single spaces, and the byte offset of each space."""
        keep_mask = self._in_word[1:] | self._in_word[:-1]
        return b" " + self._bytes[1:][keep_mask].tobytes(), counts_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to `max_bytes` if given. Reads words in 8-byte chunks."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(hashes + lengths.view(np.uint64))

    def run_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of each word span `start:end`. Hashes are consistent across blocks."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.full(len(self), _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(len(self) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod(),
        )

    def cover(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word spans within each text. The result is sorted by position."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = changes(self.owners[starts]) | (starts > np.roll(max_ends, 1))
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Group sorted word spans into one list per text, with offsets relative to that text's first word."""
        text_idx = self.owners[starts]
        counts = np.bincount(text_idx, minlength=len(self.counts))
        text_offsets = self.bounds[text_idx]
        return make_list_array(
            counts,
            make_struct_array(
                start=(starts - text_offsets).astype(np.int32),
                end=(ends - text_offsets).astype(np.int32),
            ),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_idx,
        np.arange(len(parent_idx)) - counts_to_offsets(counts)[parent_idx],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    counts: np.ndarray, elements: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), elements
    )


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `block_bytes` each to bound memory usage. Texts are never split."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(changes(offsets // block_bytes)).tolist(), len(texts)]
        )
    )


def map_text_blocks(
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to `text_col` one block at a time, using an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts, block_bytes):
                yield func(texts[block])

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.col(text_col).cast("string")
    )
