"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): locality-sensitive hashing for edit distance.

Standard MinHash treats a text as a set, so it ignores repetition and reordering. Here each k-mer is tagged
with its occurrence index, the k-mers with the lowest hashes are sorted by position, and that tuple is hashed.
Two texts share a tuple only if they contain its k-mers with the same occurrence indices and in the same order.

As in one-permutation hashing, a single hash partitions the k-mers into bins that each yield a tuple, so a
longer fingerprint needs no extra passes. The computation is a single SQL expression with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.llm.expressions import bind_once

# Split long words into several tokens so that text without spaces still yields k-mers.
WORD_PIECES = r"[^\x20\x09-\x0D]{1,16}"
CHARACTERS = r"(?s)."

# A k-mer is packed into one bigint (high bits: hash, low bits: position), which sorts far faster than a struct.
_POSITION_BITS = 32
_BIN_DIGITS, _TUPLE_DIGITS = 2, 8


def order_minhash(
    text: ColumnOrName,
    k: int = 2,
    tuple_size: int = 2,
    bins: int = 32,
    token: str = WORD_PIECES,
) -> Column:
    """Compute the Order MinHash fingerprint of a text, as ten hexadecimal digits per non-empty bin.

    A text of fewer than `k` tokens is a single k-mer. Null and empty texts have the same fingerprint.

    Args:
        k: Tokens per k-mer, where a token is a match of the pattern `token`.
        tuple_size: K-mers per tuple. Larger values are more sensitive to order; 1 ignores it.
        bins: A power of two from 2 to 256. Order starts to matter once a text has more k-mers than bins.
    """
    if k < 1 or tuple_size < 1 or bins not in [2**bits for bits in range(1, 9)]:
        raise ValueError(
            "k and the tuple size must be positive, and the bins a power of two from 2 to 256"
        )
    bin_shift = 65 - bins.bit_length()

    def build_kmers(tokens: Column) -> Column:
        positions = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
        return F.transform(
            positions,
            lambda pos: _pack_kmer(
                F.hash(*(F.get(tokens, pos + i) for i in range(k))), pos
            ),
        )

    def hash_occurrences(run: Column) -> Column:
        return F.transform(
            run,
            lambda kmer, occurrence: _pack_kmer(
                F.hash(_unpack_hash(kmer), occurrence), _position(kmer)
            ),
        )

    def build_bin_signature(bin_kmers: Column) -> Column:
        min_kmers = F.transform(
            F.slice(bin_kmers, 1, tuple_size),
            lambda kmer: F.struct(
                _position(kmer).alias("position"), _unpack_hash(kmer).alias("hash")
            ),
        )
        tuple_hash = F.shiftrightunsigned(
            F.xxhash64(F.sort_array(min_kmers)["hash"]), 64 - 4 * _TUPLE_DIGITS
        )
        hex_format = f"%0{_BIN_DIGITS}x%0{_TUPLE_DIGITS}x"
        return F.format_string(
            hex_format, F.shiftrightunsigned(bin_kmers[0], bin_shift), tuple_hash
        )

    tokens = F.regexp_extract_all(
        F.coalesce(as_column(text), F.lit("")), F.lit(token), 0
    )
    occurrences = F.flatten(
        _aggregate_kmer_runs(
            bind_once(tokens, build_kmers), _POSITION_BITS, hash_occurrences
        )
    )
    return F.array_join(
        _aggregate_kmer_runs(occurrences, bin_shift, build_bin_signature), ""
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of bins used by either fingerprint that match: 1 for equal texts, null for null input."""

    def extract_groups(group: int) -> list[Column]:
        pattern = F.lit(f"(.{{{_BIN_DIGITS}}}).{{{_TUPLE_DIGITS}}}")
        return [
            F.regexp_extract_all(fingerprint, pattern, group)
            for fingerprint in (left, right)
        ]

    return F.try_divide(
        F.array_size(F.array_intersect(*extract_groups(0))),
        F.array_size(F.array_union(*extract_groups(1))),
    )


def _aggregate_kmer_runs(
    kmers: Column, shift: int, agg_func: Callable[[Column], Column]
) -> Column:
    """Sort the k-mers and apply `agg_func` to each run of equal values, ignoring the lowest `shift` bits."""

    def aggregate_runs(sorted_kmers: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            diff_bits = F.get(sorted_kmers, i).bitwiseXOR(F.get(sorted_kmers, i - 1))
            return ~F.shiftrightunsigned(diff_bits, shift).eqNullSafe(0)

        return bind_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_kmers)), is_boundary),
            lambda boundaries: F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, i: agg_func(
                    F.slice(sorted_kmers, boundaries[i] + 1, end - boundaries[i])
                ),
            ),
        )

    return bind_once(F.sort_array(kmers), aggregate_runs)


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return F.shiftleft(kmer_hash.cast("long"), _POSITION_BITS).bitwiseOR(position)


def _unpack_hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _POSITION_BITS)


def _position(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**_POSITION_BITS - 1)
