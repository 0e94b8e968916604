"""Detection of benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches
it for every suffix of every benchmark item. Matches are exact and the corpus is never shuffled. The
benchmark is split by size and broadcast in parts; each additional part costs another pass over the corpus.

Words are sequences of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Null and empty
texts have no words. Each row is checked independently, regardless of its ID. Item IDs are cast to strings,
with null treated as the empty string, and items with the same ID count once.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedBlock,
    iter_block_slices,
    map_text_blocks,
    ragged_indices,
    make_struct_array,
)
from tillhouse.llm.corpus import (
    PassthroughColumns,
    select_exact_columns,
    materialize_and_cleanup,
)
from tillhouse.llm.expressions import merge_spans, total
from tillhouse.llm.suffix_array import SuffixArray, SuffixSearch
from tillhouse.operators import union_all

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_PART_BYTES = 4 * 2**20

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against the benchmark (`item_id`, `text`).

    A match must span at least `window` words or an entire shorter item. Adds `n_words`, `spans` (merged
    word ranges of the matches), `n_hit` (word count of those spans) and the sorted matching `item_ids`.

    Args:
        shard_bytes: Bytes of text per suffix array. Memory usage is about 30 times this value.
        part_bytes: Bytes of benchmark text per broadcast. Neither size affects the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passthrough = PassthroughColumns(
        docs,
        "text",
        spans=F.array().cast(_SPANS_SCHEMA),
        item_ids=F.array().cast("array<string>"),
    )
    df = passthrough.rows
    for part_idx, items in enumerate(_broadcast_benchmark_parts(benchmark, part_bytes)):
        df = (materialize_and_cleanup(df) if part_idx else df).withColumn(
            "found", _find_hits(items, window, shard_bytes)
        )
        df = df.withColumns(
            {
                "n_words": F.col("found.n_words"),
                "spans": merge_spans(F.concat("spans", "found.spans")),
                "item_ids": F.sort_array(F.array_union("item_ids", "found.item_ids")),
            }
        ).drop("found")
    df = df.withColumn(
        "n_hit", total(F.transform("spans", lambda span: span["end"] - span["start"]))
    )
    return passthrough.restore(df, "n_words", "n_hit", "item_ids", "spans")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        find_contamination(passthrough.rows, benchmark, window).filter(
            F.col("n_hit") == 0
        )
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find one occurrence of the longest exact match for each item that shares a word with the corpus.

    Returns `item_id`, `length` in words, `item_start`, `doc_id` and `doc_start`. Starts are zero-based word offsets.
    """

    def find_shard_matches(items: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in iter_block_slices(batch["text"], shard_bytes):
                    yield _ShardMatcher(batch["text"][shard], items.value).best_matches(
                        batch["doc_id"][shard]
                    )

        schema = (
            "item_id string, length long, item_start long, doc_id long, doc_start long"
        )
        return select_exact_columns(docs, "doc_id", "text").mapInArrow(search, schema)

    matches = union_all(
        map(
            find_shard_matches,
            _broadcast_benchmark_parts(benchmark, BENCHMARK_PART_BYTES),
        )
    )
    longest_match = F.max(F.struct("length", "item_start", "doc_id", "doc_start"))
    return (
        matches.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the distinct items as Arrow tables of about `part_bytes` each, or one empty table if there are none."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = (
        select_exact_columns(benchmark, "item_id", "text")
        .filter(F.col("text").isNotNull())
        .select(item_id, "text")
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()
    num_parts = ceil((total_bytes or 1) / part_bytes)
    for part_idx in range(num_parts):
        table = (
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_parts) == part_idx)
            .distinct()
            .toArrow()
        )
        yield benchmark.sparkSession.sparkContext.broadcast(table)


def _find_hits(items: Broadcast, window: int, shard_bytes: int) -> Column:
    result_type = (
        f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
    )
    return map_text_blocks(
        "text",
        lambda texts: _ShardMatcher(texts, items.value).hits(window),
        result_type,
        shard_bytes,
    )


class _ShardMatcher:
    """Builds a suffix array for one shard and finds the longest match for every benchmark item suffix."""

    def __init__(self, texts: pa.Array, items: pa.Table) -> None:
        self._words = words = TokenizedBlock(texts, NOT_ALPHANUMERIC, lower=True)
        self._items = TokenizedBlock(items["text"], NOT_ALPHANUMERIC, lower=True)
        self._item_ids = items["item_id"].combine_chunks()

        # Terminate each text with a unique sentinel so matches can't cross document boundaries.
        encoded = words.spellings().dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy() + len(texts),
            words.bounds[1:],
            np.arange(len(texts)),
        )
        suffix_array = SuffixArray(symbols)
        self._first_word = (np.cumsum(symbols >= len(texts)) - 1)[suffix_array.order]

        query = pc.add(
            pc.index_in(self._items.spellings(), encoded.dictionary), len(texts)
        ).fill_null(-1)
        self._search = SuffixSearch(suffix_array, query.to_numpy())
        suffixes = np.arange(len(self._items))
        suffix_lengths = self._items.bounds[self._items.owners + 1] - suffixes
        self._lengths, self._ranges = self._search.longest(suffixes, suffix_lengths)

    def hits(self, window: int) -> pa.Array:
        """Find, per text, all occurrences of the leading window of each match that meets the minimum length."""
        min_lengths = np.minimum(self._items.counts, window)[self._items.owners]
        matched_suffixes = np.flatnonzero(self._lengths >= min_lengths)
        lengths, (low, high) = self._search.longest(
            matched_suffixes, min_lengths[matched_suffixes]
        )

        # Deduplicate windows shared by multiple items so each is located only once.
        item_ids_by_window = defaultdict(set)
        ids = self._item_ids.take(self._items.owners[matched_suffixes]).to_pylist()
        for item_id, *match in zip(ids, low.tolist(), high.tolist(), lengths.tolist()):
            item_ids_by_window[tuple(match)].add(item_id)
        low, high, lengths = (
            np.array(list(item_ids_by_window), np.int64).reshape(-1, 3).T
        )
        window_idx, occurrence_idx = ragged_indices(high - low)
        starts = self._first_word[low[window_idx] + occurrence_idx]

        item_sets = [frozenset(ids) for ids in item_ids_by_window.values()]
        item_sets_by_text = [set() for _ in self._words.counts]
        for text_idx, match in zip(
            self._words.owners[starts].tolist(), window_idx.tolist()
        ):
            item_sets_by_text[text_idx].add(item_sets[match])
        return make_struct_array(
            n_words=self._words.counts,
            spans=self._words.spans(
                *self._words.cover(starts, starts + lengths[window_idx])
            ),
            item_ids=pa.array(
                [list(frozenset().union(*sets)) for sets in item_sets_by_text],
                pa.list_(pa.string()),
            ),
        )

    def best_matches(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the length and location of each item's longest match in this shard."""
        items, words = self._items, self._words
        best_suffixes = np.lexsort((self._lengths, items.owners))[
            items.bounds[1:][items.counts > 0] - 1
        ]
        best_suffixes = best_suffixes[self._lengths[best_suffixes] > 0]
        starts = self._first_word[self._ranges[0, best_suffixes]]
        return pa.record_batch(
            {
                "item_id": self._item_ids.take(items.owners[best_suffixes]),
                "length": self._lengths[best_suffixes],
                "item_start": best_suffixes - items.bounds[items.owners[best_suffixes]],
                "doc_id": doc_ids.take(words.owners[starts]).cast(pa.int64()),
                "doc_start": starts - words.bounds[words.owners[starts]],
            }
        )
