"""Remove repeated passages from a corpus using sharded Aho-Corasick automata.

1. Identify repeated passages. Each word window has an anchor (minimizer): the shorter n-gram in it with the
   lowest hash. Adjacent windows that share an anchor form a segment. Equal windows have equal anchors, so
   only segments with a repeated anchor are compared: first as a whole, then window by window only where
   an anchor appears in different contexts. Adjacent repeats with the same origin are merged into passages.
2. Hash-partition the documents into shards, and send each shard the text of the passages repeated in it.
3. Compile each shard's passages into automata and scan all of its documents with them.

Hashes only generate candidates; a word is removed when an automaton finds it inside an exact match other
than the first occurrence. Frequent passages, even one in a third of the corpus, are aggregated before the
shuffle, and each document is scanned only by its own shard's automata, so the work is linear in corpus size.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    TokenizedBlock,
    iter_block_slices,
    changes,
    make_list_array,
    map_text_blocks,
    ragged_indices,
    make_struct_array,
)
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    PassthroughColumns,
    filter_by_ids,
    materialize_and_cleanup,
    materialize_job,
)
from tillhouse.llm.expressions import bind_once
from tillhouse.operators import lookup

WINDOW_WORDS = 20
SHARD_BYTES = 2**20

# An automaton uses about 50 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 2**20
# Passages are extracted from pages of this many windows, which bounds their length regardless of document size.
_PAGE_WINDOWS = 256

_SEGMENTS_SCHEMA = "array<struct<anchor: long, hash: long, start: int, windows: int>>"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start: int, end: int>>"
)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that also occurs at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, based on the
    original input. Words are split on ASCII whitespace and compared exactly; the remaining text keeps its
    spacing. Adds `n_words`, `n_removed`, and the removed `spans` as word ranges in the original text.

    Null, empty and short texts are unchanged, as are rows with a null id, which cannot be ordered. Rows with
    the same id do not precede one another, so duplicate rows produce identical output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    texts = passthrough.rows.select("doc_id", "text")
    (total_bytes,) = texts.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + 100)
    ).first()
    num_shards = ceil((total_bytes or 1) / shard_bytes)

    def get_shard_id(key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("long")), num_shards).alias("shard")

    def build_passages() -> DataFrame:
        texts_with_id = texts.filter(F.col("doc_id").isNotNull())
        repeats = _merge_adjacent_repeats(_find_repeats(texts_with_id, window))
        passage_refs = materialize_and_cleanup(
            repeats.select(
                get_shard_id(F.col("doc_id")), "origin_id", "origin_start", "windows"
            ).distinct()
        )
        return _with_passage_text(passage_refs, texts_with_id, window)

    sharded = passthrough.rows.withColumn(
        "shard", get_shard_id(F.coalesce("doc_id", F.xxhash64("text")))
    )
    schema = StructType(
        [
            *passthrough.rows.schema.toNullable(),
            *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA),
        ]
    )
    cogrouped = sharded.groupBy("shard").cogroup(
        materialize_job(spark, build_passages).groupBy("shard")
    )
    return passthrough.restore(
        cogrouped.applyInArrow(_deduplicate_shard, schema),
        "n_words",
        "n_removed",
        "spans",
    )


def _extract_segments(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's segments: runs of consecutive windows that share the same anchor occurrence."""
    words = TokenizedBlock(texts)
    anchor_words = max(2 * window // 5, 1)
    anchors = words.run_hashes(slice(None, -anchor_words), slice(anchor_words, None))

    # Pack the position into the low bits so that ties between hashes resolve to the leftmost one.
    window_min = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    covered = 1
    anchors_per_window = window - anchor_words + 1
    while covered < anchors_per_window:
        step = min(covered, anchors_per_window - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step

    doc_indices, starts = ragged_indices(np.maximum(words.counts - window + 1, 0))
    word_offsets = words.bounds[doc_indices] + starts
    anchor_indices = (window_min[word_offsets] & 0xFFFFFFFF).view(np.int64)
    segment_starts = np.flatnonzero(changes(anchor_indices))
    window_counts = np.diff(segment_starts, append=len(anchor_indices))
    segments = make_struct_array(
        anchor=anchors[anchor_indices[segment_starts]].view(np.int64),
        hash=words.run_hashes(
            word_offsets[segment_starts],
            word_offsets[segment_starts] + window_counts + window - 1,
        ).view(np.int64),
        start=starts[segment_starts].astype(np.int32),
        windows=window_counts.astype(np.int32),
    )
    return make_list_array(
        np.bincount(doc_indices[segment_starts], minlength=len(texts)), segments
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segments_col = map_text_blocks(
        "text", partial(_extract_segments, window=window), _SEGMENTS_SCHEMA
    )
    segments = materialize_and_cleanup(
        texts.select("doc_id", segments_col.alias("segments")).select(
            "doc_id", F.inline("segments")
        )
    )
    repeated_anchors = materialize_and_cleanup(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup(segments, repeated_anchors, "anchor", "left_semi")


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Find runs of `windows` at (`doc_id`, `start`) that also occur earlier, at (`origin_id`, `origin_start`)."""
    candidates = materialize_job(
        texts.sparkSession, lambda: _find_candidate_segments(texts, window)
    )
    first_occurrences = materialize_and_cleanup(_get_first_occurrences(candidates))
    ambiguous_anchors = first_occurrences.groupBy("anchor").count().filter("count > 1")
    ambiguous_segments = lookup(
        first_occurrences, ambiguous_anchors, "anchor", "left_semi"
    )

    def hash_windows(words: Column, segment: Column) -> Column:
        return F.transform(
            F.sequence(segment["start"], segment["start"] + segment["windows"] - 1),
            lambda start: F.struct(
                segment["anchor"].alias("anchor"),
                F.xxhash64(F.slice(words, start + 1, window)).alias("hash"),
                start.alias("start"),
                F.lit(1).alias("windows"),
            ),
        )

    requested_texts = _fetch_requested_texts(
        texts, ambiguous_segments, F.struct("anchor", "start", "windows")
    )
    windows_col = bind_once(
        _words(),
        lambda words: F.flatten(
            F.transform("wanted", lambda segment: hash_windows(words, segment))
        ),
    )
    windows = materialize_and_cleanup(
        requested_texts.select("doc_id", F.inline(windows_col))
    )
    return _match_repeats_to_origins(candidates, first_occurrences).unionByName(
        _match_repeats_to_origins(
            windows, _get_first_occurrences(windows).filter("occurrences > 1")
        )
    )


def _get_first_occurrences(segments: DataFrame) -> DataFrame:
    first = F.min(F.struct("doc_id", "start", "windows")).alias("first")
    distinct_segments = segments.groupBy("anchor", "hash").agg(
        first, F.count("*").alias("occurrences")
    )
    return distinct_segments.select("anchor", "hash", "first.*", "occurrences")


def _match_repeats_to_origins(
    segments: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    origins = first_occurrences.selectExpr(
        "hash", "anchor", "doc_id AS origin_id", "start AS origin_start"
    )
    return (
        lookup(segments, origins, ["hash", "anchor"], "inner")
        .filter("doc_id != origin_id OR start != origin_start")
        .select("doc_id", "start", "windows", "origin_id", "origin_start")
    )


def _merge_adjacent_repeats(repeats: DataFrame) -> DataFrame:
    """Merge repeats that are contiguous both in their document and within one page of their origin."""
    partition_cols = ["doc_id", "origin_id", "shift", "page"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start")
    is_contiguous = F.lag(F.col("start") + F.col("windows")).over(window_spec) >= F.col(
        "start"
    )
    return (
        repeats.withColumns(
            {"shift": F.col("start") - F.col("origin_start"), "page": _origin_page()}
        )
        .withColumn("passage", F.count_if(~is_contiguous).over(window_spec))
        .groupBy(*partition_cols, "passage")
        .agg(
            F.min("origin_start").alias("origin_start"),
            (F.max(F.col("start") + F.col("windows")) - F.min("start")).alias(
                "windows"
            ),
        )
    )


def _with_passage_text(
    passage_refs: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Add the text of each shard's passages, with words joined by single spaces."""
    passage_refs = passage_refs.withColumns(
        {"doc_id": F.col("origin_id"), "page": _origin_page()}
    )
    # A page's last segment can overrun it by up to `window` positions, and its final window spans `window` more words.
    page_words = _PAGE_WINDOWS + 2 * window

    def extract_page(words: Column, page_number: Column) -> Column:
        text = F.array_join(
            F.slice(words, page_number * _PAGE_WINDOWS + 1, page_words), " "
        )
        return F.struct(
            page_number.alias("page"),
            text.alias("text"),
            F.size(words).alias("available"),
        )

    pages_col = bind_once(
        _words(),
        lambda words: F.transform(
            "wanted", lambda page_number: extract_page(words, page_number)
        ),
    )
    pages = _fetch_requested_texts(texts, passage_refs, F.col("page")).select(
        "doc_id", F.inline(pages_col)
    )
    length = F.col("windows") + window - 1
    end_on_page = F.col("origin_start") % _PAGE_WINDOWS + length
    page_prefix = F.call_function(
        "substring_index", F.col("text"), F.lit(" "), end_on_page
    )
    passage = F.call_function("substring_index", page_prefix, F.lit(" "), -length)
    return (
        lookup(passage_refs, pages, ["doc_id", "page"], "inner")
        .filter(F.col("origin_start") + length <= F.col("available"))
        .select(
            "shard",
            "origin_id",
            "origin_start",
            length.alias("words"),
            passage.alias("passage"),
        )
    )


def _fetch_requested_texts(
    texts: DataFrame, requests: DataFrame, request_col: Column
) -> DataFrame:
    """Return the requested texts, each with its distinct `request_col` values collected in `wanted`."""
    requests_by_doc = materialize_and_cleanup(
        requests.groupBy("doc_id").agg(F.collect_set(request_col).alias("wanted"))
    )
    return filter_by_ids(texts, requests_by_doc, keep=True).join(
        requests_by_doc, "doc_id"
    )


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)


def _origin_page() -> Column:
    return (F.col("origin_start") / _PAGE_WINDOWS).cast("int")


def _deduplicate_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    words = TokenizedBlock(docs["text"])
    starts, ends = words.cover(
        *_find_later_occurrences(words, docs["doc_id"], passages)
    )
    spans = words.spans(starts, ends)
    removed_counts = np.bincount(words.owners[starts], ends - starts, len(docs)).astype(
        np.int64
    )
    cleaned_texts = pa.array(
        _remove_spans(docs["text"], words, spans), docs["text"].type
    )
    docs = docs.set_column(
        docs.column_names.index("text"), "text", cleaned_texts
    ).drop_columns("shard")
    for name, values in {
        "n_words": words.counts,
        "n_removed": removed_counts,
        "spans": spans,
    }.items():
        docs = docs.append_column(name, [values])
    return docs


def _find_later_occurrences(
    words: TokenizedBlock, doc_ids: pa.ChunkedArray, passages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Scan a shard's documents with its automata and return the word ranges that repeat an earlier passage."""
    normalized, space_offsets = words.single_spaced()
    # Latin-1 decodes each byte to one character, so string offsets equal byte offsets.
    haystack = normalized.decode("latin-1")
    passages = passages.sort_by(
        [("origin_id", "descending"), ("origin_start", "descending")]
    )
    matches = [
        np.fromiter(automaton.iter(haystack), (np.int64, 2))
        for automaton in _build_automata(passages["passage"])
    ]
    end_offsets, passage_indices = np.concatenate(
        [np.empty((0, 2), np.int64), *matches]
    ).T

    ends = np.searchsorted(space_offsets, end_offsets)
    starts = ends - passages["words"].to_numpy()[passage_indices]
    doc_indices = words.owners[starts]
    doc_id = doc_ids.fill_null(0).to_numpy()[doc_indices]
    start_in_doc = starts - words.bounds[doc_indices]
    origin_id, origin_start = (
        passages[name].to_numpy()[passage_indices]
        for name in ("origin_id", "origin_start")
    )
    is_later = (doc_id > origin_id) | (doc_id == origin_id) & (
        start_in_doc > origin_start
    )
    is_repeat = (
        is_later
        & doc_ids.is_valid().to_numpy()[doc_indices]
        & (ends <= words.bounds[doc_indices + 1])
    )
    return starts[is_repeat], ends[is_repeat]


def _build_automata(passages: pa.ChunkedArray) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each passage to its index, keeping the last index for duplicates."""
    for block in iter_block_slices(passages, _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, passage in enumerate(
            passages[block].cast(pa.large_binary()).to_pylist(), block.start
        ):
            automaton.add_word(f" {passage.decode('latin-1')} ", index)
        automaton.make_automaton()
        yield automaton


def _remove_spans(
    texts: pa.ChunkedArray, words: TokenizedBlock, spans: pa.Array
) -> Iterator[bytes | None]:
    """Yield each text without its spans and their trailing whitespace (leading, if the span ends the text)."""
    rows = zip(
        texts.cast(pa.large_binary()).to_pylist(),
        spans.to_pylist(),
        words.origins,
        words.bounds,
        words.counts,
    )
    for text, text_spans, byte_offset, word_offset, num_words in rows:
        pieces, cursor = [], 0
        for span in text_spans:
            piece = text[
                cursor : words.starts[word_offset + span["start"]] - byte_offset
            ]
            pieces.append(piece if span["end"] < num_words else piece.rstrip())
            cursor = (
                words.starts[word_offset + span["end"]] - byte_offset
                if span["end"] < num_words
                else len(text)
            )
        yield b"".join([*pieces, text[cursor:]]) if text_spans else text
