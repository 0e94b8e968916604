import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tillhouse.llm.suffix_array import SuffixArray, SuffixSearch


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def create_benchmark_df(spark, texts, ids=None):
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force(text, items, window):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                item_ids.add(str(item_id))
    return len(words), hit_positions, sorted(item_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(-1, 3).filter(bool), max_size=40),
)
def test_suffix_array_sorts_suffixes_and_finds_all_longest_matches(text, query):
    text = [*text, *text, 0]
    index = SuffixArray(np.array(text))
    assert index.order.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])

    starts = np.arange(len(query))
    lengths, ranges = SuffixSearch(index, np.array(query, int)).longest(
        starts, len(query) - starts
    )
    for start, length, (low, high) in zip(starts, lengths, ranges.T):
        match_positions = [
            pos
            for pos in range(len(text))
            if text[pos : pos + length] == query[start : start + length]
        ]
        assert sorted(index.order[low:high]) == match_positions
        assert start + length == len(query) or all(
            text[pos + length] != query[start + length] for pos in match_positions
        )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 300, "part_bytes": 200}],
    ids=["whole", "in shards and parts"],
)
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(0)
    items = [
        generate_text(("item", n), rng.randrange(3, 30), vocabulary=4) for n in range(8)
    ] + ["École!", None, "..."]
    texts = [
        generate_text(n, rng.randrange(60), vocabulary=4) for n in range(60)
    ] + EDGE_CASE_TEXTS
    rows = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, items), 5, **sizes
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        assert (row.n_words, hit_positions, row.item_ids) == brute_force(
            row.text, items, 5
        )
        assert row.n_hit == len(hit_positions)


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    item_words = generate_text("item", 10).split()
    texts = [
        "-".join(item_words).upper(),
        " ".join(item_words[:9]),
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
    ]
    clean_df = decontaminate(
        create_documents_df(spark, texts).coalesce(1),
        create_benchmark_df(spark, [" ".join(item_words)]),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3]


def test_finds_longest_match_per_item_across_shards(spark):
    item_words = generate_text("item", 20_000, vocabulary=10**9).split()
    texts = [
        " ".join(item_words[:12]),
        "a b " + " ".join(item_words[7:19_007]),
        "c " + " ".join(item_words[3:9]),
        None,
    ]
    matches_df = find_longest_matches(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [" ".join(item_words), "c", "absent", ""]),
        shard_bytes=50,
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        ("0", 19_000, 7, 1, 2),
        ("1", 1, 0, 2, 0),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, ["a leak", "a leak", "clean", "clean", None], [None, 1, 1, 1, None]
        )
    )
    benchmark_df = create_benchmark_df(spark, ["leak", "leak", "a"], [7, 7, None])
    assert sorted(
        row.item_ids for row in find_contamination(docs, benchmark_df).collect()
    ) == [[], [], [], ["", "7"], ["", "7"]]
    clean_df = decontaminate(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == 3
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_benchmark_df(spark, ["a"])
        ).count()
        == 0
    )
    assert decontaminate(
        create_documents_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_longest_matches(
            create_documents_df(spark, EDGE_CASE_TEXTS), create_benchmark_df(spark, [])
        ).count()
        == 0
    )
