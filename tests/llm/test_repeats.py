import random

import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.repeats import remove_repeats


def brute_force(texts, window):
    """Yield the retained words and the positions of the removed words for each text."""
    seen_ngrams = set()
    for text in texts:
        words, removed_positions = (text or "").encode().split(), set()
        for pos in range(len(words) - window + 1):
            if (ngram := tuple(words[pos : pos + window])) in seen_ngrams:
                removed_positions.update(range(pos, pos + window))
            seen_ngrams.add(ngram)
        yield [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ], removed_positions


@pytest.mark.parametrize("window, shard_bytes", [(20, 20_000), (5, 2_000), (1, 10**6)])
def test_removed_spans_match_brute_force(spark, window, shard_bytes):
    rng = random.Random(window)
    long_text = generate_text("long", 3_000)
    passages = [generate_text(("passage", n), rng.randrange(15, 70)) for n in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        apply_random_edits(long_text, 0, 40),
        "a " * 21,
        "b c " * 400,
        "d e f " * 7,
    ]
    texts += [generate_text(n, rng.randrange(200), vocabulary=2) for n in range(20)]
    texts += [
        "\n".join(
            apply_random_edits(rng.choice(passages), rng.random(), rng.randrange(2))
            for _ in range(3)
        )
        for _ in range(40)
    ]
    rng.shuffle(texts)

    rows = (
        remove_repeats(
            create_documents_df(spark, texts), window, shard_bytes=shard_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, (retained_words, removed_positions) in zip(
        rows, brute_force(texts, window), strict=True
    ):
        assert {
            pos for span in row.spans for pos in range(span.start, span.end)
        } == removed_positions
        assert ((row.text or "").encode().split(), row.n_words, row.n_removed) == (
            retained_words,
            len(retained_words) + len(removed_positions),
            len(removed_positions),
        )


def test_preserves_whitespace_and_respects_document_boundaries(spark):
    texts = [
        "é b c",
        " x\té  b\nc \n y\n",
        "v\n\né b c ",
        "z é b",
        "c z",
        "É b c",
        "éé b c",
        None,
    ]
    cleaned = remove_repeats(create_documents_df(spark, texts), 3).orderBy("doc_id")
    assert [row.text for row in cleaned.collect()] == [
        "é b c",
        " x\ty\n",
        "v",
        *texts[3:],
    ]


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    text = generate_text("long", 100_000, vocabulary=10**6)
    cleaned = remove_repeats(
        with_conflicting_columns(
            create_documents_df(spark, [text] * 5, [None, -1, -1, 2**40, 2**40])
        )
    ).toArrow()
    expected = [(-1, 0), (-1, 0), (2**40, 100_000), (2**40, 100_000), (None, 0)]
    assert sorted_rows(cleaned.select(["doc_id", "n_removed"])) == expected
    assert_conflicting_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
