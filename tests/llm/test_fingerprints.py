import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tillhouse.llm.fingerprints import CHARACTERS, fingerprint_similarity, order_minhash


def compute_similarities(spark, pairs, **options):
    pairs_df = create_documents_df(
        spark, [left for left, _ in pairs], other=[right for _, right in pairs]
    )
    fingerprints_df = pairs_df.select(
        "doc_id",
        order_minhash("text", **options).alias("a"),
        order_minhash("other", **options).alias("b"),
    )
    return [
        value
        for _, value in sorted(
            fingerprints_df.select("doc_id", fingerprint_similarity("a", "b")).collect()
        )
    ]


def test_fingerprint_matches_reference_implementation(spark):
    words = generate_text(0, 400, vocabulary=6).split()
    kmer_counts, kmers = Counter(), []
    for position, kmer in enumerate(zip(words, words[1:])):
        kmers.append((position, *kmer, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    kmers_df = spark.createDataFrame(
        kmers, "position int, first string, second string, occurrence int"
    )
    bins = defaultdict(list)
    for position, value in kmers_df.select(
        "position", F.hash(F.hash("first", "second").cast("long"), "occurrence")
    ).collect():
        bins[value % 2**32 >> 29].append((value, position))
    min_hashes = [
        (
            n,
            [
                value
                for value, _ in sorted(sorted(entries)[:3], key=lambda kmer: kmer[1])
            ],
        )
        for n, entries in bins.items()
    ]
    bin_hashes = (
        spark.createDataFrame(min_hashes, "bin int, lowest array<long>")
        .select("bin", F.xxhash64("lowest"))
        .collect()
    )

    (fingerprint,) = (
        create_documents_df(spark, [" ".join(words)])
        .select(order_minhash("text", tuple_size=3, bins=8))
        .first()
    )
    parts = [fingerprint[pos : pos + 10] for pos in range(0, len(fingerprint), 10)]
    assert sorted(parts) == sorted(
        f"{n:02x}{value % 2**64 >> 32:08x}" for n, value in bin_hashes
    )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(0, 3_000)
    pairs = [
        (text, apply_random_edits(text, 0, num_edits))
        for num_edits in (0, 60, 400, 1_500)
    ] + [(text, generate_text(1, 3_000))]
    similarities = compute_similarities(spark, pairs, bins=256)
    assert (
        similarities[0]
        == 1
        > similarities[1]
        > similarities[2]
        > similarities[3]
        > similarities[4]
        == 0
    )


def test_detects_reordering_and_repetition_despite_similar_kmer_sets(spark):
    paragraphs = [generate_text(n, 200) for n in range(12)]
    reordered_pair = (" ".join(paragraphs), " ".join(reversed(paragraphs)))
    repeated_pair = (paragraphs[0], " ".join([paragraphs[0]] * 6))
    assert compute_similarities(spark, [reordered_pair], tuple_size=1)[0] > 0.9
    assert max(compute_similarities(spark, [reordered_pair, repeated_pair])) < 0.3


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(0, 150_000)
    assert (
        0
        < compute_similarities(
            spark,
            [
                (
                    f"{prefix} {generate_text(1, 50_000)}",
                    f"{prefix} {generate_text(2, 50_000)}",
                )
            ],
        )[0]
        < 0.7
    )


def test_character_tokenization_handles_text_without_spaces(spark):
    text = "".join(random.Random(0).choices("折り紙の鶴😀", k=2_000))
    assert (
        compute_similarities(spark, [(text, "鶴" + text)], k=6, token=CHARACTERS)[0]
        > 0.9
    )


def test_edge_case_texts_match_themselves_and_null_matches_only_blank_texts(spark):
    assert compute_similarities(spark, [(text, text) for text in EDGE_CASE_TEXTS]) == [
        1
    ] * len(EDGE_CASE_TEXTS)
    assert compute_similarities(spark, [(None, text) for text in EDGE_CASE_TEXTS]) == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert compute_similarities(spark, []) == []


def test_bins_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        order_minhash("text", bins=24)
