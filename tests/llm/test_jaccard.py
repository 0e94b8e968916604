import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.jaccard import JaccardJoin, drop_near_duplicates
from tillhouse.llm.shingle_sets import BAND_MASK, ShingleSets, SizeBands, Tile


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts, width, threshold):
    """Return the Jaccard similarity of every matching pair, and (index, shingle count, group) for every text."""
    shingle_sets, edges, groups = (
        [shingles(text, width) for text in texts],
        {},
        list(range(len(texts))),
    )
    for left, right in combinations(range(len(texts)), 2):
        num_shared = len(shingle_sets[left] & shingle_sets[right])
        if num_shared and Fraction(
            num_shared, union_size := len(shingle_sets[left] | shingle_sets[right])
        ) >= Fraction(str(threshold)):
            edges[right, left] = num_shared / union_size
            low, high = sorted((groups[left], groups[right]))
            if low < high:
                groups = [low if group == high else group for group in groups]
    return edges, [(n, len(shingle_sets[n]), group) for n, group in enumerate(groups)]


@pytest.fixture(scope="module")
def texts():
    """Generate text variants of many lengths on both sides of the threshold, edit chains, and shared boilerplate."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two  words", "two\nwords"]
    for length in (6, 12, 21, 30, 45, 70, 110, 170, 400):
        base_text = edited_text = generate_text(length, length)
        for n in range(12):
            edited_text = apply_random_edits(edited_text, (length, n, "chain"), 1)
            texts += [
                apply_random_edits(
                    base_text, (length, n), rng.randrange(1 + length // 25)
                ),
                edited_text,
            ]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(n, rng.randrange(1, 12))}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, block_shingles",
    [(3, 0.9, 10**6), (5, 0.8, 700)],
    ids=["whole", "split"],
)
def test_groups_and_pairs_match_brute_force(
    spark, texts, width, threshold, block_shingles
):
    edges, expected_groups = brute_force(texts, width, threshold)
    join = JaccardJoin(
        create_documents_df(spark, texts), width, threshold, block_shingles
    )
    assert sorted_rows(join.groups()) == expected_groups

    duplicate_ids = {doc_id for (doc_id, _), jaccard in edges.items() if jaccard == 1}
    expected_pairs = [
        (*pair, jaccard)
        for pair, jaccard in edges.items()
        if pair[1] not in duplicate_ids
        and (jaccard == 1 or pair[0] not in duplicate_ids)
    ]
    assert sorted_rows(join.pairs()) == sorted(expected_pairs)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(0, 30),
    st.integers(0, 30),
    st.sampled_from(["1/2", "4/5", "9/10", "1"]),
)
def test_band_and_bitmap_filters_have_no_false_negatives(
    num_shared, num_left_only, num_right_only, threshold
):
    threshold = Fraction(threshold)
    shared_words = [f"c{n}" for n in range(num_shared)]
    pair = [
        " ".join(shared_words + [f"{side}{n}" for n in range(num_unique)])
        for side, num_unique in (("a", num_left_only), ("b", num_right_only))
    ]
    shingle_sets = ShingleSets(pa.array(pair), 1)
    bands = SizeBands(threshold)
    is_similar = (
        Fraction(num_shared, num_shared + num_left_only + num_right_only) >= threshold
    )
    assert (
        len(Tile(shingle_sets, np.arange(2), threshold).matches(0, np.array([1]))[0])
        == is_similar
    )
    if is_similar and num_left_only + num_right_only:
        members, band_ids, min_matches = bands.memberships(shingle_sets.sizes)
        set_indices, signatures = bands.signatures(shingle_sets, members, band_ids)
        first_shared_band = max(band_ids[members == member].min() for member in (0, 1))
        matched_bands = (
            np.intersect1d(signatures[set_indices == 0], signatures[set_indices == 1])
            & BAND_MASK
        )
        assert (
            (matched_bands == first_shared_band).sum()
            >= min_matches[band_ids == first_shared_band].max()
            > 0
        )


def test_large_sparse_group_stays_connected_when_split_into_blocks(spark):
    original = generate_text("original", 64).split()
    texts = [
        " ".join([*original[: 5 + n % 54], f"edit{n}", *original[6 + n % 54 :]])
        for n in range(3_000)
    ]
    texts += [" ".join(original), *(generate_text(n, 64) for n in range(50))]
    groups_df = JaccardJoin(
        create_documents_df(spark, texts), block_shingles=20_000
    ).groups()
    assert [row[2] for row in sorted_rows(groups_df)] == [0] * 3_001 + list(
        range(3_001, 3_051)
    )


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    long_text = generate_text("long", 200_000)
    texts = [
        long_text,
        apply_random_edits(long_text, 0, 50),
        "same",
        "same",
        "same",
        "same",
        None,
        "",
        "alone",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [2**40, -5, 3, 3, 4, None, 6, 7, 8])
    )
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert deduplicated.column_names == docs.columns
    assert sorted_rows(deduplicated.select(["doc_id"])) == [
        (-5,),
        (3,),
        (6,),
        (7,),
        (8,),
        (None,),
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
