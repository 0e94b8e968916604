import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.curriculum import (
    assign_schedules_round_robin,
    mix_sources,
    plan_curriculum,
)


def create_schedules_df(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def create_corpus_df(spark, counts_by_source):
    """Create the given number of ten-word documents for each source."""
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return create_documents_df(
        spark, [generate_text(n, 10) for n in range(len(sources))], source=sources
    )


def test_redistributes_budget_from_exhausted_sources(spark):
    docs = create_corpus_df(
        spark, {"tiny": 2, "small": 11, "large": 60, None: 22, "unlisted": 5}
    )
    plan = plan_curriculum(
        docs,
        create_schedules_df(
            spark, {"tiny": [5.0], "small": [2.0], "large": [1.0], None: [1.0]}
        ),
    ).collect()
    # "tiny" is capped at 60 of the 1,000 words. Redistributing its shortfall pushes "small" past its cap of 330,
    # so "large" and the null source split the remaining 610.
    targets = {"tiny": 60, "small": 330, "large": 305, None: 305, "unlisted": 0}
    assert {row.source: row.target for row in plan} == targets
    for source, target in targets.items():
        sample_counts = [len(row.positions) for row in plan if row.source == source]
        assert (
            abs(10 * sum(sample_counts) - target) <= 5
            and max(sample_counts) - min(sample_counts) <= 1
            and max(sample_counts) <= 3
        )


def test_cumulative_words_per_source_track_schedule_integral(spark, as_if_large):
    weights = {
        "rising": [0.0, 4.0],
        "falling": [3.0, 1.0],
        "paused": [2.0, 0.0, 0.0, 2.0, 6.0],
    }
    plan = plan_curriculum(
        create_corpus_df(spark, dict.fromkeys(weights, 150)),
        create_schedules_df(spark, weights),
        budget=1.5,
    ).collect()
    progress = np.linspace(0, 1, 2_001)
    for source, schedule in weights.items():
        source_rows = [row for row in plan if row.source == source]
        positions = np.sort(
            [position for row in source_rows for position in row.positions]
        )
        integral = np.cumsum(
            np.interp(progress, np.linspace(0, 1, len(schedule)), schedule)
        )
        assert (
            np.abs(
                10 * np.searchsorted(positions, progress)
                - source_rows[0].target * integral / integral[-1]
            ).max()
            < 10
        )


def test_mix_is_ordered_by_position_regardless_of_partitioning(spark):
    docs = create_corpus_df(spark, {"a": 40, "b": 10})
    schedules_df = create_schedules_df(spark, {"a": [1.0, 0.0], "b": [0.0, 1.0]})
    samples = sorted(
        (position, row.doc_id)
        for row in plan_curriculum(docs, schedules_df).collect()
        for position in row.positions
    )
    mixed_df = mix_sources(docs.repartition(7), schedules_df)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in samples
    ]
    assert [
        row.doc_id for row in mix_sources(docs, schedules_df, seed=1).collect()
    ] != [doc_id for _, doc_id in samples]


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "～", "😀", None]
    docs = create_documents_df(
        spark, ["text"] * 14, source=random.Random(0).sample(sources * 2, 14)
    )
    assert dict(assign_schedules_round_robin(docs, [[5], [2], [1]]).collect()) == dict(
        zip(sources, [[5], [2], [1]] * 3)
    )


def test_handles_edge_case_texts_ids_weights_and_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "word " * 200_000]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * 8 + [1, 1, 2], source=[None] * 11)
    )
    result = mix_sources(
        docs,
        create_schedules_df(
            spark, {None: [None, -1.0, float("nan"), 1.0], "absent": [9.0]}
        ),
        budget=5,
    ).toArrow()
    assert Counter(result["text"].to_pylist()) == Counter(texts[3:] * 3)
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_corpus_yields_no_samples(spark, texts):
    docs = create_documents_df(spark, texts, source=["a"] * len(texts))
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
    assert sorted_rows(plan.select("size", "target", "positions")) == [
        (0, 0.0, [])
    ] * len(texts)
