import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_TEXTS = [generate_text(n, 120, 400) for n in range(100)]
BENCHMARK_ITEM = generate_text("item", 30)
# Synthetic toxic texts that use a nonsense word as a placeholder for an insult.
TOXIC_TEXTS = [
    f"{generate_text(-1 - n, 120, 400)} skarn skarn skarn" for n in range(30)
]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    texts_to_drop = [
        CLEAN_TEXTS[0],
        apply_random_edits(CLEAN_TEXTS[1], 3, 1),
        f"{generate_text('host', 50, 400)} {BENCHMARK_ITEM}",
        None,
        "",
    ]
    # The last ten toxic documents are unlabeled.
    return write_corpus(
        tmp_path_factory.mktemp("source"),
        CLEAN_TEXTS + TOXIC_TEXTS + texts_to_drop,
        [BENCHMARK_ITEM],
        [0] * 100 + [1] * 20,
    )


def test_keeps_only_clean_documents_and_shards_them_in_training_order(
    spark, source_dir
):
    result = corpus_pipeline.run(spark, source_dir).orderBy("shard", "slot").collect()
    clean_df = spark.read.parquet(f"{source_dir}/documents.parquet").filter(
        "doc_id < 100"
    )
    expected_ids = [
        row.doc_id
        for row in corpus_pipeline.mixed(spark, clean_df, source_dir).collect()
    ]
    assert [row.doc_id for row in result] == expected_ids
    assert len(set(expected_ids)) < len(expected_ids) and {
        row.shard for row in result
    } == set(range(24))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, source_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, CLEAN_TEXTS[0], CLEAN_TEXTS[0]]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, *range(1, 9), 8], source=[None] * 10)
    )
    result = stage(spark, docs, source_dir).toArrow()
    assert result.num_rows == {"ngram_jaccard_join": 9, "source_mixing": 7}.get(
        name, 10
    )
    assert result.column_names == docs.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    assert_conflicting_columns_preserved(result)
    assert stage(spark, docs.limit(0), source_dir).count() == 0


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, source_dir, tmp_path, monkeypatch
):
    started_stages = []

    def create_filter_stage(name, condition):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    first_stage = create_filter_stage("first", "doc_id < 20")
    last_stage = create_filter_stage("last", "doc_id > 10")
    failing_stage = create_filter_stage(
        "middle", "assert_true(doc_id != 19, 'stopped') IS NULL"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, failing_stage, last_stage]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, source_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, create_filter_stage("middle", "doc_id % 2 = 0"), last_stage],
    )
    for _ in range(2):
        result = corpus_pipeline.run(spark, source_dir, str(tmp_path))
        assert sorted(row.doc_id for row in result.collect()) == [12, 14, 16, 18]
    assert started_stages == ["first", "middle", "middle", "last"]
