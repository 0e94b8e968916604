import os
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, run_definition, write_corpus
from tillhouse.llm import reports


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write the smallest sample corpus with edge-case documents and benchmark items appended."""
    sample_path = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts, items = (
        pq.read_table(sample_path / f"{name}.parquet")["text"].to_pylist()
        for name in ("documents", "benchmark")
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        texts + EDGE_CASE_TEXTS * 2,
        items + EDGE_CASE_TEXTS,
    )


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .to_pandas()
        .fillna("")
        .set_index("doc_id")
    )


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "repeated_passages"]
)
def test_exact_reports_match_sql_definitions(spark, corpus_dir, name):
    assert_same_rows(
        getattr(reports, name)(spark, corpus_dir), run_definition(name, corpus_dir)
    )


def test_shard_layout_is_balanced(spark, corpus_dir, docs):
    layout = reports.shard_layout(spark, corpus_dir).toPandas().join(docs, on="doc_id")
    assert sorted(layout.doc_id) == list(docs.index)
    assert layout.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in layout.text
    ]
    shard_sizes = layout.groupby("shard")["size"].sum()
    max_group_size = layout.groupby("text")["size"].sum().max()
    assert (
        list(shard_sizes.index) == list(range(24))
        and shard_sizes.max() <= shard_sizes.mean() + max_group_size
    )


def test_source_mix_samples_in_proportion_to_weights(spark, corpus_dir, docs):
    mix = reports.source_mix(spark, corpus_dir).toPandas().join(docs, on="doc_id")
    assert (
        sorted(mix.doc_id) == list(docs.index)
        and mix.position.dropna().is_monotonic_increasing
    )
    assert mix["size"].tolist() == [len(text.encode().split()) for text in mix.text]
    source_stats = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (source_stats.target / source_stats.target.min()).to_dict() == pytest.approx(
        {"books": 5, "web": 2, "Émigré": 1, "": 5}
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.largest / 2
    ).all()
