"""Pipeline that turns raw documents into training shards.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR [--work-dir WORK_DIR]

The source directory contains `documents`, `labels` and `benchmark` as Parquet. Each stage processes the full
output of the previous one and is materialized to shared storage, so losing an executor recomputes at most part
of one stage. Every stage preserves its input columns; the last stage also appends its own.
Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse import create_session
from tillhouse.llm.corpus import (
    checkpoint_job,
    read_benchmark,
    read_documents,
    read_severity_grades,
    materialize_job,
)
from tillhouse.llm.curriculum import assign_schedules_round_robin, mix_sources
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.reports import SCHEDULES, NUM_SHARDS
from tillhouse.llm.sharding import assign_shards_in_order, write_shards
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labeled source data. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_documents(spark, sf_dir), read_severity_grades(spark, sf_dir)
        ),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each connected group keeps a single row with its smallest id. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or the whole of a shorter item.

    Null and empty texts are kept.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times and return the rows in training order.

    Rows with no words are dropped. A null source is treated as a separate source.
    """
    return mix_sources(docs, assign_schedules_round_robin(docs, SCHEDULES))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into shards of similar byte size in training order, adding `size`, `shard` and `slot` columns."""
    return assign_shards_in_order(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("source_mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages and return the resulting documents.

    Args:
        work_dir: A shared checkpoint directory dedicated to this source. Every stage's output is retained, so
            an interrupted run resumes from the first incomplete stage. If omitted, each stage's output is
            deleted once the next stage completes.
    """

    def run_through_stage(stage_number: int) -> DataFrame:
        if not stage_number:
            return read_documents(spark, sf_dir)
        name, stage = STAGES[stage_number - 1]

        def run_stage() -> DataFrame:
            return stage(spark, run_through_stage(stage_number - 1), sf_dir)

        return (
            checkpoint_job(spark, run_stage, f"{work_dir}/{stage_number}-{name}")
            if work_dir
            else materialize_job(spark, run_stage)
        )

    return run_through_stage(len(STAGES))


def main() -> None:
    parser = ArgumentParser(description="From raw documents to training shards.")
    parser.add_argument(
        "source_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's table, so that the same command continues after a stop",
    )
    args = parser.parse_args()
    write_shards(run(create_session(), args.source_dir, args.work_dir), args.output_dir)


if __name__ == "__main__":
    main()
