"""Reports that run each operator on the corpus in a source directory and return one row per document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_benchmark, read_documents, read_severity_grades
from tillhouse.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

NUM_SHARDS = 24

# Weights at the start and end of training. They average 5, 2 and 1, and the mix grows more skewed over time.
SCHEDULES = ((4.0, 6.0), (2.5, 1.5), (1.5, 0.5))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    contamination = find_contamination(
        read_documents(spark, source_dir), read_benchmark(spark, source_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return JaccardJoin(
        read_documents(spark, source_dir), width=3, threshold=0.9
    ).groups()


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the graded documents."""
    docs = read_documents(spark, source_dir)
    model = fit_toxicity(docs, read_severity_grades(spark, source_dir))
    return score_toxicity(docs, model).select(
        "doc_id", "toxic", "severity", "grade", "p_toxic"
    )


def shard_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by size in bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sharded = assign_shards(
        read_documents(spark, source_dir).withColumn("text_crc32", checksum), NUM_SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for training, ordered by first sampled position."""
    docs = read_documents(spark, source_dir)
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    first_position = F.get("positions", 0).alias("position")
    curriculum = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    return curriculum.select(
        "doc_id", "size", "source_size", "target", sampled_words, first_position
    ).orderBy(F.asc_nulls_last("position"), "doc_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 20-grams, and hash the remaining text."""
    # Skip single spaces, which make up nearly all whitespace and need no replacement.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    deduplicated = remove_repeats(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )
