"""Toxicity scoring with ordinal regression on bag-of-words features.

Features are hashes of a text's lowercased words and their stems. Each has the value
sqrt(count / (word count + a constant)), which reflects density, dampens repetition and keeps a single word
from flagging a very short text. Weights are non-negative, so adding benign words can't offset toxic ones.

Spark selects the features associated with higher grades in a bounded sample of labeled documents, and the
model is fit on only those. Scoring reads each full text once and requires no shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedBlock,
    make_list_array,
    map_text_blocks,
    make_struct_array,
)
from tillhouse.llm.corpus import (
    PassthroughColumns,
    select_exact_columns,
    materialize_and_cleanup,
)
from tillhouse.llm.ordinal import exceedance_probabilities, fit_ordinal
from tillhouse.operators import scratch_scope

MAX_EXAMPLES = 30_000
MAX_FEATURES = 4_096

# Below 0.5 because training on a toxic document costs more than dropping a non-toxic one.
PROBABILITY_CUTOFF = 0.3

_STEM_BYTES = 6
_LENGTH_PRIOR_WORDS = 50


class ToxicityModel(NamedTuple):
    """Model parameters: a weight per hashed feature and a threshold between adjacent grades, in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    l1: float = 4e-3,
    l2: float = 2e-5,
) -> ToxicityModel:
    """Fit a model on the documents labeled in `grades` (`doc_id`, numeric `grade`); the lowest grade is non-toxic.

    Null grades and ids are ignored, a document with several grades takes the highest, and examples are
    deduplicated by text and grade. With fewer than two distinct grades, the model flags nothing as toxic.

    Args:
        max_examples: Maximum number of labeled documents to train on, sampled by a hash of their ids.
        max_features: Maximum number of features to select for training.
        l1, l2: L1 and L2 regularization strengths, relative to the log-likelihood of the whole sample.
    """
    max_grade = F.max("grade").cast("double").alias("grade")
    labels = (
        select_exact_columns(grades, "doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(max_grade)
    )
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    with scratch_scope():
        labeled_docs = select_exact_columns(docs, "doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = materialize_and_cleanup(
            labeled_docs.select("text", "grade").distinct()
        )
        features = _select_top_features(sample, max_features)
        vector = map_text_blocks(
            "text",
            partial(_build_sparse_vectors, features=features),
            "array<struct<column: int, value: float>>",
        )
        examples = sample.select(
            F.xxhash64("text").alias("lot"), "grade", vector.alias("vector")
        ).toArrow()

    examples = examples.sort_by([("lot", "ascending"), ("grade", "ascending")])
    levels, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(levels) < 2:
        return ToxicityModel(
            features, np.zeros(len(features)), np.empty(0), np.zeros(1)
        )
    vectors = examples["vector"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    rows = pc.list_parent_indices(vectors).to_numpy()
    weights, thresholds = fit_ordinal(
        rows, columns, values.astype(float), ranks, len(features), l1, l2
    )
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], thresholds, levels
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = PROBABILITY_CUTOFF
) -> DataFrame:
    """Add the expected `severity`, median `grade`, `p_toxic` and a `toxic` flag to each row.

    A row is toxic if `p_toxic`, the probability of any grade above the lowest, reaches the cutoff and the text
    has a feature with positive weight. Null and empty texts are therefore never toxic. Ids are not used.
    """
    passthrough = PassthroughColumns(docs, "text")
    result_type = (
        "struct<severity: double, grade: double, p_toxic: double, toxic: boolean>"
    )
    prediction = map_text_blocks(
        "text", partial(_predict_toxicity, model=model, cutoff=cutoff), result_type
    )
    scored = passthrough.rows.withColumn("verdict", prediction).select("*", "verdict.*")
    return passthrough.restore(scored, "severity", "grade", "p_toxic", "toxic")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = PROBABILITY_CUTOFF
) -> DataFrame:
    """Filter out rows that `score_toxicity` flags as toxic and return the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        score_toxicity(passthrough.rows, model, cutoff).filter(~F.col("toxic"))
    )


def _select_top_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features most strongly associated with a grade above the lowest, ranked by z-score."""
    is_toxic = (
        (F.col("grade") > sample.agg(F.min("grade")).first()[0])
        .cast("int")
        .alias("harmful")
    )
    num_examples, base_rate = sample.agg(
        F.count("*"), F.zeroifnull(F.avg(is_toxic))
    ).first()
    distinct_features = F.array_distinct(
        map_text_blocks("text", _build_feature_lists, "array<long>")
    )
    doc_freq = F.count("*")
    excess_toxic = F.sum("harmful") - F.count("*") * base_rate
    feature_scores = (
        sample.select(is_toxic, distinct_features.alias("features"))
        .select("harmful", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            doc_freq.alias("holders"),
            (excess_toxic / F.sqrt(doc_freq * (num_examples + 1 - doc_freq))).alias(
                "leaning"
            ),
        )
    )
    top_features = (
        feature_scores.filter("holders > 2 AND leaning > 0")
        .orderBy(F.desc("leaning"), "feature")
        .limit(limit)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _extract_hashed_features(words: TokenizedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each feature occurrence, in order. Short words have no separate stem."""
    hashes = np.stack([words.hashes(), words.hashes(_STEM_BYTES)], axis=1).view(
        np.int64
    )
    feature_mask = np.stack(
        [np.ones(len(words), bool), words.ends - words.starts > _STEM_BYTES], axis=1
    )
    return np.repeat(words.owners, 1 + feature_mask[:, 1]), hashes[feature_mask]


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    doc_indices, hashes = _extract_hashed_features(
        TokenizedBlock(texts, NOT_ALPHANUMERIC, lower=True)
    )
    return make_list_array(np.bincount(doc_indices, minlength=len(texts)), hashes)


def _build_sparse_entries(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-feature matrix for the given features in COO format: rows, columns and values."""
    words = TokenizedBlock(texts, NOT_ALPHANUMERIC, lower=True)
    doc_indices, hashes = _extract_hashed_features(words)
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    num_columns = max(len(features), 1)
    flat_indices, counts = np.unique(
        doc_indices[columns >= 0] * num_columns + columns[columns >= 0],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, num_columns)
    return rows, columns, np.sqrt(counts / (words.counts[rows] + _LENGTH_PRIOR_WORDS))


def _build_sparse_vectors(texts: pa.Array, features: np.ndarray) -> pa.Array:
    rows, columns, values = _build_sparse_entries(texts, features)
    entries = make_struct_array(
        column=columns.astype(np.int32), value=values.astype(np.float32)
    )
    return make_list_array(np.bincount(rows, minlength=len(texts)), entries)


def _predict_toxicity(texts: pa.Array, model: ToxicityModel, cutoff: float) -> pa.Array:
    rows, columns, values = _build_sparse_entries(texts, model.features)
    scores = np.bincount(rows, values * model.weights[columns], len(texts))
    exceedance_probs = exceedance_probabilities(scores, model.thresholds)
    p_toxic = exceedance_probs.max(axis=1, initial=0.0)
    return make_struct_array(
        severity=model.grades[0] + exceedance_probs @ np.diff(model.grades),
        grade=model.grades[(exceedance_probs >= 0.5).sum(axis=1)],
        p_toxic=p_toxic,
        toxic=(p_toxic >= cutoff) & (scores > 0),
    )
