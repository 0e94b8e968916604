"""Sentiment classification of review text."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import lower_case
from tillhouse.learning.wording import non_negated_words, negated_words
from tillhouse.models.reviews import SENTIMENTS, sentiment
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import lookup, materialize, spread
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Added once to every review, so its counts give the class priors and every review has at least one term.
_BIAS_TERM = ":"


def review_sentiment_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on rated reviews before the cutoff and predict the sentiment of all other reviews.

    Returns `review_id`, the rating-derived `sentiment` (null if unrated) and `predicted_sentiment`.
    The model is naive Bayes over title and body words, trained in one pass. Term counts are stored
    in a table and joined at prediction time, so the vocabulary size is unbounded.
    """
    rating = F.col("rating")
    is_train = rating.isNotNull() & (
        F.col("reviewed_at").cast("date") < settings.training_cutoff
    ).eqNullSafe(True)
    reviews = spread(read_shop(spark, source).reviews).withColumns(
        {
            "sentiment": F.when(rating.isNotNull(), sentiment(rating)),
            "terms": F.concat(
                F.array(F.lit(_BIAS_TERM)),
                _extract_terms("review_title", "title:"),
                _extract_terms("review_body", ""),
            ),
        }
    )
    terms = reviews.withColumn("term", F.explode_outer("terms"))
    count_exprs = (
        F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS
    )
    term_counts = materialize(terms.filter(is_train).groupBy("term").agg(*count_exprs))
    is_prior = F.col("term") == _BIAS_TERM
    vocab_size, *class_totals = term_counts.agg(
        F.count("*"), *(F.sum(label) for label in SENTIMENTS)
    ).first()

    def joint_log_likelihood(label: str, total: int) -> Column:
        return F.sum(
            F.when(is_prior, F.log(label)).otherwise(
                F.log1p(label) - log(total + vocab_size)
            )
        )

    class_scores = [
        F.struct(
            F.round(joint_log_likelihood(label, total), 9).alias("score"),
            F.lit(label).alias("label"),
        )
        for label, total in zip(SENTIMENTS, class_totals)
        if total
    ]
    prediction = (
        F.array_max(F.array(*class_scores))["label"]
        if class_scores
        else F.lit("neutral")
    )
    scoring_df = lookup(
        terms.filter(~is_train).select("review_id", "sentiment", "term"),
        term_counts,
        "term",
    )
    return scoring_df.groupBy("review_id", "sentiment").agg(
        prediction.alias("predicted_sentiment")
    )


def _extract_terms(text_col: str, prefix: str) -> Column:
    """Tokenize a text column. Negated words are separate terms, so "not sturdy" doesn't count as "sturdy"."""
    text = lower_case(F.coalesce(text_col, F.lit("")))
    return F.concat(
        F.transform(
            non_negated_words(text), lambda word: F.concat(F.lit(prefix), word)
        ),
        F.transform(
            negated_words(text), lambda word: F.concat(F.lit(f"{prefix}not:"), word)
        ),
    )
