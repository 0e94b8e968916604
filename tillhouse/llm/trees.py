"""Tree ensembles trained with MLlib and scored in SQL, and cue-word features for a candidate's context."""

import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXAMPLES_PER_TASK = 25_000
_MAX_CUES = 400
_MIN_OCCURRENCES = 8


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def fit_trees(estimator: Estimator, examples: DataFrame) -> str:
    """Fit an ensemble on materialized `features` and boolean `label`. Return its weighted sum as SQL over array `x`."""
    training = examples.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    # Sampling during training depends on row order, so sort the rows deterministically.
    num_partitions = 1 + examples.count() // _EXAMPLES_PER_TASK
    sort_key = F.xxhash64(F.col("features").cast("string"), "label")
    model = estimator.fit(training.orderBy(sort_key).coalesce(num_partitions))
    trees = (
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree.toDebugString)
        for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {_tree_to_sql(iter(nodes))}"
        for weight, nodes in zip(model.treeWeights, trees)
    )


def tree_sums(ensemble_sql: str, features_col: str) -> Column:
    """Evaluate the SQL from `fit_trees` on each element of `features_col`, an array of feature arrays."""
    return F.expr(f"transform({features_col}, x -> {ensemble_sql})")


def _tree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    feature, threshold, prediction = next(nodes)
    return (
        f"{prediction}D"
        if prediction
        else f"if(x[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
    )


def split_words(text: Column) -> Column:
    """Tokenize a short text into lowercase words, splitting camelCase. Null yields an empty array."""
    spaced = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " "
    )
    return F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}+"), 0)


def words_around(candidate: Column, before: int, after: int) -> Column:
    """Return the nearest context words on either side of a match."""
    left_context = F.reverse(split_words(candidate["before"]))
    right_context = split_words(candidate["after"])
    return F.concat(F.slice(left_context, 1, before), F.slice(right_context, 1, after))


class Cues(NamedTuple):
    """Context words associated with true positives (`telling`) and with false positives (`excusing`)."""

    telling: list[str]
    excusing: list[str]

    @classmethod
    def learn(cls, examples: DataFrame, words: Column) -> "Cues":
        """Select the most frequent words, up to `_MAX_CUES`, that cut either class's rate to under half its prior."""
        positive_rate = F.avg(F.col("label").cast("double"))
        prior = examples.agg(F.zeroifnull(positive_rate)).first()[0]
        is_positive_cue = 1 - F.col("share") < (1 - prior) / 2
        is_negative_cue = F.col("share") < prior / 2
        cues = (
            examples.select("label", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("word")
            .agg(F.count("*").alias("seen"), positive_rate.alias("share"))
            .filter(
                (F.col("seen") >= _MIN_OCCURRENCES)
                & (is_positive_cue | is_negative_cue)
            )
            .orderBy(F.desc("seen"), "word")
            .limit(_MAX_CUES)
            .select("word", is_positive_cue)
            .collect()
        )
        return cls(
            [word for word, positive in cues if positive],
            [word for word, positive in cues if not positive],
        )

    def counts(self, words: Column) -> list[Column]:
        """Count the distinct positive cues and distinct negative cues in `words`."""
        cue_arrays = (
            F.from_json(F.lit(json.dumps(cue_words)), "array<string>")
            for cue_words in self
        )
        return [F.size(F.array_intersect(cue_array, words)) for cue_array in cue_arrays]
