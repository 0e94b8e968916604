"""Detect credentials in text, using a random forest to filter out false positives.

Three detectors generate candidates: known token formats, values assigned to a name that suggests a secret,
and long unbroken strings. The forest is trained on manually reviewed findings and scores each candidate on
its length, character transitions, dictionary coverage, file path and surrounding words.

Everything except training is one projection of built-in SQL functions: there is no shuffle, and each row is
scored on its own full text, regardless of id. Null and empty texts have no findings; a null path adds no signal.
"""

from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    PassthroughColumns,
    select_exact_columns,
    materialize_and_cleanup,
)
from tillhouse.llm.expressions import Pattern, bind_once, matches, replace_spans
from tillhouse.llm.trees import (
    Cues,
    feature_array,
    fit_trees,
    tree_sums,
    words_around,
    split_words,
)
from tillhouse.operators import scratch_scope

MAX_EXAMPLES = 50_000
DICTIONARY_WORDS = 300

_NUM_TREES = 24

# Published prefixes of access keys and tokens, and PEM-encoded private keys.
_KNOWN_FORMAT = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}"
    r"|(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}+"
    r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\s\w+/=]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
)
# Suffixes of identifiers that commonly hold secrets.
_SECRET_NAMES = "password|passwd|pwd|passphrase|secret|token|key|auth|credentials?"
_ASSIGNMENT = (
    rf"""(?i:{_SECRET_NAMES})["']?[ \t]{{0,3}}(?:=>|:=|[:=])[ \t]{{0,3}}["']?"""
)
_ASSIGNED_VALUE = r"""[^\s"',;]{6,}+"""
_LONG_STRING = r"[\w+/-]{20,}+(?:={1,2}(?![\w\"']))?"

# Run all three detectors in one pass. A long identifier being assigned to is left to the assignment detector.
# The first lookahead is only an optimization that avoids trying each format on every short word.
_DETECTORS = (
    rf"(?<![\w+/-])(?=[\w+/-]{{10}})(?:{_KNOWN_FORMAT}|{_LONG_STRING}(?![\"']?[ \t]{{0,3}}[:=]))"
    rf"|{_ASSIGNMENT}{_ASSIGNED_VALUE}"
)


class SecretFilter(NamedTuple):
    """A random forest compiled to a SQL expression, with the vocabularies its features use."""

    dictionary: list[str]
    neighbours: Cues
    paths: Cues
    trees: str


def fit_secret_filter(
    findings: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    dictionary_words: int = DICTIONARY_WORDS,
) -> SecretFilter:
    """Train a filter on labeled findings: `path`, `value`, the text `before` and `after` it, and `is_secret`.

    The dictionary holds the most frequent words in non-secret values. Findings with a null value or label are
    ignored. Unless both classes are present, no forest is trained and the filter keeps every candidate.

    Args:
        max_examples: Maximum number of training examples, sampled by hash.
    """
    labeled = select_exact_columns(
        findings, "path", "value", "before", "after", "is_secret"
    ).dropna(subset=["value", "is_secret"])
    candidate = F.col("candidate")
    path = F.col("path")
    with scratch_scope():
        training_df = labeled.selectExpr(
            "path", "struct(value, before, after) AS candidate", "is_secret AS label"
        )
        sample = materialize_and_cleanup(
            training_df.orderBy(F.xxhash64("candidate", "path")).limit(max_examples)
        )
        model = SecretFilter(
            _build_dictionary(sample.filter(~F.col("label")), dictionary_words),
            Cues.learn(sample, _extract_context_words(candidate)),
            Cues.learn(sample, split_words(path)),
            trees="1D",
        )
        if sample.select("label").distinct().count() < 2:
            return model
        features = bind_once(
            candidate,
            lambda bound_candidate: _build_features(bound_candidate, path, model),
        )
        examples = materialize_and_cleanup(
            sample.select("label", features.alias("features"))
        )
        # With 0/1 labels, regression trees split like classification trees and their leaves hold probabilities.
        forest = RandomForestRegressor(
            numTrees=_NUM_TREES, maxDepth=8, minInstancesPerNode=3, seed=0
        )
        return model._replace(trees=f"({fit_trees(forest, examples)}) / {_NUM_TREES}")


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | None = None,
    cutoff: float = 0.5,
) -> DataFrame:
    """Add `n_candidates` and `findings`, the candidates with probability of at least `cutoff`, in text order.

    Each finding has `start` and `end` (zero-based code point offsets), `detector` and `probability`. The
    secret value is omitted so that results can be shared.
    """
    passthrough = PassthroughColumns(
        docs, "text", path=F.lit(None).cast("string") if path is None else path
    )

    def to_finding_or_null(candidate: Column, probability: Column) -> Column:
        fields = (candidate[name].alias(name) for name in ("start", "end", "detector"))
        return F.when(
            probability >= cutoff, F.struct(*fields, probability.alias("probability"))
        )

    scored = (
        passthrough.rows.withColumn("candidates", find_secret_candidates(F.col("text")))
        .withColumn(
            "features",
            F.transform(
                "candidates",
                lambda candidate: _build_features(candidate, F.col("path"), model),
            ),
        )
        .withColumn("n_candidates", F.size("candidates").cast("long"))
        .withColumn(
            "judged",
            F.zip_with(
                "candidates", tree_sums(model.trees, "features"), to_finding_or_null
            ),
        )
        .withColumn("findings", F.array_compact("judged"))
    )
    return passthrough.restore(scored, "n_candidates", "findings")


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | None = None,
    cutoff: float = 0.5,
) -> DataFrame:
    """Replace each secret detected in `text` with `[SECRET]`."""
    passthrough = PassthroughColumns(
        docs, "text", path=F.lit(None).cast("string") if path is None else path
    )
    redacted = replace_spans(
        F.col("text"), F.col("findings"), lambda _: F.lit("[SECRET]")
    )
    return passthrough.restore(
        scan_secrets(passthrough.rows, model, F.col("path"), cutoff).withColumn(
            "text", redacted
        )
    )


def find_secret_candidates(text: Column) -> Column:
    """Return candidate secrets for review, with `start`, `end`, `value`, `before`, `after` and `detector`."""

    def build_candidate(match: Column, prefix: Column) -> Column:
        value = F.substr(match["value"], F.length(prefix) + 1)
        detector = (
            F.when(_has_known_format(value), "format")
            .when(prefix != "", "assignment")
            .otherwise("string")
        )
        return F.struct(
            (match["start"] + F.length(prefix)).alias("start"),
            match["end"].alias("end"),
            value.alias("value"),
            F.concat(match["before"], prefix).alias("before"),
            match["after"].alias("after"),
            detector.alias("detector"),
        )

    return F.transform(
        matches(text, [Pattern("secret", _DETECTORS)]),
        lambda match: bind_once(
            F.regexp_extract(match["value"], f"^{_ASSIGNMENT}", 0),
            lambda prefix: build_candidate(match, prefix),
        ),
    )


def _has_known_format(value: Column) -> Column:
    return value.rlike(f"^(?:{_KNOWN_FORMAT})")


def _build_dictionary(negative_examples: DataFrame, max_words: int) -> list[str]:
    words = negative_examples.select(
        F.explode(F.array_distinct(split_words(F.col("candidate.value")))).alias("word")
    )
    # Exclude words made only of the letters a-f, which are common in hexadecimal strings.
    word_counts = (
        words.filter(F.length("word").between(3, 20) & F.col("word").rlike("[^a-f]"))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in word_counts.filter("count > 2")
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .collect()
    ]


def _extract_context_words(candidate: Column) -> Column:
    return words_around(candidate, before=3, after=2)


def _build_features(candidate: Column, path: Column, model: SecretFilter) -> Column:
    value = candidate["value"]
    length = F.greatest(F.length(value), F.lit(1))
    char_classes = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
    transitions = (
        "[a-z](?=[A-Z])",
        "[A-Z](?=[a-z])",
        r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
        r"\w(?=\W)|_",
        r"(.)(?=\1)",
    )
    dictionary_pattern = "|".join(sorted(model.dictionary, key=len, reverse=True))
    return feature_array(
        [
            length,
            *(
                F.regexp_count(value, F.lit(pattern)) / length
                for pattern in (*char_classes, *transitions)
            ),
            F.size(F.array_distinct(F.split(value, ""))),
            1
            - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, ""))
            / length,
            _has_known_format(value),
            candidate["before"].rlike(rf"{_ASSIGNMENT}\z"),
            *model.neighbours.counts(_extract_context_words(candidate)),
            *model.paths.counts(split_words(path)),
        ]
    )
