"""PII detection and redaction for email and IP addresses, card numbers and phone numbers.

Strict patterns with checksums produce the *base* spans, which are always included. Looser patterns then generate
overlapping candidates, gradient-boosted trees score each on its format and context words, and those whose
calibrated probability reaches the threshold for their kind are added.

Apart from training, everything is one projection of built-in SQL functions: there is no shuffle, and each row is
scored independently on its full text, regardless of its id. Null and empty texts have no spans. Spans are structs
of `start`, `end` (exclusive) and `kind`, with zero-based code point offsets, sorted by start and then kind.
"""

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    PassthroughColumns,
    select_exact_columns,
    materialize_and_cleanup,
)
from tillhouse.llm.expressions import (
    Pattern,
    bind_once,
    matches,
    replace_spans,
    scan_left,
    total,
)
from tillhouse.llm.trees import Cues, feature_array, fit_trees, tree_sums, words_around
from tillhouse.operators import scratch_scope

PII_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 50_000

# Lookbehinds and possessive quantifiers keep the base patterns linear on long runs without changing the matches.
_BASE_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+"),
)
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Candidate patterns: Unicode or obfuscated email addresses, defanged and IPv6 addresses, card numbers inside
# longer digit sequences, and anything with enough digits to be a phone number.
_AT = r"(?:@| @ | ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_HOST = r"[\p{L}\p{N}-]{1,63}+"
_CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+{_AT}{_HOST}(?:{_DOT}{_HOST}){{1,5}}",
    ),
    Pattern(
        "ip", rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    Pattern(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?<!:)(?!\w)", ":"
    ),
    Pattern(
        "card",
        r"\d(?<!\d{2})\d{3}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,4}|\d{6}\1\d{4,5})(?!\d)",
    ),
    Pattern("phone", r"[+(0-9](?<![\w+(].)(?:[ ()./-]{0,2}[0-9]){6,15}(?!\w)"),
)

# Top-level domains that cover most email addresses.
_COMMON_DOMAINS = (
    "com|org|net|edu|gov|io|info|co|uk|de|fr|es|it|nl|ch|eu|ru|cn|jp|br|in"
)


class PiiModel(NamedTuple):
    """Boosted trees as SQL, a linear calibration from their raw score to log-odds, and per-kind thresholds."""

    cues: Cues
    trees: str
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_pii(
    labelled: DataFrame, *, precision: float = 0.98, max_examples: int = MAX_EXAMPLES
) -> PiiModel:
    """Train on rows of `text` with all their ground-truth `spans`. A candidate is positive if it matches one exactly.

    A quarter of the candidates is held out to calibrate the raw score (Platt, 1999) and to select, per kind, the
    lowest threshold of at least 0.5 that reaches the target precision. No spans are added for a kind that never
    reaches it, or for any kind unless both splits contain positive and negative candidates.

    Args:
        max_examples: Maximum number of candidates to learn from, sampled by hash.
    """
    candidate = F.col("candidate")
    is_positive = F.exists(
        "spans", lambda span: _normalize_span(span) == _normalize_span(candidate)
    )
    with scratch_scope():
        texts = select_exact_columns(labelled, "text", "spans")
        candidates = texts.withColumn(
            "candidate", F.explode(matches(F.col("text"), _CANDIDATE_PATTERNS))
        )
        labelled_candidates = candidates.select(
            "candidate", F.coalesce(is_positive, F.lit(False)).alias("label")
        )
        sample = materialize_and_cleanup(
            labelled_candidates.orderBy(F.xxhash64("candidate")).limit(max_examples)
        )
        is_holdout = F.pmod(F.hash("candidate"), 4) == 0
        cues = Cues.learn(sample.filter(~is_holdout), _extract_context_words(candidate))
        examples = materialize_and_cleanup(
            sample.withColumn(
                "features",
                bind_once(candidate, lambda bound: _build_features(bound, cues)),
            )
        )
        if examples.select(is_holdout, "label").distinct().count() < 4:
            return PiiModel(cues, "0D", 0.0, 0.0, {})

        classifier = GBTClassifier(
            maxIter=16, maxDepth=5, stepSize=0.4, minInstancesPerNode=4, seed=0
        )
        trees = fit_trees(classifier, examples.filter(~is_holdout))
        holdout = examples.filter(is_holdout).withColumn(
            "features", F.array("features")
        )
        raw_scores = materialize_and_cleanup(
            holdout.select(
                "candidate.kind", "label", tree_sums(trees, "features")[0].alias("sum")
            )
        )
        model = PiiModel(cues, trees, *_fit_calibration(raw_scores), {})
        calibrated = raw_scores.withColumn(
            "p", _calibrated_probability(F.col("sum"), model)
        )
        return model._replace(thresholds=_select_thresholds(calibrated, precision))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `base_spans` and `spans`. The latter also includes selected candidates not contained in another span."""
    passthrough = PassthroughColumns(docs, "text")
    thresholds = F.create_map(
        *(
            F.lit(part)
            for kind in PII_KINDS
            for part in (kind, model.thresholds.get(kind, 2.0))
        )
    )

    def apply_threshold(candidate: Column, raw_score: Column) -> Column:
        return F.when(
            _calibrated_probability(raw_score, model) >= thresholds[candidate["kind"]],
            _normalize_span(candidate),
        )

    annotated = (
        passthrough.rows.withColumn("base_spans", base_spans(F.col("text")))
        .withColumn("candidates", matches(F.col("text"), _CANDIDATE_PATTERNS))
        .withColumn(
            "features",
            F.transform(
                "candidates", lambda candidate: _build_features(candidate, model.cues)
            ),
        )
        .withColumn(
            "selected",
            F.zip_with(
                "candidates", tree_sums(model.trees, "features"), apply_threshold
            ),
        )
        .withColumn(
            "spans",
            _sort_spans(
                _add_outermost_spans(F.col("base_spans"), F.array_compact("selected"))
            ),
        )
    )
    return passthrough.restore(annotated, "base_spans", "spans")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, e.g. `[EMAIL]`. Overlapping spans are merged."""
    passthrough = PassthroughColumns(docs, "text")
    redacted = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return passthrough.restore(
        find_pii(passthrough.rows, model).withColumn("text", redacted)
    )


def base_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each kind's strict pattern that pass its validation."""

    def is_valid(match: Column) -> Column:
        value = match["value"]
        digit_count = F.length(_extract_digits(match["value"]))
        return (
            F.when(match["kind"] == "ip", _has_four_octets(value))
            .when(
                match["kind"] == "card",
                digit_count.between(14, 19) & passes_luhn(value),
            )
            .when(match["kind"] == "phone", digit_count.between(10, 15))
            .otherwise(True)
        )

    return _sort_spans(
        F.transform(F.filter(matches(text, _BASE_PATTERNS), is_valid), _normalize_span)
    )


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by card numbers."""
    weighted = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return total(weighted) % 10 == 0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_four_octets(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:[^0-9]+{_OCTET}){{3}}$")


def _normalize_span(span: Column) -> Column:
    return F.struct(
        *(span[name].cast("int").alias(name) for name in ("start", "end")),
        span["kind"].alias("kind"),
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _add_outermost_spans(base: Column, selected: Column) -> Column:
    """Return all base spans, plus the selected spans that are not contained in another span."""

    def with_sort_keys(spans: Column, optional: bool) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                F.lit(optional).alias("optional"),
                span.alias("span"),
            ),
        )

    def drop_nested(entries: Column, max_ends: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["optional"] | (entry["span"]["end"] > max_ends[i]),
        )["span"]

    return bind_once(
        F.sort_array(
            F.concat(with_sort_keys(base, False), with_sort_keys(selected, True))
        ),
        lambda entries: bind_once(
            scan_left(entries["span"]["end"], F.greatest),
            lambda max_ends: drop_nested(entries, max_ends),
        ),
    )


def _extract_context_words(candidate: Column) -> Column:
    """Return the three words before a candidate and the one after, each prefixed with the candidate's kind."""
    context_words = words_around(candidate, before=3, after=1)
    return F.transform(
        context_words, lambda word: F.concat_ws(" ", candidate["kind"], word)
    )


def _build_features(candidate: Column, cues: Cues) -> Column:
    value = candidate["value"]
    count_patterns = (
        "[0-9]",
        r"\p{L}",
        "[0-9]+",
        r"\.",
        "-",
        " ",
        "/",
        ":",
        r"[\[({]",
        "@",
    )
    format_patterns = (
        r"^\+",
        "^0",
        "^[3-6]",
        "::",
        rf"(?i)\W(?:{_COMMON_DOMAINS})$",
        r"^(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}[./-][0-9]{2,4})(?![0-9])",
        r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})+$",
        r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    )
    return feature_array(
        [
            *(candidate["kind"] == kind for kind in PII_KINDS),
            F.length(value),
            *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
            *(value.rlike(pattern) for pattern in format_patterns),
            (F.length(_extract_digits(value)) >= 13) & passes_luhn(value),
            _has_four_octets(value),
            candidate["before"].rlike(r"\S\z"),
            candidate["after"].rlike(r"^[ .,:/-]?[0-9]"),
            *cues.counts(_extract_context_words(candidate)),
        ]
    )


def _calibrated_probability(raw_score: Column, model: PiiModel) -> Column:
    return 1 / (1 + F.exp(-(model.slope * raw_score + model.intercept)))


def _fit_calibration(raw_scores: DataFrame) -> tuple[float, float]:
    examples = raw_scores.select(
        array_to_vector(F.array("sum")).alias("features"), F.col("label").cast("double")
    )
    calibrator = LogisticRegression(regParam=1e-4, maxIter=20, tol=1e-3).fit(examples)
    return float(calibrator.coefficients[0]), calibrator.intercept


def _select_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Set each kind's threshold midway between the lowest score meeting `precision` and the next lower, floored at 0.5."""
    score_window = Window.partitionBy("kind").orderBy(F.desc("p"))
    min_passing_score = F.min(F.when(F.col("precision") >= precision, F.col("p"))).over(
        Window.partitionBy("kind")
    )
    ranked = scored.withColumn(
        "precision", F.avg(F.col("label").cast("double")).over(score_window)
    )
    next_lower_score = F.zeroifnull(
        F.max(F.when(F.col("p") < F.col("lowest"), F.col("p")))
    )
    bounds = (
        ranked.withColumn("lowest", min_passing_score)
        .dropna()
        .groupBy("kind", "lowest")
        .agg(next_lower_score)
    )
    return {
        kind: max((upper + lower) / 2, 0.5) for kind, upper, lower in bounds.collect()
    }
