"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.pii import PII_KINDS, base_spans, find_pii, fit_pii, redact_pii

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[0], PII_KINDS.index(span[2])))


def generate_annotated_texts(seed, count):
    """Yield (text, spans) examples. The same number format may or may not be PII, depending on the preceding word."""
    rng = random.Random(seed)
    templates = [
        ("phone", ["call", "tel", "ring"], ["###-###-####", "##########"]),
        (None, ["order", "invoice", "part"], ["###-###-####", "##########"]),
        (None, ["call", "on", "order"], ["20##-0#-1#"]),
        ("email", ["to", "by"], ["ann## [at] shop [dot] com", "zoë##@shop.org"]),
        (None, ["to", "by"], ["meet## at noon.Then", "lib@#.#.#"]),
    ]
    for _ in range(count):
        kind, context_words, formats = rng.choice(templates)
        prefix = (
            f"{rng.choice(['😀 Please', 'We', 'Now'])} {rng.choice(context_words)} "
        )
        value = re.sub("#", lambda _: rng.choice("0123456789"), rng.choice(formats))
        yield f"{prefix}{value} today", (
            [(len(prefix), len(prefix) + len(value), kind)] if kind else []
        )


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(
        spark.createDataFrame(
            [
                *generate_annotated_texts(0, 1_200),
                (None, None),
                ("call 555-010-0199", None),
            ],
            ANNOTATED_SCHEMA,
        )
    )


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "0255",
        "256",
        "1.2",
        "55 01",
        "4111111111111111",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)]
        + EDGE_CASE_TEXTS
        + ["a@b.c_d@e.f", "1.2.3.4\n"]
    )
    rows = (
        create_documents_df(spark, texts)
        .select("text", base_spans(F.col("text")))
        .collect()
    )
    assert {span.kind for _, spans in rows for span in spans} == set(PII_KINDS)
    for text, spans in rows:
        assert list(map(tuple, spans)) == reference_base_spans(text), text


def test_classifies_held_out_candidates_by_format_and_context(spark, model):
    texts, expected_spans = zip(*generate_annotated_texts(1, 300))
    rows = (
        find_pii(create_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )
    predicted_spans = [
        [tuple(span) for span in row.spans if span not in row.base_spans]
        for row in rows
    ]
    assert (
        sum(
            actual == expected
            for actual, expected in zip(predicted_spans, expected_spans)
        )
        >= 297
    )
    assert set(model.thresholds) == {"phone", "email"} and all(
        0.5 <= threshold < 1 for threshold in model.thresholds.values()
    )


def test_redaction_includes_base_spans_and_merges_overlaps(spark, model):
    expected_by_text = {
        "😀 order +1 555-010-0199, tel 555-010-0199.": "😀 order [PHONE], tel [PHONE].",
        "to zoë12@shop.org or 1.2.3.4@host.test": "to [EMAIL] or [IP]",
        "4111 1111 1111 1111": "[CARD]",
        "We invoice 555-010-0199 today": "We invoice 555-010-0199 today",
    } | {text: text for text in EDGE_CASE_TEXTS}
    redacted = redact_pii(
        with_conflicting_columns(
            create_documents_df(
                spark, list(expected_by_text) * 2, [None, 1] * len(expected_by_text)
            )
        ),
        model,
    ).toArrow()
    assert redacted["text"].to_pylist() == list(expected_by_text.values()) * 2
    assert_conflicting_columns_preserved(redacted)


def test_handles_long_runs_and_many_matches_without_stack_overflow_or_hanging(
    spark, model
):
    runs = ["a" * 300_000 + " @", "1 " * 20_000, "7" * 300_000, "+1" + "(" * 300_000]
    texts = [*runs, "x@y" + ".z" * 100_000, "é 10.0.0.1, " * 20_000]
    redacted = [
        row.text
        for row in redact_pii(create_documents_df(spark, texts), model).collect()
    ]
    assert [redacted[n] for n in (0, 2, 3, 4, 5)] == [
        runs[0],
        *runs[2:],
        "[EMAIL]",
        "é [IP], " * 20_000,
    ]


def test_untrained_model_finds_only_base_spans(spark):
    untrained_model = fit_pii(spark.createDataFrame([], ANNOTATED_SCHEMA))
    assert (
        redact_pii(
            create_documents_df(spark, ["call 555-010-0199 or a@b.test"]),
            untrained_model,
        )
        .first()
        .text
        == "call 555-010-0199 or [EMAIL]"
    )
    assert find_pii(create_documents_df(spark, []), untrained_model).count() == 0
