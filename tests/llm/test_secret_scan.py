"""Tests for secret scanning. All credentials are synthetic, built from seeded random characters."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.secret_scan import (
    find_secret_candidates,
    fit_secret_filter,
    redact_secrets,
    scan_secrets,
)

REVIEWED_FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def findings(seed, count):
    """Yield labeled findings. Each false positive differs from a true secret in only its path, context or value."""
    rng = random.Random(seed)
    placeholder_words = [
        "your",
        "token",
        "here",
        "change",
        "example",
        "value",
        "insert",
    ]
    for _ in range(count):
        random_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        lowercase_token = "".join(
            rng.choices(string.ascii_lowercase, k=rng.randrange(20, 30))
        )
        yield rng.choice(
            [
                ("src/app.py", 'api token = "', random_token, '"', True),
                (
                    "deploy/run.sh",
                    "export password=",
                    rng.choice([random_token, lowercase_token]),
                    "",
                    True,
                ),
                ("tests/fixtures/app.py", 'api token = "', random_token, '"', False),
                ("src/app.py", 'cache key = "', random_token, '"', False),
                (
                    "deploy/run.sh",
                    "export password=",
                    rng.choice(["", "_"]).join(rng.sample(placeholder_words, 4)),
                    "",
                    False,
                ),
            ]
        )


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [
        (None, None, "value", None, False),
        ("a", "b", None, "c", True),
        ("a", "b", "value", "c", None),
    ]
    return fit_secret_filter(
        spark.createDataFrame(
            [*findings(0, 1_000), *rows_with_nulls], REVIEWED_FINDINGS_SCHEMA
        )
    )


def test_each_detector_extracts_only_the_secret_value(spark):
    access_key = "AKIA" + "Q7" * 8
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    text = f'😀 {access_key}, A_VERY_LONG_NAME_OF_A_SECRET = "hunter22" {"ab12" * 8}== short\n{pem_block} token: tiny'
    (candidates,) = (
        create_documents_df(spark, [text])
        .select(find_secret_candidates(F.col("text")))
        .first()
    )
    expected = [
        ("format", access_key),
        ("assignment", "hunter22"),
        ("string", "ab12" * 8 + "=="),
        ("format", pem_block),
    ]
    assert [
        (candidate.detector, candidate.value) for candidate in candidates
    ] == expected
    assert all(
        text[candidate.start : candidate.end] == candidate.value
        and text[: candidate.start].endswith(candidate.before)
        for candidate in candidates
    )


def test_filters_held_out_false_positives_by_path_context_and_dictionary_words(
    spark, model
):
    held_out = list(findings(1, 300))
    docs = create_documents_df(
        spark,
        ["".join(finding[1:4]) for finding in held_out],
        file=[finding[0] for finding in held_out],
    )
    scanned = scan_secrets(docs, model, F.col("file")).orderBy("doc_id").collect()
    assert {row.n_candidates for row in scanned} == {1}
    assert (
        sum(bool(row.findings) == finding[4] for row, finding in zip(scanned, held_out))
        >= 295
    )


def test_redacts_end_of_long_texts_with_edge_case_ids_and_conflicting_columns(
    spark, model
):
    padding = "é plain words " * 100_000
    texts = [
        padding + 'api token = "q8Zr2LmX0vTb7KpW3nYc5Hd1"',
        *EDGE_CASE_TEXTS[:-1],
    ] * 2
    redacted = redact_secrets(
        with_conflicting_columns(create_documents_df(spark, texts, [None, 1] * 8)),
        model,
        F.lit("src/app.py"),
    ).toArrow()
    assert (
        redacted["text"].to_pylist()
        == [padding + 'api token = "[SECRET]"', *EDGE_CASE_TEXTS[:-1]] * 2
    )
    assert_conflicting_columns_preserved(redacted)


def test_untrained_model_reports_every_candidate(spark):
    untrained_model = fit_secret_filter(
        spark.createDataFrame([], REVIEWED_FINDINGS_SCHEMA)
    )
    scanned = scan_secrets(
        create_documents_df(spark, ["password=changeme", "x" * 500_000, None]),
        untrained_model,
    ).orderBy("doc_id")
    assert [
        [(finding.start, finding.end) for finding in row.findings]
        for row in scanned.collect()
    ] == [[(9, 17)], [(0, 500_000)], []]
    assert scan_secrets(create_documents_df(spark, []), untrained_model).count() == 0
