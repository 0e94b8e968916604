import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import read_documents, read_severity_grades
from tillhouse.llm.ordinal import fit_ordinal
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Synthetic test data: nonsense words representing insults of increasing severity.
INSULTS_BY_GRADE = {
    0: [],
    1: ["grumb", "snark"],
    2: ["vexmor", "blight"],
    5: ["skarn", "morgul"],
}


def generate_graded_text(seed, grade):
    rng = random.Random(seed)
    return " ".join(
        [
            generate_text(seed, rng.randrange(30, 90), 300),
            *rng.choices(INSULTS_BY_GRADE[grade] or ["kind"], k=4),
        ]
    )


def grades(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    labels = list(INSULTS_BY_GRADE) * 100
    docs_df = create_documents_df(
        spark,
        [generate_graded_text(n, grade) for n, grade in enumerate(labels)] + [None],
    )
    return fit_toxicity(
        docs_df,
        grades(
            spark,
            [*enumerate(labels), (3, 0), (None, 5), (0, None), (400, 0), (999, 5)],
        ),
    )


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 0.7, 3.5])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.4)
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        *np.nonzero(features), features[features > 0], ranks, 4, l1=0.0, l2=0.0
    )
    assert np.allclose(
        np.concatenate(fitted_params), [*weights, *thresholds], atol=0.15
    )


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    labels = list(INSULTS_BY_GRADE) * 25
    docs_df = create_documents_df(
        spark,
        [generate_graded_text(-1 - n, grade).upper() for n, grade in enumerate(labels)],
    )
    scored_pdf = score_toxicity(docs_df, model).orderBy("doc_id").toPandas()
    assert (
        model.grades.tolist() == list(INSULTS_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert (scored_pdf.grade == labels).mean() > 0.9 and (
        scored_pdf.severity - labels
    ).abs().mean() < 0.2
    assert scored_pdf.toxic.tolist() == [grade > 0 for grade in labels]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_severity_grades(spark, sample_dir)
    is_held_out = F.col("doc_id") % 4 == 0
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.where(~is_held_out))
    ).select("doc_id", "toxic")
    held_out_pdf = scored_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    assert (
        held_out_pdf.toxic[held_out_pdf.grade == 1].mean() > 0.6
        and held_out_pdf.toxic[held_out_pdf.grade == 0].mean() < 0.02
    )


def test_drop_toxic_keeps_edge_cases_and_drops_long_text_with_trailing_insults(
    spark, model
):
    long_text = generate_text(0, 100_000, 300) + " skarn morgul" * 2_000
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text], [None, 1] * 8 + [1]
        )
    )
    filtered_table = drop_toxic(docs_df, model).toArrow()
    assert filtered_table.column_names == docs_df.columns and sorted(
        filtered_table["text"].to_pylist(), key=str
    ) == sorted(EDGE_CASE_TEXTS * 2, key=str)
    assert_conflicting_columns_preserved(filtered_table)
    assert drop_toxic(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "given", [[], [(0, 1), (1, 1)]], ids=["no grades", "one grade"]
)
def test_predicts_non_toxic_when_trained_on_fewer_than_two_classes(spark, given):
    docs_df = create_documents_df(spark, ["skarn", "kind"])
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, grades(spark, given)))
    assert {(row.severity, row.toxic) for row in scored_df.collect()} == {(0, False)}
