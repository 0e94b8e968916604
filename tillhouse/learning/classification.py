"""Binary classification with logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over `features`.

    Features must be non-null. If either class is missing from the training data, returns the
    Laplace-smoothed positive rate instead.
    """
    row_count, positive_count = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    assembled_df = train_df.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(assembled_df)
    log_odds = sum(
        (
            feature * weight
            for feature, weight in zip(features, model.coefficients.toArray().tolist())
        ),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
