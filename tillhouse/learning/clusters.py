"""Behavioural customer clustering, as an alternative to the fixed segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.orders import counted_orders
from tillhouse.models.staging import Source, read_shop
from tillhouse.operators import materialize
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")

_CELLS_PER_STDDEV = 10


def customer_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    clusters: int = 5,
    attempts: int = 3
) -> DataFrame:
    """Return RFM metrics and a k-means `cluster` for each customer with orders as of `settings.today`.

    Metrics are log-transformed and standardized so that neither their units nor a few very large
    accounts dominate the clustering. K-means runs on a fine grid of weighted cells, built in a single
    pass over the customers. It is fitted with `attempts` different seeds, and the lowest-cost model is used.
    """
    orders = counted_orders(read_shop(spark, source), settings).filter(
        F.col("order_date") <= settings.today
    )
    rfm_df = materialize(compute_rfm_metrics(orders, settings))
    log_cols = [F.log1p(metric) for metric in _RFM_COLUMNS]
    row_count, *stats = rfm_df.agg(
        F.count("*"), *(F.array(F.avg(x), F.stddev_pop(x)) for x in log_cols)
    ).first()
    if not row_count:
        return rfm_df.withColumn("cluster", F.lit(0))

    scaled_cols = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_cols, stats)
    ]
    grid_df = materialize(
        rfm_df.groupBy(*(F.floor(x * _CELLS_PER_STDDEV) for x in scaled_cols))
        .agg(
            F.array(*map(F.avg, scaled_cols)).alias("centre"),
            F.count("*").alias("customers"),
        )
        .select("centre", "customers")
    ).withColumn("features", array_to_vector(F.col("centre")))
    estimators = [
        KMeans(
            k=clusters,
            seed=seed,
            tol=0.02,
            weightCol="customers",
            predictionCol="cluster",
        )
        for seed in range(attempts)
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, grid_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        rfm_df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    ).drop("features")
