"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import days_until
from shoplake.schemas import INT, MONEY_TOTAL
from shoplake.session import run_concurrently
from shoplake.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "total_spent")

log = logging.getLogger(__name__)


def compute_rfm(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's recency in days, order count and subtotal spend from orders before ``as_of_date``."""
    past_orders = orders.filter(
        F.col("customer_id").isNotNull() & (F.to_date("order_date") < as_of_date)
    )
    return past_orders.groupBy("customer_id").agg(
        days_until(as_of_date, F.max("order_date")).alias("recency_days"),
        F.count("*").alias("order_count"),
        F.coalesce(F.sum("subtotal_amount"), F.lit(0))
        .cast(MONEY_TOTAL)
        .alias("total_spent"),
    )


def segment_customers(
    orders: DataFrame, as_of_date: date, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return the ``compute_rfm`` metrics with a k-means ``segment_no``; segment 1 has the highest spend.

    Features are log-transformed and standardised so that a few outliers do not dominate the clustering.
    K-means can converge to a poor local optimum, so the best of ``num_runs`` runs is used.
    """
    rfm_df = materialize(compute_rfm(orders, as_of_date))
    points = rfm_df.withColumn("point", _standardise_features(rfm_df))
    centroids = sorted(
        _fit_centroids(points, num_segments, num_runs),
        key=lambda c: c[::-1],
        reverse=True,
    )
    if not centroids:
        return rfm_df.withColumn("segment_no", F.lit(None).cast(INT))
    distances = F.array(
        *(_squared_distance(F.col("point"), centroid) for centroid in centroids)
    )
    return points.withColumn(
        "segment_no", F.array_position(distances, F.array_min(distances)).cast(INT)
    ).drop("point")


def _standardise_features(rfm_df: DataFrame) -> Column:
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = rfm_df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    return F.array(
        *(
            (col - mean) / stddev if stddev else F.lit(0.0)
            for col, (mean, stddev) in zip(log_cols, stats)
        )
    )


def _fit_centroids(points: DataFrame, k: int, num_runs: int) -> list[list[float]]:
    """Return the k-means centroids, or the distinct points if there are at most ``k`` of them."""
    distinct = [row.point for row in points.select("point").distinct().take(k + 1)]
    if len(distinct) <= k:
        log.warning(
            "only %d distinct customers by their features, so each kind is a segment of its own",
            len(distinct),
        )
        return distinct
    features = points.select(array_to_vector(F.col("point")).alias("features"))
    jobs = {
        seed: partial(KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit, features)
        for seed in range(num_runs)
    }
    best_model = min(
        run_concurrently(points.sparkSession, jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _squared_distance(point: Column, centroid: list[float]) -> Column:
    return sum(
        (point[axis] - coordinate) ** 2 for axis, coordinate in enumerate(centroid)
    )
