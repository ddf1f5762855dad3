"""Customer and order analytics: identity resolution, segmentation, propensity scoring and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.learning import anomalies, repeat_purchase, segments
from shoplake.operators.identity import build_identity_groups
from shoplake.queries.common import LAST_QUARTER, NOW, customers, orders


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer accounts that are linked by shared emails or mobile numbers."""
    return build_identity_groups(customers(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(orders(spark, data_dir), NOW.date())


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the last quarter, using only earlier data."""
    return repeat_purchase.score_repeat_purchases(
        orders(spark, data_dir), LAST_QUARTER.date()
    )


def order_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order, with a reason for those flagged for review."""
    return anomalies.score_orders(orders(spark, data_dir))
