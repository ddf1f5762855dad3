"""Order anomaly detection using robust z-scores.

Each order is represented by a small set of features. Each feature's baseline is its median and its lower and
upper spread, estimated from all orders using quantiles that are robust to outliers. An order's anomaly score
is the largest absolute deviation of any feature from its median, in units of that spread.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numbers import ratio
from shoplake.functions.text import trim_upper
from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize

# Minimum spread per feature, so rounding noise in near-constant features is not flagged as anomalous.
MIN_SPREADS = {
    "order_value": 0.25,
    "item_count": 0.25,
    "shipping_cost": 1.0,
    "discount_rate": 0.05,
    "tax_rate": 0.01,
    "total_unexplained": 0.1,
    "subtotal_unexplained": 0.1,
    "age_when_loaded": 0.02,
}

# Spread is estimated from the distance between the median and the 5th or 95th percentile, which is
# 1.645 standard deviations in a normal distribution.
_QUANTILES = (0.05, 0.5, 0.95)
_Z_SCORE_P95 = 1.645


def extract_order_features(orders_df: DataFrame) -> DataFrame:
    """Build each order's ``traits`` feature map, scaled with asinh (linear near zero, logarithmic in the tails)."""
    net_amount = F.col("subtotal_amount") - F.col("discount_amount")
    items_total = F.aggregate(
        "items", F.lit(0.0), lambda acc, item: acc + item["total"]
    )
    features = {
        "order_value": F.col("total_amount"),
        "item_count": F.col("items_count"),
        "shipping_cost": F.col("shipping_cost"),
        "discount_rate": ratio(F.col("discount_amount"), F.col("subtotal_amount")),
        "tax_rate": ratio(F.col("tax_amount"), net_amount),
        "total_unexplained": F.col("total_amount")
        - net_amount
        - F.col("tax_amount")
        - F.col("shipping_cost"),
        "subtotal_unexplained": F.when(
            F.col("items_count") > 0, F.col("subtotal_amount") - items_total
        ),
        "age_when_loaded": F.datediff("first_loaded_at", "order_date") / 365,
    }
    scaled_features = F.map_from_arrays(
        F.lit(list(features)), F.array(*map(F.asinh, features.values()))
    )
    return orders_df.select(
        "order_id",
        trim_upper("currency").alias("currency"),
        scaled_features.alias("traits"),
    )


def compute_baseline_quantiles(
    features_df: DataFrame, min_orders: int = 200
) -> DataFrame:
    """Compute feature quantiles per currency with at least ``min_orders``, plus a global baseline (null currency).

    Values are binned at a width of 0.01, which limits task memory to a few thousand counts per feature
    and makes the quantiles independent of partitioning.
    """
    values_df = features_df.select(
        "currency", F.explode("traits").alias("trait", "value")
    ).dropna(subset="value")
    histogram_df = values_df.groupBy(
        "currency", "trait", F.rint(F.col("value") * 100).alias("step")
    ).count()
    combined_df = histogram_df.dropna(subset="currency").unionByName(
        histogram_df.withColumn("currency", F.lit(None).cast("string"))
    )
    quantiles_df = combined_df.groupBy("currency", "trait").agg(
        F.percentile(F.col("step") / 100, _QUANTILES, F.col("count")).alias(
            "quantiles"
        ),
        F.sum("count").alias("orders"),
    )
    return (
        quantiles_df.filter(
            F.col("currency").isNull() | (F.col("orders") >= min_orders)
        )
        .groupBy("currency")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trait", "quantiles"))).alias(
                "norms"
            )
        )
    )


def score_orders(orders_df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute each order's ``anomaly_score``. Above ``threshold``, ``reason`` names the highest-scoring feature."""
    features_df = materialize(extract_order_features(orders_df))
    baselines_df = materialize(compute_baseline_quantiles(features_df))
    global_baseline = baselines_df.filter(F.col("currency").isNull()).first()
    fallback_quantiles = global_baseline.norms if global_baseline else {}
    max_deviation = F.greatest(
        *(
            _deviation_score(feature, fallback_quantiles.get(feature))
            for feature in MIN_SPREADS
        )
    )
    scored_df = lookup_join(features_df, baselines_df, "currency").select(
        "order_id", "currency", max_deviation.alias("worst")
    )
    is_anomaly = F.col("worst.score") > threshold
    return scored_df.select(
        "order_id",
        "currency",
        F.col("worst.score").alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, F.col("worst.trait")).alias("reason"),
    )


def _deviation_score(feature: str, fallback_quantiles: list[float] | None) -> Column:
    quantiles = F.coalesce(F.col("norms")[feature], F.lit(fallback_quantiles))
    deviation = F.col("traits")[feature] - quantiles[1]
    spread = (
        F.when(deviation < 0, quantiles[1] - quantiles[0]).otherwise(
            quantiles[2] - quantiles[1]
        )
        / _Z_SCORE_P95
    )
    score = F.coalesce(
        F.abs(deviation) / F.greatest(spread, F.lit(MIN_SPREADS[feature])), F.lit(0.0)
    )
    return F.struct(score.alias("score"), F.lit(feature).alias("trait"))
