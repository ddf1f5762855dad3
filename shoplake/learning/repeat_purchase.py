"""Predict each customer's repeat purchase probability."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize

QUARTER_DAYS = 92

FEATURES = ("past_orders", "recency_days", "tenure_days", "recent_orders")

log = logging.getLogger(__name__)


def build_customer_snapshots(
    orders_df: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features per customer and cutoff, labelled by whether an order followed within the horizon."""
    valid_orders_df = orders_df.dropna(subset=["customer_id", "order_date"])
    order_cutoffs_df = valid_orders_df.select(
        "customer_id", "order_date", F.explode(F.lit(cutoffs)).alias("cutoff")
    )
    days_before_cutoff = F.datediff("cutoff", F.to_date("order_date"))
    past_order_age = F.when(days_before_cutoff > 0, days_before_cutoff)
    snapshots_df = order_cutoffs_df.groupBy("customer_id", "cutoff").agg(
        F.count(past_order_age).alias("past_orders"),
        F.min(past_order_age).alias("recency_days"),
        F.max(past_order_age).alias("tenure_days"),
        F.count_if(past_order_age <= horizon_days).alias("recent_orders"),
        F.some(days_before_cutoff.between(1 - horizon_days, 0)).alias("ordered_again"),
    )
    return snapshots_df.filter(F.col("past_orders") > 0)


def score_repeat_purchases(
    orders_df: DataFrame,
    cutoff: date,
    horizon_days: int = QUARTER_DAYS,
    training_periods: int = 3,
) -> DataFrame:
    """Predict each customer's probability of ordering within ``horizon_days`` from ``cutoff``.

    A logistic regression is trained on periods that ended before the cutoff, so later orders cannot leak
    into the scores. ``ordered_again`` is the ground-truth label, included for model evaluation.
    """
    cutoffs = [
        cutoff - timedelta(days=horizon_days * period)
        for period in range(training_periods + 1)
    ]
    snapshots_df = materialize(
        build_customer_snapshots(orders_df, cutoffs, horizon_days)
    )
    training_df = snapshots_df.filter(F.col("cutoff") < cutoff)
    scoring_df = snapshots_df.filter(F.col("cutoff") == cutoff)
    if training_df.select("ordered_again").distinct().count() == 2:
        score = _fit_probability_expr(training_df)
    else:
        log.warning(
            "the history shows only one outcome, so scores follow each customer's own rate and no model"
        )
        score = _baseline_probability(horizon_days)
    return scoring_df.select(
        "customer_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        score.alias("score"),
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring tasks do not need the model object."""
    features = [F.log1p(name) for name in FEATURES]
    examples_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(examples_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _baseline_probability(horizon_days: int) -> Column:
    """Return a Poisson estimate from each customer's historical order rate, used when no model can be trained."""
    expected_orders = (
        F.col("past_orders") * horizon_days / (F.col("tenure_days") + horizon_days)
    )
    return 1 - F.exp(-expected_orders)
