"""Daily data quality metrics, stored as a time series."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import to_naive_utc
from shoplake.functions.numbers import percentage
from shoplake.operators.silver import project_to_schema
from shoplake.schemas import DATE, LONG, MONEY, TEXT, columns
from shoplake.session import create_literal_df

METRIC_SCHEMA = columns(
    metric_date=DATE,
    metric_name=TEXT,
    order_count=LONG,
    metric_value=MONEY,
    threshold_value=MONEY,
    status=TEXT,
)


def compute_daily_null_rates(
    orders_df: DataFrame,
    column: str,
    metric_name: str,
    start_date: date,
    as_of: datetime,
    threshold: float = 5.0,
) -> DataFrame:
    """Compute the daily percentage of recent orders with a null ``column``, from ``start_date`` to ``as_of``.

    Each day's metric is evaluated at the time of day of ``as_of``, over the orders loaded by then and dated no
    more than 24 hours earlier. Each order therefore contributes to one contiguous date range. Orders are
    aggregated per range and only those totals are exploded into days, so a backfill scans the orders once.
    """
    end_date = to_naive_utc(as_of).date()
    time_of_day = to_naive_utc(as_of) - datetime.combine(end_date, datetime.min.time())
    first_metric_date = F.date_add(
        F.to_date(
            F.col("first_loaded_at") - F.lit(time_of_day + timedelta(microseconds=1))
        ),
        1,
    )
    last_metric_date = F.date_add(
        F.to_date(F.col("order_date") - F.lit(time_of_day)), 1
    )
    date_range = F.greatest(first_metric_date, F.lit(start_date)).alias(
        "first"
    ), F.least(last_metric_date, F.lit(end_date)).alias("last")
    range_counts_df = (
        orders_df.filter(last_metric_date >= start_date)
        .groupBy(*date_range)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col(column).isNull()).alias("nulls"),
        )
    )
    zero_counts_df = create_literal_df(
        orders_df.sparkSession, [(start_date, end_date, 0, 0)], range_counts_df.schema
    )
    daily_counts_df = (
        range_counts_df.unionByName(zero_counts_df)
        .filter(F.col("first") <= F.col("last"))
        .withColumn("metric_date", F.explode(F.sequence("first", "last")))
        .groupBy("metric_date")
        .agg(F.sum("orders").alias("order_count"), F.sum("nulls").alias("nulls"))
    )
    null_rate = percentage(F.col("nulls"), F.col("order_count")).cast(MONEY)
    threshold_value = F.lit(threshold).cast(MONEY)
    return project_to_schema(
        daily_counts_df,
        METRIC_SCHEMA,
        metric_name=F.lit(metric_name),
        metric_value=null_rate,
        threshold_value=threshold_value,
        status=F.when(null_rate > threshold_value, "FAIL").otherwise("PASS"),
    )
