"""Reports and alerts over the loader's run log and request log."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import hour_start, seconds_between, timestamp_ntz_literal
from shoplake.functions.numbers import nan_as_null, ratio
from shoplake.functions.text import contains_any
from shoplake.operators.errors import CATEGORY_KEYWORDS
from shoplake.operators.joins import lookup_join
from shoplake.operators.ordering import get_top_n
from shoplake.schemas import DOUBLE, LONG, TEXT, TIME, columns

REPORTING_PERIOD = timedelta(days=7)

OK = "ok"
WARNING = "warning"
CRITICAL = "critical"

HOURLY_REQUESTS_SCHEMA = columns(
    endpoint=TEXT,
    hour_start=TIME,
    request_count=LONG,
    failed_count=LONG,
    error_rate=DOUBLE,
    alert_level=TEXT,
)


@dataclass(frozen=True)
class AlertThresholds:
    """Alert thresholds for a run. A value equal to its threshold does not trigger an alert.

    ``volume_percent`` is the minimum expected record count, as a percentage of the job's mean per run.
    """

    run_minutes: int = 60
    error_percent: int = 5
    volume_percent: int = 50
    memory_mb: int = 1024
    failed_requests: int = 10


def compute_request_stats(requests: DataFrame) -> DataFrame:
    """Compute duration, throughput and memory statistics for successful requests, per endpoint."""
    metrics_df = requests.filter("success").select(
        "request_id",
        "endpoint",
        "record_count",
        nan_as_null("duration_seconds").alias("duration"),
        nan_as_null("memory_mb").alias("memory_mb"),
    )
    record_count = F.col("record_count")
    duration = F.col("duration")
    throughput = F.when(duration > 0, record_count / duration).when(
        record_count.isNotNull() & (duration <= 0), 0.0
    )
    return (
        metrics_df.distinct()
        .withColumn("throughput", throughput)
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("pages_analyzed"),
            F.sum("record_count").alias("total_records"),
            F.sum("duration").alias("total_duration"),
            F.avg("duration").alias("avg_duration"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
            F.avg("throughput").alias("avg_throughput"),
            F.min("throughput").alias("min_throughput"),
            F.max("throughput").alias("max_throughput"),
            F.avg("memory_mb").alias("avg_memory_mb"),
            F.sum("memory_mb").alias("total_memory_mb"),
        )
    )


def compute_daily_usage(
    runs: DataFrame, as_of: datetime, period: timedelta = REPORTING_PERIOD
) -> DataFrame:
    """Count runs and sum credits per compute resource and run start date."""
    grouped = _filter_started_since(runs, as_of - period).groupBy(
        "warehouse_name", F.to_date("start_time").alias("usage_date")
    )
    return grouped.agg(
        F.count("*").alias("run_count"), F.sum("credits_used").alias("total_credits")
    )


def get_slowest_runs(
    runs: DataFrame,
    as_of: datetime,
    period: timedelta = REPORTING_PERIOD,
    over_seconds: float = 10,
    count: int = 20,
) -> DataFrame:
    """Return the ``count`` slowest recent runs that took longer than ``over_seconds``."""
    durations_df = _filter_started_since(runs, as_of - period).select(
        "run_id",
        "job_name",
        "start_time",
        seconds_between(F.col("start_time"), F.col("end_time")).alias(
            "duration_seconds"
        ),
        "status",
        "records_processed",
    )
    slow_df = durations_df.filter(F.col("duration_seconds") > over_seconds)
    return get_top_n(
        slow_df, count, [F.desc("duration_seconds"), "run_id"], "slow_rank"
    ).select("slow_rank", *durations_df.columns)


def build_run_alerts(
    runs: DataFrame, requests: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return one alert row per run and breached threshold."""
    volume = F.col("records_processed").cast("decimal(19,0)")
    job_totals_df = runs.groupBy("job_name").agg(
        F.sum(volume).alias("job_volume"), F.count(volume).alias("job_runs")
    )
    metrics_df = lookup_join(
        runs.join(_aggregate_requests_per_run(requests), "run_id", "left"),
        job_totals_df,
        "job_name",
    )
    alert_conditions = {
        ("duration", WARNING): seconds_between(F.col("start_time"), F.col("end_time"))
        > limits.run_minutes * 60,
        ("error_rate", WARNING): F.col("failed") * 100
        > F.col("requests") * limits.error_percent,
        ("volume_drop", WARNING): volume * F.col("job_runs") * 100
        < F.col("job_volume") * limits.volume_percent,
        ("memory", WARNING): F.col("peak_memory_mb") > limits.memory_mb,
        ("failed_requests", CRITICAL): F.col("failed") > limits.failed_requests,
        ("authentication", CRITICAL): F.col("refused"),
    }
    alerts = [
        F.struct(
            F.lit(name).alias("alert_name"),
            F.lit(level).alias("alert_level"),
            condition.alias("raised"),
        )
        for (name, level), condition in alert_conditions.items()
    ]
    triggered_df = metrics_df.select(
        "run_id", F.inline(F.array(*alerts)), "job_name"
    ).filter("raised")
    return triggered_df.drop("raised")


def compute_hourly_failures(
    requests: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Count requests and failures and assign an alert level per endpoint and hour. Rows are not deduplicated."""
    hourly_df = requests.groupBy(
        "endpoint", hour_start("requested_at").alias("hour_start")
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(~F.col("success")).alias("failed_count"),
    )
    failed = F.col("failed_count")
    total = F.col("request_count")
    level = F.when(failed > limits.failed_requests, CRITICAL).when(
        failed * 100 > total * limits.error_percent, WARNING
    )
    return hourly_df.withColumns(
        {"error_rate": ratio(failed, total), "alert_level": level.otherwise(OK)}
    )


def _filter_started_since(runs: DataFrame, cutoff: datetime) -> DataFrame:
    return runs.filter(F.col("start_time") >= timestamp_ntz_literal(cutoff))


def _aggregate_requests_per_run(requests: DataFrame) -> DataFrame:
    is_auth_failure = ~F.col("success") & contains_any(
        "error", CATEGORY_KEYWORDS["authentication_error"]
    )
    deduplicated_df = requests.select(
        "request_id",
        "run_id",
        "success",
        nan_as_null("memory_mb").alias("memory_mb"),
        is_auth_failure.alias("refused"),
    ).distinct()
    return deduplicated_df.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("success")).alias("failed"),
        F.max("memory_mb").alias("peak_memory_mb"),
        F.some("refused").alias("refused"),
    )
