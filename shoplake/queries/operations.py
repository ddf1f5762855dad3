"""Operational queries: dead-letter handling, error reporting and pipeline monitoring."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import dead_letters, errors, monitoring
from shoplake.operators.stacking import union_all
from shoplake.plans import recovery
from shoplake.queries.common import NOW, create_temp_warehouse
from shoplake.schemas import INT, TEXT, columns
from shoplake.sources.feeds import SHOP
from shoplake.sources.inputs import read_input


def count_items(order: dict) -> dict:
    """Example per-record transform: count an order's items, raising ``ValueError`` if the order is invalid."""
    if None in (order["id"], order["customer_id"], order["total_amount"]):
        raise ValueError("validation failed")
    try:
        # Python accepts NaN and Infinity, which are not valid JSON; parse_constant=int rejects them.
        items = json.loads(order["items_json"] or "", parse_constant=int)
    except ValueError:
        items = None
    if not isinstance(items, list):
        raise ValueError("cannot parse items")
    return {"items_count": len(items)}


def process_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``count_items`` on every source order and return both the successful and the dead-lettered records."""
    warehouse = create_temp_warehouse(spark)
    records = read_input(spark, data_dir, "shop_orders")
    step = recovery.ProcessingStep(
        "counted_orders", count_items, columns(items_count=INT), SHOP, "orders"
    )
    recovery.process_records(warehouse, step, records, NOW)
    succeeded_df = (
        step.output(warehouse, records)
        .read()
        .selectExpr("arrival_no", "id", "true AS succeeded", "items_count")
    )
    dlq_df = warehouse.read("dead_letters").withColumn(
        "record", F.from_json("record", "arrival_no bigint, id bigint")
    )
    failed_df = dlq_df.join(
        warehouse.read("errors").select("origin", "category"), "origin"
    )
    return union_all(
        [
            succeeded_df,
            failed_df.selectExpr(
                "record.*", "false AS succeeded", "error_message", "category"
            ),
        ]
    )


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shop's dead-letter backlog by entity and error type."""
    return dead_letters.summarise_backlog(
        read_input(spark, data_dir, "dead_letters"), source_system=SHOP
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a copy of the dead-letter queue once and return the outcome for each record."""
    warehouse = create_temp_warehouse(spark)
    queue = warehouse.table("dead_letters")
    queue.append(
        read_input(spark, data_dir, "dead_letters").withColumn(
            "origin", F.lit(None).cast(TEXT)
        )
    )
    outcomes = recovery.replay_dead_letters(warehouse, SHOP).outcomes
    remaining = queue.read().selectExpr("letter_id", "true AS stored")
    return outcomes.join(remaining, "letter_id", "left").selectExpr(
        "letter_id",
        "entity_type",
        "outcome",
        "attempts",
        "record_id",
        "stored IS NOT NULL AS in_queue",
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a category and severity to each logged error, then store and return the results."""
    warehouse = create_temp_warehouse(spark)
    recovery.log_errors(warehouse, read_input(spark, data_dir, "error_log"))
    return warehouse.read("errors").select(
        "error_id", "logged_at", "error_type", "severity", "category", "operation"
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors in total, per severity and per category."""
    return errors.summarize_errors(read_input(spark, data_dir, "error_log"))


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent errors, oldest first."""
    return errors.get_recent_errors(read_input(spark, data_dir, "error_log"))


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, throughput and memory statistics per endpoint for successful API requests."""
    return monitoring.compute_request_stats(read_input(spark, data_dir, "request_log"))


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit usage per compute resource for the last week."""
    return monitoring.compute_daily_usage(read_input(spark, data_dir, "run_log"), NOW)


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty slowest runs of the last week."""
    return monitoring.get_slowest_runs(read_input(spark, data_dir, "run_log"), NOW)


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings and critical alerts for runs that breached a threshold."""
    return monitoring.build_run_alerts(
        read_input(spark, data_dir, "run_log"),
        read_input(spark, data_dir, "request_log"),
    )
