"""Streaming queries. Each replays an input table in micro-batches until all rows are processed."""

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shoplake.queries.common import NOW, create_temp_warehouse
from shoplake.schemas import INPUT_TABLES
from shoplake.sources.inputs import input_path
from shoplake.streaming.files import replay
from shoplake.streaming.orders import ingest_orders, replicate_orders, summarise_sales
from shoplake.streaming.requests import watch_requests


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into bronze, deduplicated by id, and return the table. Each micro-batch simulates one day."""
    warehouse = create_temp_warehouse(spark)
    batch_times = (NOW + timedelta(days=day) for day in count())
    ingest_orders(
        warehouse,
        _stream(spark, data_dir, "shop_orders"),
        clock=lambda: next(batch_times),
    ).awaitTermination()
    return warehouse.read("bronze_orders").select(
        "id",
        "arrival_no",
        "loaded_at",
        "status",
        "customer_id",
        "created_at",
        "updated_at",
        "total_amount",
    )


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into the daily sales summary and return the table."""
    warehouse = create_temp_warehouse(spark)
    summarise_sales(
        warehouse, _stream(spark, data_dir, "shop_orders")
    ).awaitTermination()
    return warehouse.read("live_sales_summary")


def stream_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream to the orders replica and return the table."""
    warehouse = create_temp_warehouse(spark)
    replicate_orders(
        warehouse, _stream(spark, data_dir, "order_changes")
    ).awaitTermination()
    return warehouse.read("order_replica").drop("operation")


def stream_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and return hourly failure counts with alert levels."""
    warehouse = create_temp_warehouse(spark)
    watch_requests(
        warehouse, _stream(spark, data_dir, "request_log")
    ).awaitTermination()
    return warehouse.read("request_hours")


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, input_path(data_dir, table_name), INPUT_TABLES[table_name])
