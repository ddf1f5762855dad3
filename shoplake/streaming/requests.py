"""Streaming monitoring of API request logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.dates import to_date_key, hour_start, is_timestamp_in
from shoplake.operators.dedup import first_per_key
from shoplake.operators.joins import filter_new_rows
from shoplake.operators.merge import prune_by_keys, upsert
from shoplake.operators.monitoring import AlertThresholds, compute_hourly_failures
from shoplake.plans.warehouse import Warehouse
from shoplake.streaming.files import for_each_batch


def watch_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    every: str | None = None,
    limits: AlertThresholds = AlertThresholds(),
) -> StreamingQuery:
    """Incrementally update ``request_hours``: request count, failure count and alert level per endpoint and hour."""
    projected_df = requests.selectExpr(
        *warehouse.table("streamed_requests").schema.names
    )
    return for_each_batch(
        warehouse,
        "request_alerts",
        projected_df,
        partial(add_requests, warehouse, limits=limits),
        every,
    )


def add_requests(
    warehouse: Warehouse, batch: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> None:
    """Deduplicate and append new requests, then recompute the metrics for the hours affected by the batch.

    Duplicates of a request share its timestamp, so only the batch's date partitions are read, regardless of
    table size. The list of hours collected to the driver is bounded by the batch's time range.
    """
    requests_table = warehouse.table("streamed_requests")
    affected_hours = [
        hour
        for (hour,) in batch.select(hour_start("requested_at"))
        .dropna()
        .distinct()
        .collect()
    ]
    date_keys = {to_date_key(hour) for hour in affected_hours}
    existing_df = prune_by_keys(
        requests_table.read(date_keys), batch.select("request_id")
    )
    requests_table.append(
        filter_new_rows(
            first_per_key(batch, "request_id", ["requested_at"]),
            existing_df,
            "request_id",
        )
    )
    affected_df = requests_table.read(date_keys).filter(
        is_timestamp_in(hour_start("requested_at"), affected_hours)
    )
    upsert(
        warehouse.table("request_hours"),
        compute_hourly_failures(affected_df, limits),
        ["hour_start", "endpoint"],
    )
