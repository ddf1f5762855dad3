"""Streaming jobs for order ingestion, sales aggregation and change data capture (CDC)."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.dates import (
    is_date_in,
    month_key_of,
    timestamp_ntz_literal,
    utc_now,
)
from shoplake.functions.text import trim_upper
from shoplake.operators.bronze import records_from_deliveries, get_rejected_records
from shoplake.operators.dead_letters import file_dead_letters
from shoplake.operators.joins import filter_new_rows, anti_join
from shoplake.operators.marts import sales_summary
from shoplake.operators.merge import prune_by_keys, reload_dates, upsert_earliest
from shoplake.operators.silver import project_to_schema
from shoplake.plans.replication import merge_changes
from shoplake.plans.warehouse import Warehouse
from shoplake.session import run_concurrently
from shoplake.sources.table import get_archive_table
from shoplake.streaming.files import for_each_batch

DELIVERY_ORDER = ("loaded_at", "arrival_no")


def ingest_orders(
    warehouse: Warehouse,
    delivered: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Ingest the earliest record of each order into bronze, routing rows without an id to the dead-letter table.

    In-order rows are simply appended. An earlier record that arrives out of order replaces the stored one,
    unless that one has been archived: archived orders are immutable.
    """

    def ingest_batch(batch: DataFrame) -> None:
        now = clock()
        bronze_table = warehouse.table("bronze_orders")
        records_df = records_from_deliveries(batch)
        orders_df = project_to_schema(
            records_df, bronze_table.schema, landed_at=timestamp_ntz_literal(now)
        )
        if (archive_table := get_archive_table(bronze_table)).partitions():
            orders_df = anti_join(
                orders_df,
                prune_by_keys(archive_table.read(), orders_df.select("id")),
                "id",
            )
        rejected_df = get_rejected_records(records_df, "orders")
        jobs = {
            "bronze": partial(
                upsert_earliest, bronze_table, orders_df, "id", DELIVERY_ORDER
            ),
            "rejects": partial(
                file_dead_letters, warehouse.table("dead_letters"), rejected_df, now
            ),
        }
        run_concurrently(batch.sparkSession, jobs)

    return for_each_batch(warehouse, "order_ingest", delivered, ingest_batch, every)


def summarise_sales(
    warehouse: Warehouse, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``live_sales_summary``. A late-arriving order updates the summary for its order date."""
    sales_df = project_to_schema(
        delivered,
        warehouse.table("streamed_sales").schema,
        order_id="id",
        order_date=F.to_date("created_at"),
        order_status=trim_upper("status"),
    )
    return for_each_batch(
        warehouse, "sales_summary", sales_df, partial(add_sales, warehouse), every
    )


def add_sales(warehouse: Warehouse, batch: DataFrame) -> None:
    """Recompute the summary for the dates affected by a batch of sales, then upsert the batch.

    The summary must be written first. The upsert overwrites a replaced order's previous date, so a batch
    retried after a failure could no longer correct the summary for that date.
    """
    sales_table = warehouse.table("streamed_sales")
    summary_table = warehouse.table("live_sales_summary")

    def refresh_summary(new_df: DataFrame, replaced_df: DataFrame) -> None:
        affected_dates = [
            day
            for (day,) in new_df.unionByName(replaced_df)
            .select("order_date")
            .dropna()
            .distinct()
            .collect()
        ]
        unchanged_df = filter_new_rows(
            sales_table.read(map(month_key_of, affected_dates)).filter(
                is_date_in("order_date", affected_dates)
            ),
            replaced_df,
            "order_id",
        )
        reload_dates(
            summary_table,
            sales_summary(unchanged_df.unionByName(new_df)),
            "summary_date",
            affected_dates,
        )

    upsert_earliest(
        sales_table, batch, "order_id", DELIVERY_ORDER, before_write=refresh_summary
    )


def replicate_orders(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a CDC stream into ``order_replica``, keeping the latest insert or update for each order."""
    return for_each_batch(
        warehouse, "order_replica", changes, partial(merge_changes, warehouse), every
    )
