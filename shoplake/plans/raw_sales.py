"""Pipeline from raw order JSON to the daily sales summary."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import is_date_in, month_key_of, timestamp_ntz_literal
from shoplake.operators.bronze import to_raw_records, get_rejected_records
from shoplake.operators.dead_letters import file_dead_letters
from shoplake.operators.dedup import first_per_key
from shoplake.operators.marts import sales_summary
from shoplake.operators.merge import insert_if_absent, load_unread
from shoplake.operators.silver import parse_raw_sales
from shoplake.plans.publishing import update_mart
from shoplake.plans.warehouse import Warehouse
from shoplake.quality.reconciliation import check_layers
from shoplake.session import run_concurrently
from shoplake.sources.scratch import materialized


def load_raw_sales(
    warehouse: Warehouse, received: DataFrame, as_of: datetime
) -> list[str]:
    """Ingest raw orders, parse the new ones into silver and refresh the summary for the affected dates.

    Returns the bronze-to-silver reconciliation findings, which are also logged as warnings.
    """
    land_raw_orders(warehouse, received, as_of)
    raw_table = warehouse.table("bronze_raw_orders")
    sales_table = warehouse.table("silver_sales")
    load_unread(
        raw_table,
        sales_table,
        lambda df: insert_if_absent(sales_table, parse_raw_sales(df), "order_id"),
    )
    if stale_dates := _find_stale_dates(warehouse):
        orders = sales_table.read(map(month_key_of, stale_dates)).filter(
            is_date_in("order_date", stale_dates)
        )
        update_mart(warehouse, "raw_sales_summary", sales_summary(orders), as_of)
    return check_layers(
        {"bronze_raw_orders": raw_table.read(), "silver_sales": sales_table.read()}
    )


def land_raw_orders(warehouse: Warehouse, received: DataFrame, as_of: datetime) -> int:
    """Write each raw payload to bronze unchanged, with its order id. Payloads without one go to the dead-letter queue."""
    with materialized(to_raw_records(received, "order_id")) as raw_records:
        accepted = first_per_key(
            raw_records.filter(F.col("order_id").isNotNull()),
            "arrival_no",
            ["extracted_at"],
        )
        timestamped = accepted.withColumn("landed_at", timestamp_ntz_literal(as_of))
        reject_candidates = raw_records.selectExpr(
            "order_id AS id",
            "extracted_at AS loaded_at",
            "arrival_no",
            "source_system",
            "'no readable id' AS problem",
            "raw_data AS received",
        )
        rejects = get_rejected_records(reject_candidates, "raw_orders")
        jobs = {
            "bronze": partial(
                insert_if_absent,
                warehouse.table("bronze_raw_orders"),
                timestamped,
                "arrival_no",
            ),
            "rejects": partial(
                file_dead_letters, warehouse.table("dead_letters"), rejects, as_of
            ),
        }
        return run_concurrently(warehouse.spark, jobs)["bronze"]


def _find_stale_dates(warehouse: Warehouse) -> list[date]:
    """Return the dates whose silver order count differs from the summary. Counts suffice because silver is append-only."""
    sales_by_date = warehouse.read("silver_sales").groupBy(
        F.col("order_date").alias("summary_date")
    )
    daily_counts = sales_by_date.agg(F.count("*").alias("total_orders")).dropna()
    stale_dates = daily_counts.join(
        warehouse.read("raw_sales_summary"), daily_counts.columns, "left_anti"
    )
    return [row.summary_date for row in stale_dates.collect()]
