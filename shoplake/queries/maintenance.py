"""Table maintenance queries: upserts, backfills, archiving, watermarks and change data capture (CDC)."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import incremental
from shoplake.operators.dedup import last_per_key
from shoplake.operators.merge import reload_dates, upsert_latest
from shoplake.operators.silver import get_earliest_records
from shoplake.operators.stacking import count_rows_per_table, union_with_label
from shoplake.plans import replication, retention
from shoplake.plans.daily_load import load_bronze
from shoplake.plans.landing import select_increment
from shoplake.queries.common import (
    LAST_MONTH,
    MID_YEAR,
    NOW,
    split_into_batches,
    before,
    create_temp_warehouse,
)
from shoplake.session import run_concurrently
from shoplake.sources.inputs import read_deliveries, read_input
from shoplake.sources.scratch import materialize
from shoplake.sources.table import partition_by_month

BACKFILL_DATES = [date(2024, 11, 28) + timedelta(days=offset) for offset in range(5)]

# Read positions of the incremental and CDC readers at the start of the last month.
LAST_ORDER_ID_READ = 4_270_000_000
LAST_LOG_POSITION_APPLIED = 50_000_000_000


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source orders in three batches, keeping each order's latest version and its batch number."""
    versions = read_input(spark, data_dir, "shop_orders").selectExpr(
        "id AS order_id",
        "status",
        "customer_id",
        "created_at AS order_date",
        "total_amount",
        "updated_at",
        "loaded_at",
        "arrival_no",
    )
    batches = [
        batch.withColumn("batch_no", F.lit(batch_no))
        for batch_no, batch in enumerate(
            split_into_batches(versions, MID_YEAR, LAST_MONTH), start=1
        )
    ]
    table = create_temp_warehouse(spark).declare(
        "latest_orders",
        batches[0].schema,
        partition_by_month("order_date", "order_month"),
    )
    for batch in batches:
        upsert_latest(
            table, batch, "order_id", ["updated_at", "loaded_at", "arrival_no"]
        )
    return table.read().drop("loaded_at", "arrival_no")


def reload_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest record per order, then backfill five dates from the most recently ingested records."""
    source_orders = read_input(spark, data_dir, "shop_orders")

    def select_with_reload_flag(df: DataFrame, reloaded: bool) -> DataFrame:
        return df.selectExpr(
            "id AS order_id",
            f"{reloaded} AS reloaded",
            "created_at AS order_date",
            "status",
            "total_amount",
        )

    initial_orders = select_with_reload_flag(
        get_earliest_records(source_orders), reloaded=False
    )
    table = create_temp_warehouse(spark).declare(
        "orders", initial_orders.schema, partition_by_month("order_date", "order_month")
    )
    table.append(initial_orders)
    latest_orders = select_with_reload_flag(
        last_per_key(source_orders, "id", ["loaded_at", "arrival_no"]), reloaded=True
    )
    reload_dates(table, latest_orders, "order_date", BACKFILL_DATES)
    return table.read()


def archive_expired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention policies to copies of the landed orders and dead letters; summarize kept and archived rows."""
    warehouse = create_temp_warehouse(spark)

    def archive_table(name: str, policy: retention.RetentionPolicy) -> DataFrame:
        df = read_input(spark, data_dir, name)
        table = warehouse.declare(
            name, df.schema, partition_by_month(policy.column, "month")
        )
        table.append(df)
        retention.archive_expired(table, policy, NOW)
        time_range_aggs = F.min(policy.column).alias("oldest"), F.max(
            policy.column
        ).alias("newest")
        dfs_by_status = {
            "kept": table.read(),
            "archived": retention.get_archive_table(table).read(),
        }
        return count_rows_per_table(
            dfs_by_status, "place", *time_range_aggs, using=[policy.column]
        )

    policies = {
        "shop_orders": retention.BRONZE_RETENTION,
        "dead_letters": retention.DEAD_LETTER_RETENTION,
    }
    jobs = {
        name: partial(archive_table, name, policy) for name, policy in policies.items()
    }
    return union_with_label(run_concurrently(spark, jobs), "table_name")


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source records into bronze in three batches and return a watermark table snapshot after each."""
    warehouse = create_temp_warehouse(spark)
    load_times = (LAST_MONTH, NOW.replace(hour=0), NOW)
    batches = {
        entity: split_into_batches(df, *load_times[:-1])
        for entity, df in read_deliveries(spark, data_dir).items()
    }
    snapshots = {}
    for index, as_of in enumerate(load_times):
        load_bronze(
            warehouse, {entity: batches[entity][index] for entity in batches}, as_of
        )
        snapshots[index + 1] = materialize(
            warehouse.read("watermarks").drop("created_at", "updated_at")
        )
    return union_with_label(snapshots, "load_no")


def incremental_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next incremental batch, with order and customer watermarks at ``LAST_MONTH`` and none for products."""
    warehouse = create_temp_warehouse(spark)
    incremental.set_watermarks(
        warehouse.table("watermarks"),
        {"orders": LAST_MONTH, "customers": LAST_MONTH},
        NOW,
    )
    increment = union_with_label(
        select_increment(warehouse, read_deliveries(spark, data_dir), NOW),
        "entity_name",
    )
    return increment.select(
        "entity_name", "arrival_no", "id", "updated_at", "window_start"
    ).distinct()


def orders_changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the order versions strictly after a stored ``(updated_at, id)`` read position."""
    warehouse = create_temp_warehouse(spark)
    reader_name = "changed_orders"
    position = incremental.ReadPosition(LAST_MONTH, LAST_ORDER_ID_READ)
    incremental.store_position(
        warehouse.table("read_positions"), reader_name, position, LAST_MONTH
    )
    versions = read_input(spark, data_dir, "shop_orders").select(
        "arrival_no", "id", "updated_at", "status", "customer_id", "total_amount"
    )
    target = warehouse.declare(reader_name, versions.schema)
    replication.copy_changed_records(warehouse, reader_name, versions, target, NOW)
    return target.read()


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a replica from the orders landed before the last month, then apply the subsequent CDC log entries."""
    warehouse = create_temp_warehouse(spark)
    snapshot = get_earliest_records(
        before(read_input(spark, data_dir, "shop_orders"), LAST_MONTH)
    )
    replication.seed_replica(warehouse, snapshot, LAST_LOG_POSITION_APPLIED, LAST_MONTH)
    replication.apply_change_log(
        warehouse, read_input(spark, data_dir, "order_changes"), NOW
    )
    return warehouse.read("order_replica").selectExpr(
        "id",
        "status",
        "customer_id",
        "total_amount",
        "created_at",
        "updated_at",
        "start_lsn AS applied_lsn",
    )
