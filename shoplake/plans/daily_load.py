"""The daily load, split into four tasks that a scheduler can run and retry individually.

Unlike ``refresh_warehouse``, it keeps every incoming row in bronze, so later versions of a record stay
available. Tasks share state only through the warehouse tables.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from shoplake.plans.landing import land_deliveries
from shoplake.plans.layers import load_gold, load_silver
from shoplake.plans.warehouse import RowsAdded, Warehouse
from shoplake.quality.reconciliation import check_layers


def run_daily_load(
    warehouse: Warehouse,
    delivered: Mapping[str, DataFrame],
    as_of: datetime,
    hold_watermarks: Collection[str] = (),
) -> RowsAdded:
    """Load bronze, silver and gold, then validate the load."""
    rows_added = load_layers(warehouse, delivered, as_of, hold_watermarks)
    check_load(warehouse)
    return rows_added


def load_layers(
    warehouse: Warehouse,
    delivered: Mapping[str, DataFrame],
    as_of: datetime,
    hold_watermarks: Collection[str] = (),
) -> RowsAdded:
    """Run the bronze, silver and gold tasks in order."""
    bronze_rows_added = load_bronze(warehouse, delivered, as_of, hold_watermarks)
    return (
        bronze_rows_added | load_silver(warehouse, as_of) | load_gold(warehouse, as_of)
    )


def load_bronze(
    warehouse: Warehouse,
    delivered: Mapping[str, DataFrame],
    as_of: datetime,
    hold_watermarks: Collection[str] = (),
) -> RowsAdded:
    """Append incoming rows that have not yet been ingested into bronze."""
    return land_deliveries(
        warehouse, delivered, as_of, every_row=True, hold_watermarks=hold_watermarks
    )


def check_load(warehouse: Warehouse) -> None:
    """Raise if bronze has no orders, or if silver is missing more than 10% of them."""
    order_ids_df = warehouse.read("bronze_orders").select("id").dropna().distinct()
    check_layers(
        {
            "bronze_orders": order_ids_df,
            "silver_orders": warehouse.read("silver_orders"),
        },
        strict=True,
    )
