"""Row counts, freshness and health checks of the warehouse layers, for a monitoring dashboard."""

import logging
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoplake.functions.numbers import exact_mean
from shoplake.operators.incremental import read_watermarks
from shoplake.operators.stacking import count_rows_per_table, cross_join_summaries
from shoplake.plans.layers import GOLD_TABLES
from shoplake.plans.warehouse import Warehouse
from shoplake.schemas import ENTITIES, LONG, MONEY_TOTAL, TEXT, TIME, columns
from shoplake.session import run_concurrently, create_literal_df
from shoplake.sources.table import Table

Result = TypeVar("Result")

HEALTHY = "healthy"
NO_DATA = "no_data"
WARNING = "warning"
UNHEALTHY = "unhealthy"

LAYER_TABLES = {
    **{("bronze", entity): f"bronze_{entity}" for entity in ENTITIES},
    **{("silver", entity): f"silver_{entity}" for entity in ENTITIES},
    **{("gold", entity): name for entity, name in GOLD_TABLES.items()},
}

HEALTH_SCHEMA = columns(
    layer=TEXT,
    entity_name=TEXT,
    record_count=LONG,
    last_load=TIME,
    watermark=TIME,
    status=TEXT,
    overall_status=TEXT,
)

log = logging.getLogger(__name__)


def compute_warehouse_stats(warehouse: Warehouse) -> DataFrame:
    """Return one row with each layer table's row count and the sum and mean of order subtotals."""
    tables = {
        f"gold_{name}" if layer == "gold" else name: warehouse.read(name)
        for (layer, _), name in LAYER_TABLES.items()
    }
    row_counts_df = (
        count_rows_per_table(tables, "table")
        .groupBy()
        .pivot("table", list(tables))
        .sum("row_count")
    )
    sales_df = tables["silver_orders"].agg(
        F.coalesce(F.sum("subtotal_amount"), F.lit(0))
        .cast(MONEY_TOTAL)
        .alias("total_sales"),
        F.coalesce(exact_mean("subtotal_amount"), F.lit(0.0)).alias("avg_order_value"),
    )
    return cross_join_summaries(row_counts_df, sales_df)


def get_layer_freshness(warehouse: Warehouse) -> DataFrame:
    """Return each layer's order count and the time of the last run that added orders."""
    timestamp_columns = {
        "bronze": "landed_at",
        "silver": "processed_at",
        "gold": "loaded_at",
    }
    layer_dfs = {
        layer: warehouse.read(LAYER_TABLES[layer, "orders"]).select(
            F.col(column).alias("run_at")
        )
        for layer, column in timestamp_columns.items()
    }
    return count_rows_per_table(
        layer_dfs, "layer", F.max("run_at").alias("last_run"), using=["run_at"]
    )


def check_warehouse_health(warehouse: Warehouse) -> DataFrame:
    """Return each layer table's row count, last load time, watermark and status.

    The worst table status determines the overall status. A missing or unreadable table is reported as
    unhealthy and does not abort the check.
    """
    probes = {
        (layer, entity): partial(_get_count_and_last_load, warehouse.table(name), layer)
        for (layer, entity), name in LAYER_TABLES.items()
    }
    table_stats = run_concurrently(
        warehouse.spark,
        {key: partial(_try_read, probe) for key, probe in probes.items()},
    )
    watermarks = (
        _try_read(partial(read_watermarks, warehouse.table("watermarks"))) or {}
    )
    statuses = {
        key: UNHEALTHY if stats is None else HEALTHY if stats[0] else NO_DATA
        for key, stats in table_stats.items()
    }
    overall_status = (
        UNHEALTHY
        if UNHEALTHY in statuses.values()
        else WARNING if NO_DATA in statuses.values() else HEALTHY
    )
    rows = [
        (
            layer,
            entity,
            *(stats or (None, None)),
            watermarks.get(entity),
            statuses[layer, entity],
            overall_status,
        )
        for (layer, entity), stats in table_stats.items()
    ]
    return create_literal_df(warehouse.spark, rows, HEALTH_SCHEMA)


def _get_count_and_last_load(table: Table, layer: str) -> Row:
    if not table.exists():
        raise FileNotFoundError(table.path)
    return (
        table.read()
        .agg(
            F.count("*"), F.max("loaded_at" if layer == "bronze" else "first_loaded_at")
        )
        .first()
    )


def _try_read(read: Callable[[], Result]) -> Result | None:
    try:
        return read()
    except (OSError, PySparkException, Py4JJavaError) as error:
        log.warning("health check could not read a table: %.300s", error)
        return None
