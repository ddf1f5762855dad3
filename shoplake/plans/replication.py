"""Incremental order replication, using a change data capture (CDC) log or update timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.dedup import first_per_key
from shoplake.operators.incremental import (
    LOG_ORDER,
    ReadPosition,
    filter_changed_since,
    read_position,
    get_after_images,
    store_position,
)
from shoplake.operators.merge import insert_if_absent, upsert_latest
from shoplake.operators.silver import project_to_schema
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.table import Table

CHANGE_LOG_READER = "order_replica"


def seed_replica(
    warehouse: Warehouse, orders: DataFrame, log_position: int, as_of: datetime
) -> int:
    """Bootstrap the replica from a snapshot, one row per ``id``, that covers the log up to ``log_position``."""
    replica = warehouse.table("order_replica")
    null_log_columns = {
        name: F.lit(None).cast(replica.schema[name].dataType) for name in LOG_ORDER
    }
    inserted_count = insert_if_absent(
        replica, project_to_schema(orders, replica.schema, **null_log_columns), "id"
    )
    store_position(
        warehouse.table("read_positions"),
        CHANGE_LOG_READER,
        ReadPosition(last_id=log_position),
        as_of,
    )
    return inserted_count


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> int:
    """Upsert each order's latest insert or update into the replica, ignoring changes older than the stored row."""
    replica = warehouse.table("order_replica")
    return upsert_latest(
        replica,
        get_after_images(changes).selectExpr(*replica.schema.names),
        "id",
        LOG_ORDER,
    )


def apply_change_log(warehouse: Warehouse, changes: DataFrame, as_of: datetime) -> int:
    """Merge the changes after the stored log position, then advance it. Returns the number of rows changed."""
    positions = warehouse.table("read_positions")
    pending_changes = get_after_images(
        changes, after_lsn=read_position(positions, CHANGE_LOG_READER).last_id
    )
    (max_lsn,) = pending_changes.agg(F.max("start_lsn")).first()
    if max_lsn is None:
        return 0
    changed_count = merge_changes(
        warehouse, pending_changes.filter(F.col("start_lsn") <= max_lsn)
    )
    store_position(positions, CHANGE_LOG_READER, ReadPosition(last_id=max_lsn), as_of)
    return changed_count


def copy_changed_records(
    warehouse: Warehouse,
    reader: str,
    records: DataFrame,
    target: Table,
    as_of: datetime,
) -> int:
    """Append the records changed after the reader's stored position, then advance the position."""
    positions = warehouse.table("read_positions")
    changed_records = filter_changed_since(records, read_position(positions, reader))
    (max_position,) = changed_records.agg(F.max(F.struct("updated_at", "id"))).first()
    if max_position is None:
        return 0
    inserted_count = insert_if_absent(
        target,
        first_per_key(changed_records, "arrival_no", ["updated_at"]),
        "arrival_no",
    )
    store_position(positions, reader, ReadPosition(*max_position), as_of)
    return inserted_count
