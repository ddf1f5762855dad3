"""Apply record updates to silver and the star schema, complementing the insert-only daily load.

Rows are updated in place (SCD Type 1) and keep their surrogate keys; ``plans.history`` tracks previous versions.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.bronze import ARRIVAL_SCHEMA
from shoplake.operators.dedup import last_per_key
from shoplake.operators.joins import lookup_join, filter_new_rows, split_by_bloom_filter
from shoplake.operators.merge import (
    STORED_PARTITION_COLUMN,
    delete_keys,
    load_unread,
    prune_by_keys,
    upsert,
)
from shoplake.plans import layers
from shoplake.plans.warehouse import Warehouse
from shoplake.schemas import ENTITIES
from shoplake.session import run_concurrently
from shoplake.sources.scratch import materialized

_UPDATES = "updates"
_DIMENSIONS = ("customers", "products")
_UPDATE_TIME_COLUMNS = {
    "orders": "updated_at",
    "customers": "last_updated",
    "products": "updated_at",
}
# Large columns that silver does not use. Updates drop them to reduce shuffle size.
_BRONZE_ONLY_COLUMNS = {
    "orders": (),
    "customers": ("addresses", "notes"),
    "products": ("images", "categories", "options"),
}


def apply_updates(warehouse: Warehouse, as_of: datetime) -> dict[str, int]:
    """Apply the latest version of each record ingested since the last update. Returns changed row counts by table.

    Versions older than the stored one are ignored. Orders that were loaded before their customer have their
    customer key backfilled.
    """

    def update_entity(entity: str) -> int:
        tables = warehouse.table(f"silver_{entity}"), warehouse.table(f"dim_{entity}")
        return load_unread(
            *tables, partial(_update_dimension, warehouse, entity), _UPDATES
        )

    changed_counts = update_silver(warehouse, as_of)
    layers.load_gold(warehouse, as_of)
    changed_counts |= run_concurrently(
        warehouse.spark,
        {f"dim_{entity}": partial(update_entity, entity) for entity in _DIMENSIONS},
    )
    with warehouse.table("silver_orders").unread_by(
        warehouse.table("fact_orders"), _UPDATES
    ) as orders:
        changed_counts["fact_orders"] = _update_facts(warehouse, orders, as_of)
    if warehouse.table("fact_order_items").exists():
        changed_counts |= layers.load_gold_items(warehouse, as_of)
    return changed_counts


def update_silver(warehouse: Warehouse, as_of: datetime) -> dict[str, int]:
    """Run the silver stage of ``apply_updates``. Ids missing from silver are loaded first, so no version is skipped."""

    def update_entity(entity: str) -> int:
        tables = warehouse.table(f"bronze_{entity}"), warehouse.table(
            f"silver_{entity}"
        )
        return load_unread(
            *tables, partial(_update_silver, warehouse, entity, as_of), _UPDATES
        )

    layers.load_silver(warehouse, as_of)
    return run_concurrently(
        warehouse.spark,
        {f"silver_{entity}": partial(update_entity, entity) for entity in ENTITIES},
    )


def _update_silver(
    warehouse: Warehouse, entity: str, as_of: datetime, landed: DataFrame
) -> int:
    table = warehouse.table(f"silver_{entity}")
    key = layers.BUSINESS_KEYS[entity]

    def delete_item_facts(updated_orders: DataFrame, _: DataFrame) -> None:
        # Orders with no item facts have their items reloaded by this run or the next.
        delete_keys(warehouse.table("fact_order_items"), updated_orders, key)

    stored = table.read().withColumnsRenamed(
        {key: "id", _UPDATE_TIME_COLUMNS[entity]: "stored_update"}
    )
    stored = stored.withColumns(
        {
            "stored_no": F.col("arrival_no"),
            STORED_PARTITION_COLUMN: table.partitioning.value(),
        }
    )
    stored_columns = (
        "stored_update",
        "stored_no",
        "processed_at",
        "first_loaded_at",
        STORED_PARTITION_COLUMN,
    )
    landed = landed.drop("source_system", *_BRONZE_ONLY_COLUMNS[entity])
    with _find_redelivered_keys(landed, stored, "id") as ids:
        latest_records = last_per_key(
            split_by_bloom_filter(landed, ids)[0],
            "id",
            ["updated_at", *ARRIVAL_SCHEMA.names],
        )
        # Break timestamp ties by later arrival, ignoring earlier deliveries that are re-read after a bronze rewrite.
        newer_records = _find_redelivered_rows(
            latest_records, split_by_bloom_filter(stored, ids)[0], "id", *stored_columns
        ).filter(
            "if(updated_at <=> stored_update, arrival_no > stored_no OR landed_at >= processed_at,"
            " stored_update IS NULL OR updated_at > stored_update)"
        )
        with materialized(newer_records) as matches:
            cleaned = layers.ROW_CLEANERS[entity](matches, as_of)
            return upsert(
                table,
                cleaned,
                key,
                delete_item_facts if entity == "orders" else None,
                matches,
            )


def _update_dimension(warehouse: Warehouse, entity: str, members: DataFrame) -> int:
    table = warehouse.table(f"dim_{entity}")
    key = layers.BUSINESS_KEYS[entity]
    attributes = members.drop("processed_at")
    preserved_columns = (
        name for name in table.schema.names if name not in attributes.columns
    )
    with _find_corrections(
        attributes, table.read(), key, *preserved_columns
    ) as updated_members:
        return upsert(table, updated_members, key)


def _update_facts(
    warehouse: Warehouse, silver_orders: DataFrame, as_of: datetime
) -> int:
    table = warehouse.table("fact_orders")
    corrections = _find_corrections(
        silver_orders.drop("items", "notes"), table.read(), "order_id", "order_key"
    )
    with corrections as changed_orders, materialized(changed_orders) as orders:
        updated_facts = layers.order_facts(warehouse, orders, as_of, among=orders)
        keyed_facts = updated_facts.join(orders["order_id", "order_key"], "order_id")
        backfilled_facts = filter_new_rows(
            _resolve_late_arriving_customers(warehouse), orders, "order_id"
        )
        return upsert(table, keyed_facts.unionByName(backfilled_facts), "order_id")


def _resolve_late_arriving_customers(warehouse: Warehouse) -> DataFrame:
    unresolved_facts = warehouse.read("fact_orders").filter(
        "customer_key IS NULL AND customer_id IS NOT NULL"
    )
    customer_keys = warehouse.read("dim_customers").select(
        "customer_id", "customer_key"
    )
    return lookup_join(
        unresolved_facts.drop("customer_key"), customer_keys, "customer_id", "inner"
    )


@contextmanager
def _find_corrections(
    rows: DataFrame, stored: DataFrame, key: str, *carried: str
) -> Iterator[DataFrame]:
    """Yield the result of ``_find_redelivered_rows`` after pruning both sides with a Bloom filter.

    Intended for batches where few rows differ: for most unchanged rows, only the key and arrival number are shuffled.
    """
    with _find_redelivered_keys(rows, stored, key) as keys:
        yield _find_redelivered_rows(
            split_by_bloom_filter(rows, keys)[0],
            split_by_bloom_filter(stored, keys)[0],
            key,
            *carried,
        )


@contextmanager
def _find_redelivered_keys(
    rows: DataFrame, stored: DataFrame, key: str
) -> Iterator[DataFrame]:
    """Yield the keys of the rows whose ``arrival_no`` differs from the stored row's."""
    redelivered = _find_redelivered_rows(
        rows, prune_by_keys(stored, rows.select(key)), key
    )
    with materialized(redelivered.select(key)) as keys:
        yield keys


def _find_redelivered_rows(
    rows: DataFrame, stored: DataFrame, key: str, *carried: str
) -> DataFrame:
    """Return the rows whose ``arrival_no`` differs from the matching stored row's, with that row's ``carried`` columns."""
    stored_arrivals = stored.select(
        key, F.col("arrival_no").alias("_stored_arrival"), *carried
    )
    return (
        rows.join(stored_arrivals, key)
        .filter("arrival_no <> _stored_arrival")
        .drop("_stored_arrival")
    )
