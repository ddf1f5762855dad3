"""Bronze-to-silver and silver-to-gold (star schema) loads. Both are insert-only: existing rows are never updated.

Each table reads only the unprocessed files of its source and compares them only with the target rows that could
match, so the cost of a load scales with the batch size rather than the warehouse size.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import gold, silver
from shoplake.operators.history import get_versions_at
from shoplake.operators.joins import filter_new_rows
from shoplake.operators.merge import (
    BatchKeys,
    anti_join_tables,
    append_with_surrogate_keys,
    broadcast_if_small,
    insert_if_absent,
    load_unread,
    prune_by_keys,
    filter_new_wide_rows,
    split_rivals,
)
from shoplake.plans.warehouse import RowsAdded, Warehouse
from shoplake.schemas import ENTITIES, require_entity
from shoplake.session import run_concurrently
from shoplake.sources.table import Table

BUSINESS_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}
GOLD_TABLES = {
    "customers": "dim_customers",
    "products": "dim_products",
    "orders": "fact_orders",
}
ROW_CLEANERS = {
    "orders": silver.clean_orders,
    "customers": silver.clean_customers,
    "products": silver.clean_products,
}

_CLEANERS = {
    "orders": silver.silver_orders,
    "customers": silver.silver_customers,
    "products": silver.silver_products,
}


def load_silver(warehouse: Warehouse, as_of: datetime) -> RowsAdded:
    """Clean and insert the bronze records whose ids are not yet in silver."""
    jobs = {
        f"silver_{entity}": _build_load_job(
            warehouse,
            f"bronze_{entity}",
            f"silver_{entity}",
            as_of,
            load_silver_table,
            entity,
        )
        for entity in ENTITIES
    }
    return run_concurrently(warehouse.spark, jobs)


def load_gold(warehouse: Warehouse, as_of: datetime) -> RowsAdded:
    """Load the date dimension and the four dimensions sourced from silver, then the order fact table."""
    jobs = {
        "dim_date": partial(load_calendar, warehouse),
        "dim_customers": _build_load_job(
            warehouse,
            "silver_customers",
            "dim_customers",
            as_of,
            load_customer_dimension,
        ),
        "dim_products": _build_load_job(
            warehouse, "silver_products", "dim_products", as_of, load_product_dimension
        ),
    }
    for kind in gold.METHOD_TYPES:
        load_fn = partial(load_method_dimension, kind=kind)
        jobs[f"dim_{kind}_method"] = _build_load_job(
            warehouse, "silver_orders", f"dim_{kind}_method", as_of, load_fn
        )
    load_facts = _build_load_job(
        warehouse, "silver_orders", "fact_orders", as_of, load_order_facts
    )
    return run_concurrently(warehouse.spark, jobs) | {"fact_orders": load_facts()}


def load_gold_items(warehouse: Warehouse, as_of: datetime) -> RowsAdded:
    """Load the item fact table from silver. Raises unless ``load_gold`` has assigned every order a surrogate key."""
    with warehouse.table("silver_orders").unread_by(
        warehouse.table("fact_orders")
    ) as pending_orders:
        if pending_orders.inputFiles():
            raise RuntimeError("load the order fact before the item fact")
    return {
        "fact_order_items": _build_load_job(
            warehouse, "silver_orders", "fact_order_items", as_of, load_item_facts
        )()
    }


def load_silver_table(
    warehouse: Warehouse, entity: str, records: DataFrame, as_of: datetime
) -> int:
    """Clean one entity's bronze records and insert those with new ids."""
    table = warehouse.table(f"silver_{require_entity(entity)}")
    key = BUSINESS_KEYS[entity]
    with split_rivals(records, "id", table, stored_as=key) as (
        unique_records,
        possible_duplicates,
        existing_keys,
    ):
        cleaned = ROW_CLEANERS[entity](
            unique_records.withColumnRenamed("loaded_at", "first_loaded_at"), as_of
        )
        if possible_duplicates is not None:
            cleaned = cleaned.union(
                filter_new_rows(
                    _CLEANERS[entity](possible_duplicates, as_of), existing_keys, key
                )
            )
        return table.append(cleaned)


def load_calendar(
    warehouse: Warehouse,
    first_year: int = gold.FIRST_YEAR,
    last_year: int = gold.LAST_YEAR,
) -> int:
    """Insert the dates in the given year range that are missing from the date dimension."""
    dates = gold.calendar(warehouse.spark, first_year, last_year)
    return insert_if_absent(warehouse.table("dim_date"), dates, "date_key", whole=True)


def extend_calendar(warehouse: Warehouse, orders: DataFrame) -> int:
    """Extend the date dimension by whole years to cover every order date."""
    year = F.year("order_date")
    year_bounds = F.least(F.min(year), F.lit(gold.FIRST_YEAR)), F.greatest(
        F.max(year), F.lit(gold.LAST_YEAR)
    )
    return load_calendar(warehouse, *orders.agg(*year_bounds).first())


def load_customer_dimension(
    warehouse: Warehouse, customers: DataFrame, as_of: datetime
) -> int:
    """Insert the silver customers that have no current dimension row."""
    return _append_dimension_members(
        warehouse.table("dim_customers"),
        customers,
        "customer_id",
        "customer_key",
        as_of,
    )


def load_product_dimension(
    warehouse: Warehouse, products: DataFrame, as_of: datetime
) -> int:
    """Insert the silver products that have no current dimension row."""
    categorised = products.withColumn("category", F.lit(gold.PRODUCT_CATEGORY))
    return _append_dimension_members(
        warehouse.table("dim_products"), categorised, "product_id", "product_key", as_of
    )


def load_method_dimension(
    warehouse: Warehouse, orders: DataFrame, kind: str, as_of: datetime
) -> int:
    """Insert new payment or shipping methods into their dimension."""
    table = warehouse.table(f"dim_{kind}_method")
    methods = gold.build_method_dimension(orders, kind, as_of)
    return insert_if_absent(
        table, methods, f"{kind}_method_name", f"{kind}_method_key", whole=True
    )


def load_order_facts(warehouse: Warehouse, orders: DataFrame, as_of: datetime) -> int:
    """Insert fact rows for new silver orders, looking up surrogate keys in the dimension tables."""
    fact_table = warehouse.table("fact_orders")
    new_orders = (
        filter_new_wide_rows(orders, fact_table.read(), "order_id")
        if fact_table.partitions()
        else orders
    )
    return append_with_surrogate_keys(
        fact_table,
        order_facts(warehouse, new_orders, as_of, among=orders),
        "order_id",
        "order_key",
    )


def order_facts(
    warehouse: Warehouse, orders: DataFrame, as_of: datetime, among: DataFrame
) -> DataFrame:
    """Build fact rows for ``orders``, looking up surrogate keys in the dimension tables.

    ``among`` is a superset of ``orders`` whose customer ids are used to prune the customer dimension.
    """
    customers = _read_referenced_rows(
        warehouse,
        "dim_customers",
        BatchKeys(among.select("customer_id")),
        "fact_orders",
    )
    method_dimensions = (
        warehouse.read(f"dim_{kind}_method") for kind in gold.METHOD_TYPES
    )
    return gold.build_order_facts(orders, customers, *method_dimensions, as_of)


def load_item_facts(warehouse: Warehouse, orders: DataFrame, as_of: datetime) -> int:
    """Insert missing order items, looking up surrogate keys in the order fact table and product dimension.

    The anti-join is at item grain because an interrupted append may have written only some of an order's items.
    """
    item_table = warehouse.table("fact_order_items")
    key = ["order_id", "item_position"]
    order_ids = BatchKeys(orders.select("order_id"))
    product_ids = BatchKeys(gold.explode_order_items(orders).select("product_id"))
    facts = _read_referenced_rows(
        warehouse, "fact_orders", order_ids, "fact_order_items"
    )
    products = _read_referenced_rows(
        warehouse, "dim_products", product_ids, "fact_order_items"
    )
    # If products were already pruned to a small set of ids, broadcast them without an extra count.
    products = (
        F.broadcast(products)
        if item_table.partitions() and product_ids.are_few()
        else broadcast_if_small(products)
    )
    new_items = anti_join_tables(
        gold.build_item_facts(orders, facts, products, as_of),
        key,
        item_table,
        among=order_ids,
    )
    return append_with_surrogate_keys(item_table, new_items, key, "order_item_key")


def _build_load_job(
    warehouse: Warehouse,
    source: str,
    target: str,
    as_of: datetime,
    load_fn: Callable[..., int],
    *load_args: str,
) -> Callable[[], int]:
    tables = warehouse.table(source), warehouse.table(target)
    return partial(
        load_unread, *tables, partial(load_fn, warehouse, *load_args, as_of=as_of)
    )


def _read_referenced_rows(
    warehouse: Warehouse, table_name: str, keys: BatchKeys, fact_name: str
) -> DataFrame:
    """Read a table pruned by the batch's keys, or in full on the initial load of ``fact_name``."""
    return (
        prune_by_keys(warehouse.read(table_name), keys)
        if warehouse.table(fact_name).partitions()
        else warehouse.read(table_name)
    )


def _append_dimension_members(
    dimension: Table, members: DataFrame, key: str, surrogate_key: str, as_of: datetime
) -> int:
    if dimension.partitions():
        members = filter_new_wide_rows(members, get_versions_at(dimension.read()), key)
    return append_with_surrogate_keys(
        dimension, gold.build_initial_versions(members, as_of), key, surrogate_key
    )
