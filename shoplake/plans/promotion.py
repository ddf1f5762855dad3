"""Promote bronze records through the plain model's silver and gold layers without cleaning them."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shoplake.operators import plain
from shoplake.operators.merge import insert_if_absent, load_unread
from shoplake.plans.layers import BUSINESS_KEYS
from shoplake.plans.warehouse import RowsAdded, Warehouse
from shoplake.schemas import require_entity
from shoplake.session import run_concurrently


def promote(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], as_of: datetime
) -> RowsAdded:
    """Insert records with new ids into each entity's plain silver table, then into its dimension or fact table."""
    jobs = {
        entity: partial(
            _promote_entity, warehouse, require_entity(entity), bronze[entity], as_of
        )
        for entity in bronze
    }
    return {
        name: count
        for rows_added in run_concurrently(warehouse.spark, jobs).values()
        for name, count in rows_added.items()
    }


def _promote_entity(
    warehouse: Warehouse, entity: str, bronze: DataFrame, as_of: datetime
) -> RowsAdded:
    key = BUSINESS_KEYS[entity]
    silver_name = f"plain_silver_{entity}"
    gold_name = f"plain_gold_{entity}"
    silver = warehouse.table(silver_name)
    gold = warehouse.table(gold_name)
    silver_count = insert_if_absent(silver, plain.to_silver(entity, bronze, as_of), key)
    gold_count = load_unread(
        silver,
        gold,
        lambda df: insert_if_absent(gold, plain.to_gold(entity, df, as_of), key),
    )
    return {silver_name: silver_count, gold_name: gold_count}
