"""Maintain SCD Type 2 history for customer names, customer emails and product prices."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.json_values import record_json
from shoplake.functions.text import full_name, trim_lower
from shoplake.operators.bronze import ARRIVAL_SCHEMA
from shoplake.operators.dead_letters import file_dead_letters
from shoplake.operators.history import merge_history
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.feeds import SHOP


@dataclass(frozen=True)
class HistoryConfig:
    """A history table's keys, attribute expressions and the tracked columns whose changes create a new version."""

    table: str
    key: str
    surrogate_key: str
    attributes: Callable[[], list[Column]]
    tracked: tuple[str, ...]

    def changes(self, records: DataFrame) -> DataFrame:
        """Convert bronze records to change records for this history table."""
        with_position_df = (
            records
            if "position" in records.columns
            else records.withColumn("position", F.lit(0))
        )
        return with_position_df.select(
            F.col("id").alias(self.key),
            *self.attributes(),
            F.col("updated_at").alias("effective_date"),
            F.struct(*ARRIVAL_SCHEMA.names).alias("arrival"),
        )


def _customer_attributes() -> list[Column]:
    name = full_name("first_name", "last_name").alias("full_name")
    return [name, trim_lower("email").alias("email"), F.col("city")]


def _product_attributes() -> list[Column]:
    renamed_columns = [
        F.col("name").alias("product_name"),
        F.col("price").alias("regular_price"),
    ]
    return [*renamed_columns, F.col("sale_price"), F.col("cost_price")]


CUSTOMER_HISTORY = HistoryConfig(
    "customer_history",
    "customer_id",
    "customer_key",
    _customer_attributes,
    ("full_name", "email"),
)

PRODUCT_HISTORY = HistoryConfig(
    "product_history",
    "product_id",
    "product_key",
    _product_attributes,
    ("regular_price", "sale_price", "cost_price"),
)


def update_history(
    warehouse: Warehouse, config: HistoryConfig, records: DataFrame, as_of: datetime
) -> None:
    """Merge a batch of bronze records into a history table. Late-arriving changes go to the dead-letter table."""

    def quarantine_late_changes(late_df: DataFrame) -> None:
        failures_df = late_df.select(
            F.concat_ws(
                "/", *(f"arrival.{name}" for name in ARRIVAL_SCHEMA.names)
            ).alias("origin"),
            F.lit(SHOP).alias("source_system"),
            F.lit(config.table).alias("entity_type"),
            F.lit("OutOfDateChange").alias("error_type"),
            F.lit("validation failed: a later change has already been merged").alias(
                "error_message"
            ),
            record_json("*").alias("record"),
        )
        file_dead_letters(warehouse.table("dead_letters"), failures_df, as_of)

    dimension = warehouse.table(config.table)
    merge_history(
        dimension,
        config.changes(records),
        config.key,
        config.surrogate_key,
        config.tracked,
        quarantine_late_changes,
    )


def record_histories(warehouse: Warehouse, as_of: datetime) -> None:
    """Incrementally merge unprocessed bronze records into the customer and product history tables."""
    for entity, config in (
        ("customers", CUSTOMER_HISTORY),
        ("products", PRODUCT_HISTORY),
    ):
        with warehouse.table(f"bronze_{entity}").unread_by(
            warehouse.table(config.table)
        ) as records:
            update_history(warehouse, config, records, as_of)
