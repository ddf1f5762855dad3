"""Audit warehouse tables against constraints that a database would enforce but Parquet cannot."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.stacking import (
    count_rows_per_table,
    union_with_label,
    union_all,
)
from shoplake.plans.warehouse import Warehouse
from shoplake.quality.contracts import CONTRACTS, ERROR, check_contracts
from shoplake.quality.integrity import extract_foreign_keys, find_orphan_keys
from shoplake.quality.rules import DEFAULT_RULES, Rule, check_raw_orders
from shoplake.schemas import ENTITIES

UNIQUE_KEYS = {
    "silver_orders": ("order_id",),
    "silver_customers": ("customer_id",),
    "silver_products": ("product_id",),
    "dim_customers": ("customer_key", "customer_id"),
    "dim_products": ("product_key", "product_id"),
    "fact_orders": ("order_key", "order_id"),
    "fact_order_items": ("order_item_key",),
}

# Child table -> foreign key column -> (parent table, parent column).
FOREIGN_KEYS = {
    "fact_orders": {
        "customer_key": ("dim_customers", "customer_key"),
        "order_date_key": ("dim_date", "date_key"),
        "payment_method_key": ("dim_payment_method", "payment_method_key"),
        "shipping_method_key": ("dim_shipping_method", "shipping_method_key"),
    },
    "fact_order_items": {
        "order_key": ("fact_orders", "order_key"),
        "product_key": ("dim_products", "product_key"),
    },
    "silver_erp_lines": {"order_id": ("silver_erp_orders", "order_id")},
}


def audit_warehouse(
    warehouse: Warehouse, as_of: datetime, rules: Iterable[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the number of ``violations`` for each failing ``check`` and ``subject``.

    Checks bronze against its contracts, raw orders against ``rules``, and silver and gold against key constraints.
    """
    results = {
        "contract": _count_null_violations(warehouse),
        "rule": check_raw_orders(
            warehouse.read("bronze_raw_orders"), as_of, rules
        ).select("rule_name", "violations"),
        "unique_key": _count_duplicate_keys(warehouse),
        "foreign_key": _count_orphan_rows(warehouse),
    }
    renamed_dfs = {
        check: df.toDF("subject", "violations") for check, df in results.items()
    }
    return union_with_label(renamed_dfs, "check").filter(F.col("violations") > 0)


def _count_null_violations(warehouse: Warehouse) -> DataFrame:
    findings_df = union_all(
        check_contracts(
            warehouse.read(f"bronze_{entity}"), {f"bronze_{entity}": CONTRACTS[entity]}
        )
        for entity in ENTITIES
    )
    errors_df = findings_df.filter(F.col("verdict") == ERROR)
    return errors_df.select(
        F.concat_ws(".", "contract_name", "field_name"), "null_count"
    )


def _count_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    duplicate_keys = {
        f"{table}.{key}": warehouse.read(table)
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        for table, keys in UNIQUE_KEYS.items()
        for key in keys
    }
    return count_rows_per_table(duplicate_keys, "subject")


def _count_orphan_rows(warehouse: Warehouse) -> DataFrame:
    foreign_keys_df = union_all(
        extract_foreign_keys(
            warehouse.read(table),
            **{f"{table}.{column}": F.array(column) for column in constraints},
        )
        for table, constraints in FOREIGN_KEYS.items()
    )
    parent_keys = {
        f"{table}.{column}": warehouse.read(parent).select(key)
        for table, constraints in FOREIGN_KEYS.items()
        for column, (parent, key) in constraints.items()
    }
    return (
        find_orphan_keys(foreign_keys_df, parent_keys)
        .groupBy("constraint_name")
        .agg(F.sum("child_rows"))
    )
