"""Load the star schema's dimension, fact and SCD Type 2 history tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.gold import METHOD_TYPES
from shoplake.operators.history import as_of_join, filter_in_order_changes
from shoplake.operators.joins import lookup_join
from shoplake.operators.stacking import union_with_label
from shoplake.plans import history, layers
from shoplake.plans.warehouse import Warehouse
from shoplake.queries.common import (
    MID_YEAR,
    NOW,
    START_OF_YEAR,
    split_into_batches,
    before,
    customers,
    format_expiration_date,
    create_temp_warehouse,
    orders,
    products,
)
from shoplake.session import run_concurrently
from shoplake.sources.inputs import read_input
from shoplake.sources.scratch import materialized


def dim_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension as of ``START_OF_YEAR`` and ``NOW``; later customers get higher surrogate keys."""
    warehouse = _load_dimension_in_two_runs(
        layers.load_customer_dimension, customers(spark, data_dir), "registration_date"
    )
    return format_expiration_date(warehouse.read("dim_customers")).select(
        "customer_key",
        "customer_id",
        "full_name",
        "email",
        "mobile",
        "country",
        "city",
        "customer_status",
        "registration_date",
        "effective_date",
        "expiration_date",
        "is_current",
    )


def dim_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension as of ``START_OF_YEAR`` and ``NOW``; later products get higher surrogate keys."""
    warehouse = _load_dimension_in_two_runs(
        layers.load_product_dimension, products(spark, data_dir), "created_at"
    )
    return format_expiration_date(warehouse.read("dim_products")).select(
        "product_key",
        "product_id",
        "product_name",
        "sku",
        "product_type",
        "product_status",
        "regular_price",
        "sale_price",
        "cost_price",
        "category",
        "effective_date",
        "expiration_date",
        "is_current",
    )


def dim_methods_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment and shipping method dimensions as of ``MID_YEAR`` and ``NOW``, and return their union."""
    warehouse = create_temp_warehouse(spark)
    all_orders = orders(spark, data_dir)

    def load_dimension(kind: str) -> DataFrame:
        layers.load_method_dimension(
            warehouse, before(all_orders, MID_YEAR, "first_loaded_at"), kind, MID_YEAR
        )
        layers.load_method_dimension(warehouse, all_orders, kind, NOW)
        return warehouse.read(f"dim_{kind}_method").selectExpr(
            f"{kind}_method_name AS method_name",
            f"{kind}_method_key AS method_key",
            f"{kind}_type AS method_type",
            "is_active",
            "created_at",
        )

    return union_with_label(
        run_concurrently(
            spark, {kind: partial(load_dimension, kind) for kind in METHOD_TYPES}
        ),
        "method_kind",
    )


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return a date dimension that covers all order dates."""
    warehouse = create_temp_warehouse(spark)
    layers.extend_calendar(warehouse, orders(spark, data_dir))
    return warehouse.read("dim_date")


def fact_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, then the order facts, and return the facts with resolved customer IDs and method names."""
    warehouse = create_temp_warehouse(spark)
    with materialized(orders(spark, data_dir).drop("items", "notes")) as all_orders:
        _load_order_facts(warehouse, all_orders, customers(spark, data_dir))
    customer_keys_df = warehouse.read("dim_customers").selectExpr(
        "customer_key", "customer_id AS matched_customer_id"
    )
    return with_method_names(
        warehouse,
        lookup_join(warehouse.read("fact_orders"), customer_keys_df, "customer_key"),
    ).select(
        "order_key",
        "order_id",
        "reference_id",
        "customer_key",
        "matched_customer_id",
        "order_date_key",
        "payment_method_key",
        "payment_method",
        "shipping_method_key",
        "shipping_method",
        "order_status",
        "items_count",
        "subtotal_amount",
        "discount_amount",
        "tax_amount",
        "shipping_cost",
        "total_amount",
        "currency",
        "coupon_code",
        "order_created_at",
        "order_updated_at",
    )


def fact_order_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product and order surrogate keys, then load the order item facts with prorated discount and tax."""
    warehouse = create_temp_warehouse(spark)
    with materialized(orders(spark, data_dir).drop("notes")) as all_orders:
        load_tasks = {
            "products": partial(
                layers.load_product_dimension, warehouse, products(spark, data_dir), NOW
            ),
            "orders": partial(
                _load_order_facts, warehouse, all_orders, customers(spark, data_dir)
            ),
        }
        run_concurrently(spark, load_tasks)
        layers.load_item_facts(warehouse, all_orders, NOW)
    return warehouse.read("fact_order_items").selectExpr(
        "order_item_key",
        "order_key",
        "product_key",
        "order_id",
        "item_position",
        "product_id",
        "product_key IS NOT NULL AS product_known",
        "quantity",
        "unit_price",
        "discount_amount",
        "tax_amount",
        "total_amount",
    )


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches of customer records into an SCD Type 2 history of name and email."""
    return _build_scd2_history(
        history.CUSTOMER_HISTORY, read_input(spark, data_dir, "shop_customers")
    ).select(
        "customer_key",
        "customer_id",
        "effective_date",
        "full_name",
        "email",
        "city",
        "expiration_date",
        "is_current",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches of product records into an SCD Type 2 history of regular, sale and cost prices."""
    return _build_scd2_history(
        history.PRODUCT_HISTORY, read_input(spark, data_dir, "shop_products")
    ).select(
        "product_id",
        "effective_date",
        "product_name",
        "regular_price",
        "sale_price",
        "cost_price",
        "expiration_date",
        "is_current",
    )


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's name and email at order time, using an as-of join."""
    changes_df = history.CUSTOMER_HISTORY.changes(
        read_input(spark, data_dir, "shop_customers")
    ).drop("city")
    orders_df = orders(spark, data_dir).select("order_id", "customer_id", "order_date")
    joined_df = as_of_join(
        orders_df,
        filter_in_order_changes(changes_df, "customer_id").drop("arrival"),
        "customer_id",
        at="order_date",
    )
    has_version = F.col("effective_date").isNotNull()
    return joined_df.select(
        *orders_df.columns, has_version.alias("version_found"), "full_name", "email"
    )


def with_method_names(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Add payment and shipping method names to the order facts by joining on their surrogate keys."""
    for method in (f"{kind}_method" for kind in METHOD_TYPES):
        lookup_df = warehouse.read(f"dim_{method}").selectExpr(
            f"{method}_key", f"{method}_name AS {method}"
        )
        facts_df = lookup_join(facts_df, lookup_df, f"{method}_key")
    return facts_df


def _load_order_facts(
    warehouse: Warehouse, all_orders: DataFrame, all_customers: DataFrame
) -> None:
    dimension_tasks = {
        "calendar": partial(layers.load_calendar, warehouse),
        "customers": partial(
            layers.load_customer_dimension, warehouse, all_customers, NOW
        ),
        **{
            kind: partial(
                layers.load_method_dimension, warehouse, all_orders, kind, NOW
            )
            for kind in METHOD_TYPES
        },
    }
    run_concurrently(warehouse.spark, dimension_tasks)
    layers.load_order_facts(warehouse, all_orders, NOW)


def _load_dimension_in_two_runs(
    load_fn: Callable[[Warehouse, DataFrame, datetime], int],
    source_df: DataFrame,
    created_at_col: str,
) -> Warehouse:
    warehouse = create_temp_warehouse(source_df.sparkSession)
    load_fn(warehouse, before(source_df, START_OF_YEAR, created_at_col), START_OF_YEAR)
    load_fn(warehouse, source_df, NOW)
    return warehouse


def _build_scd2_history(
    config: history.HistoryConfig, source_df: DataFrame
) -> DataFrame:
    warehouse = create_temp_warehouse(source_df.sparkSession)
    for batch_df, as_of in zip(
        split_into_batches(source_df, MID_YEAR), (MID_YEAR, NOW)
    ):
        history.update_history(warehouse, config, batch_df, as_of)
    return format_expiration_date(warehouse.read(config.table))
