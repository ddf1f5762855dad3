"""Data quality checks and profiling for the input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import bronze
from shoplake.operators.gold import calendar, select_order_measures
from shoplake.operators.merge import insert_if_absent
from shoplake.operators.stacking import union_with_label, union_all
from shoplake.quality import (
    contracts,
    integrity,
    metrics,
    profiling,
    reconciliation,
    rules,
)
from shoplake.queries.common import (
    LAST_MONTH,
    MID_YEAR,
    NOW,
    split_into_batches,
    create_temp_warehouse,
    orders,
)
from shoplake.schemas import DELIVERY, ENTITIES
from shoplake.sources.feeds import SHOP, SHOP_RECORDS_PATH, extract_page_records
from shoplake.sources.inputs import read_input_with_inferred_schema, read_input
from shoplake.sources.scratch import materialize

LANDED_TABLES = tuple(f"shop_{entity}" for entity in ENTITIES)

CONTRACTS_BY_TABLE = {
    "shop_orders": ("orders", "nested_orders"),
    "shop_customers": ("customers",),
    "shop_products": ("products", "nested_products"),
}

log = logging.getLogger(__name__)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that pass the required-field, negative-amount and future-date checks, and log the counts."""
    validation = rules.validate_orders(
        read_input_with_inferred_schema(spark, data_dir, "shop_orders"), NOW
    )
    if log.isEnabledFor(logging.INFO):
        log.info("order validation: %s", validation.counts.first().asDict())
    return validation.valid.selectExpr(
        "id AS order_id",
        "customer_id",
        "created_at AS order_date",
        "status",
        "total_amount",
        "arrival_no",
    )


def validate_entity_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed tables against their data contracts: required columns, type families and nullability."""
    return union_all(
        contracts.check_contracts(
            read_input_with_inferred_schema(spark, data_dir, table),
            {name: contracts.CONTRACTS[name] for name in names},
        )
        for table, names in CONTRACTS_BY_TABLE.items()
    )


def default_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and null values in each landed table, excluding ingestion metadata columns."""
    dfs_by_table = {
        table: read_input(spark, data_dir, table).drop(*DELIVERY.names)
        for table in LANDED_TABLES
    }
    return union_with_label(
        {table: profiling.run_checks(df) for table, df in dfs_by_table.items()},
        "table_name",
    )


def profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and summary statistics for each column of the landed orders."""
    return profiling.profile(
        read_input_with_inferred_schema(spark, data_dir, "shop_orders")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in the landed tables."""
    estimates = {
        table: profiling.estimate_cardinality(read_input(spark, data_dir, table))
        for table in LANDED_TABLES
    }
    return union_with_label(estimates, "table_name")


def validate_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the shop's API pages that are missing a required key."""
    pages_df = read_input(spark, data_dir, "api_pages").filter(
        F.col("source_system") == SHOP
    )
    required_keys = {
        entity: list(contracts.CONTRACTS[entity].fields) for entity in ENTITIES
    }
    return contracts.check_required_keys(
        extract_page_records(pages_df, SHOP_RECORDS_PATH), required_keys
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed or retyped fields between raw orders extracted before and after mid-year."""
    old_df, new_df = split_into_batches(
        read_input(spark, data_dir, "raw_orders"), MID_YEAR, column="extracted_at"
    )
    return contracts.detect_schema_drift(old_df, new_df, "raw_data")


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the four standard data quality rules in the raw orders."""
    return rules.check_raw_orders(read_input(spark, data_dir, "raw_orders"), NOW)


def reconcile_layers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reconcile order counts across layers as of each load date. Log data loss, or raise if ``strict``."""
    landed_df = read_input(spark, data_dir, "shop_orders")
    daily_counts_df = materialize(
        reconciliation.reconcile_by_load_day(landed_df, orders(spark, data_dir))
    )
    reconciliation.check_load_days(daily_counts_df, strict)
    return daily_counts_df


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in each landed table."""
    duplicates = {
        table: integrity.find_duplicate_keys(read_input(spark, data_dir, table), "id")
        for table in LANDED_TABLES
    }
    return union_with_label(duplicates, "table_name")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key in the model, find the values with no matching parent row."""
    responses_df = read_input(spark, data_dir, "erp_responses")
    order_fks_df = integrity.extract_foreign_keys(
        select_order_measures(orders(spark, data_dir)),
        order_customer=F.array("customer_id"),
        order_date=F.array("order_date_key"),
        item_product=F.col("items.product_id"),
    )
    erp_line_fks_df = integrity.extract_foreign_keys(
        bronze.erp_lines(responses_df), erp_line_order=F.array("order_id")
    )
    parent_keys = {
        "order_customer": read_input(spark, data_dir, "shop_customers").select("id"),
        "order_date": calendar(spark).select("date_key"),
        "item_product": read_input(spark, data_dir, "shop_products").select("id"),
        "erp_line_order": bronze.parse_erp_headers(responses_df).select("order_id"),
    }
    return integrity.find_orphan_keys(
        order_fks_df.unionByName(erp_line_fks_df), parent_keys
    )


def null_rate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the ``customer_id`` null rate in recent orders for each day of the last month."""
    table = create_temp_warehouse(spark).table("quality_metrics")
    start_date = LAST_MONTH.date()
    rates_df = metrics.compute_daily_null_rates(
        orders(spark, data_dir), "customer_id", "null_customer_pct", start_date, NOW
    )
    insert_if_absent(table, rates_df, ["metric_date", "metric_name"])
    return table.read()


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the date dimension covers all order dates."""
    return integrity.compute_calendar_coverage(calendar(spark), orders(spark, data_dir))
