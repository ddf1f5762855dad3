"""Queries for API extraction and bronze ingestion."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import from_epoch_seconds
from shoplake.functions.json_values import read_value
from shoplake.functions.numbers import from_cents
from shoplake.operators.incremental import limit_per_run
from shoplake.operators.stacking import union_with_label, union_all
from shoplake.plans.erp import land_erp_lines, land_erp_orders
from shoplake.plans.extraction import (
    Source,
    get_validated_table,
    get_contract_violations,
    extract_sources,
    validate_and_land,
)
from shoplake.plans.landing import land_feed, land_pages
from shoplake.quality.contracts import PAGE_CONTRACTS
from shoplake.queries.common import NOW, create_temp_warehouse
from shoplake.schemas import LONG, MONEY, RECORDS
from shoplake.sources.feeds import MARKETPLACE_FEED, SHOP, SHOP_FEEDS
from shoplake.sources.inputs import read_input
from shoplake.sources.rest import RecordedApi, look_up_erp_orders, read_pages


def extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders from the shop's API pages, deduplicated by id, and return the bronze table."""
    return _extract(spark, data_dir, "orders")


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customers from the shop's API pages, deduplicated by id, and return the bronze table."""
    return _extract(spark, data_dir, "customers")


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest products from the shop's API pages, deduplicated by id, and return the bronze table."""
    return _extract(spark, data_dir, "products")


def extract_erp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order header of every ERP response and return the bronze table."""
    warehouse = create_temp_warehouse(spark)
    land_erp_orders(warehouse, read_input(spark, data_dir, "erp_responses"), NOW)
    return warehouse.read("bronze_erp_orders").drop("landed_at")


def extract_erp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order lines of every ERP response and return the bronze table."""
    warehouse = create_temp_warehouse(spark)
    land_erp_lines(warehouse, read_input(spark, data_dir, "erp_responses"), NOW)
    return warehouse.read("bronze_erp_lines").drop("landed_at")


def paged_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through each recorded scan of the shop's API and count its records and distinct ids."""
    pages_df = read_input(spark, data_dir, "api_pages").filter(
        F.col("source_system") == SHOP
    )
    result = read_pages(
        RecordedApi(pages_df),
        pages_df.select("scan_id").distinct(),
        SHOP_FEEDS["orders"],
    )
    counts_df = result.records.groupBy("scan_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct(read_value("record", "$.id", LONG)).alias("distinct_ids"),
    )
    return result.scans.drop("cut_short").join(counts_df, "scan_id", "left").fillna(0)


def erp_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every order name in the recorded ERP responses and return the outcome of each lookup."""
    responses_df = read_input(spark, data_dir, "erp_responses")
    lookups_df = look_up_erp_orders(RecordedApi(responses_df), names=responses_df)
    return lookups_df.select(
        "order_name", "outcome", "attempts_used", "order_id", "line_count"
    )


def custom_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest marketplace orders, which use a custom page format and field names."""
    pages_df = read_input(spark, data_dir, "api_pages")
    return (
        land_feed(
            create_temp_warehouse(spark),
            MARKETPLACE_FEED,
            pages_df,
            _to_warehouse_orders,
        )
        .read()
        .drop("loaded_at")
    )


def multi_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all shop and marketplace feeds in one call, without applying defaults, and list the ingested records."""
    pages_df = read_input(spark, data_dir, "api_pages")
    feeds = [*SHOP_FEEDS.values(), MARKETPLACE_FEED]
    sources = [
        Source(replace(feed, defaults={}), RecordedApi(feed.own(pages_df)))
        for feed in feeds
    ]
    ingested_dfs = (
        result.table.read()
        .withColumnRenamed("state", "status")
        .select(
            "source_system",
            F.lit(result.feed.endpoint).alias("endpoint"),
            F.col(result.feed.key).alias("record_id"),
            F.col("arrival_no").alias("response_no"),
            F.col("position").alias("record_position"),
            "status",
        )
        for result in extract_sources(
            create_temp_warehouse(spark), sources, NOW
        ).values()
    )
    return union_all(ingested_dfs)


def contract_gated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shop records that satisfy their contracts, quarantine the rest, and count each record's findings."""
    warehouse = create_temp_warehouse(spark)
    validate_and_land(
        warehouse,
        read_input(spark, data_dir, "api_pages"),
        [*SHOP_FEEDS.values()],
        PAGE_CONTRACTS,
        NOW,
    )
    valid_df = union_with_label(
        {
            entity: get_validated_table(warehouse, feed).read()
            for entity, feed in SHOP_FEEDS.items()
        },
        "endpoint",
    )
    return union_with_label(
        {True: valid_df, False: get_contract_violations(warehouse)}, "landed"
    ).selectExpr(
        "arrival_no AS response_no",
        "position AS record_position",
        "endpoint",
        "coalesce(array_size(errors), 0) AS error_count",
        "array_size(warnings) AS warning_count",
        "landed",
    )


def cap_records_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 order records of each extraction run and flag runs that were truncated."""
    capped_df = limit_per_run(read_input(spark, data_dir, "shop_orders"), limit=1000)
    return capped_df.select(
        "arrival_no", "loaded_at", "run_position", "id", "cut_short"
    )


def _extract(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    land_pages(warehouse, read_input(spark, data_dir, "api_pages"), NOW, [entity])
    return warehouse.read(f"bronze_{entity}").selectExpr(
        *RECORDS[entity].names, "loaded_at", "source_system"
    )


def _to_warehouse_orders(records: DataFrame) -> DataFrame:
    return records.select(
        "response_no",
        "record_position",
        "loaded_at",
        F.col("order_no").alias("order_id"),
        from_epoch_seconds(F.col("placed")).alias("order_date"),
        F.upper("state").alias("order_status"),
        from_cents(F.col("total_cents")).try_cast(MONEY).alias("total_amount"),
        F.col("buyer_email").alias("customer_email"),
    )
