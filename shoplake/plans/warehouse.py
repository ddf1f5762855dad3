"""Warehouse catalog: the schema and partitioning of each table under the root directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake import schemas
from shoplake.operators import (
    bronze,
    dead_letters,
    gold,
    incremental,
    mapping,
    marts,
    monitoring,
    plain,
    silver,
)
from shoplake.quality.metrics import METRIC_SCHEMA
from shoplake.schemas import DELIVERY, FLAG, INT, JSON, LONG, MONEY, TEXT, TIME, columns
from shoplake.session import configure_session
from shoplake.sources.table import (
    UNPARTITIONED,
    Partitioning,
    Table,
    partition_by_day,
    by_key,
    partition_by_month,
    by_validity,
)

# For tables updated by key, the partitioning is a function of the bucket count.
TableDefinition = tuple[StructType, Partitioning | Callable[[int], Partitioning]]

KEY_BUCKETS_SETTING = "spark.shoplake.keyBuckets"
KEY_BUCKETS = 8

# Job result: the number of inserted rows by table name.
RowsAdded = dict[str, int]

# Each run writes to its own partition, so the downstream layer only has to read that partition.
BY_LANDING_DAY = partition_by_day("landed_at", "landing_day", gather=False)
_BY_PROCESSING_DAY = partition_by_day("processed_at", "processing_day", gather=False)

_BY_ORDER_MONTH = partition_by_month("order_date", "order_month")

_ERP_METADATA_SCHEMA = columns(
    raw_data=JSON, loaded_at=TIME, source_system=TEXT, landed_at=TIME
)
_HISTORY_SCHEMA = columns(
    gold.VALIDITY_SCHEMA, confirmed_at=TIME, confirmed_by=bronze.ARRIVAL_SCHEMA
)
_ORDER_STATE_SCHEMA = columns(
    status=TEXT, customer_id=LONG, total_amount=MONEY, created_at=TIME, updated_at=TIME
)

BRONZE: dict[str, TableDefinition] = {
    **{
        f"bronze_{entity}": (
            columns(DELIVERY, record_schema, position=INT, landed_at=TIME),
            BY_LANDING_DAY,
        )
        for entity, record_schema in schemas.RECORDS.items()
    },
    "bronze_raw_orders": (
        columns(columns(order_id=LONG), schemas.RAW_ORDER, landed_at=TIME),
        BY_LANDING_DAY,
    ),
    "bronze_erp_orders": (
        columns(columns(response_no=LONG), schemas.ERP_HEADER, _ERP_METADATA_SCHEMA),
        BY_LANDING_DAY,
    ),
    "bronze_erp_lines": (
        columns(
            columns(response_no=LONG, line_position=INT),
            schemas.ERP_LINE,
            _ERP_METADATA_SCHEMA,
        ),
        BY_LANDING_DAY,
    ),
}

SILVER: dict[str, TableDefinition] = {
    "silver_orders": (columns(silver.ORDER, silver.LINEAGE_SCHEMA), _BY_ORDER_MONTH),
    "silver_customers": (
        columns(silver.CUSTOMER_SCHEMA, silver.LINEAGE_SCHEMA),
        _BY_PROCESSING_DAY,
    ),
    "silver_products": (
        columns(silver.PRODUCT_SCHEMA, silver.LINEAGE_SCHEMA),
        _BY_PROCESSING_DAY,
    ),
    "silver_sales": (silver.SALE_SCHEMA, _BY_ORDER_MONTH),
    "silver_erp_orders": (silver.ERP_ORDER_SCHEMA, _BY_ORDER_MONTH),
    "silver_erp_lines": (silver.ERP_LINE_SCHEMA, UNPARTITIONED),
    "silver_unified_orders": (
        columns(columns(source_system=TEXT), mapping.UNIFIED_ORDER_SCHEMA),
        _BY_ORDER_MONTH,
    ),
    "streamed_sales": (
        columns(silver.SALE_SCHEMA, loaded_at=TIME, arrival_no=LONG),
        _BY_ORDER_MONTH,
    ),
    "order_replica": (
        columns(
            columns(id=LONG, start_lsn=LONG, seqval=LONG, operation=INT),
            _ORDER_STATE_SCHEMA,
        ),
        partition_by_month("created_at", "order_month"),
    ),
}

GOLD: dict[str, TableDefinition] = {
    "dim_date": (gold.DIM_DATE_SCHEMA, UNPARTITIONED),
    "dim_customers": (gold.DIM_CUSTOMER_SCHEMA, partial(by_key, "customer_id")),
    "dim_products": (gold.DIM_PRODUCT_SCHEMA, partial(by_key, "product_id")),
    "dim_payment_method": (gold.get_method_dimension_schema("payment"), UNPARTITIONED),
    "dim_shipping_method": (
        gold.get_method_dimension_schema("shipping"),
        UNPARTITIONED,
    ),
    "fact_orders": (
        gold.FACT_ORDER_SCHEMA,
        partition_by_month("order_created_at", "order_month"),
    ),
    "fact_order_items": (gold.FACT_ORDER_ITEM_SCHEMA, _BY_ORDER_MONTH),
    "customer_history": (
        columns(
            columns(
                customer_key=LONG,
                customer_id=LONG,
                full_name=TEXT,
                email=TEXT,
                city=TEXT,
            ),
            _HISTORY_SCHEMA,
        ),
        partial(by_validity, "customer_id"),
    ),
    "product_history": (
        columns(
            columns(product_key=LONG, product_id=LONG, product_name=TEXT),
            columns(regular_price=MONEY, sale_price=MONEY, cost_price=MONEY),
            _HISTORY_SCHEMA,
        ),
        partial(by_validity, "product_id"),
    ),
    # The same summary is built from three sources: silver orders, raw order JSON and the order stream.
    "sales_summary": (
        columns(marts.SALES_SUMMARY_SCHEMA, updated_at=TIME),
        UNPARTITIONED,
    ),
    "raw_sales_summary": (
        columns(marts.SALES_SUMMARY_SCHEMA, updated_at=TIME),
        UNPARTITIONED,
    ),
    "live_sales_summary": (marts.SALES_SUMMARY_SCHEMA, UNPARTITIONED),
    "daily_revenue": (
        columns(marts.DAILY_REVENUE_SCHEMA, updated_at=TIME),
        UNPARTITIONED,
    ),
    "customer_metrics": (
        columns(marts.CUSTOMER_METRICS_SCHEMA, updated_at=TIME),
        partial(by_key, "customer_id"),
    ),
    "product_sales": (
        columns(marts.PRODUCT_SALES_SCHEMA, updated_at=TIME),
        partial(by_key, "product_id"),
    ),
    "daily_buyers": (
        columns(marts.DAILY_BUYERS_SCHEMA, updated_at=TIME),
        UNPARTITIONED,
    ),
}

PLAIN: dict[str, TableDefinition] = {
    f"plain_{layer}_{entity}": (
        schema,
        _BY_ORDER_MONTH if entity == "orders" else UNPARTITIONED,
    )
    for layer, layer_schemas in (
        ("silver", plain.SILVER_SCHEMAS),
        ("gold", plain.GOLD_SCHEMAS),
    )
    for entity, schema in layer_schemas.items()
}

OPERATIONS: dict[str, TableDefinition] = {
    "watermarks": (incremental.WATERMARK_SCHEMA, UNPARTITIONED),
    "read_positions": (incremental.POSITION_SCHEMA, UNPARTITIONED),
    "run_log": (schemas.RUN, partition_by_month("start_time", "run_month")),
    "quality_metrics": (METRIC_SCHEMA, UNPARTITIONED),
    "dead_letters": (
        dead_letters.DLQ_SCHEMA,
        partition_by_month("failed_at", "failure_month"),
    ),
    "errors": (
        columns(schemas.ERROR, operation=TEXT, origin=TEXT),
        partition_by_month("logged_at", "log_month"),
    ),
    **{
        f"recovered_{entity}": (
            columns(columns(letter_id=LONG, failed_at=TIME), record_schema),
            UNPARTITIONED,
        )
        for entity, record_schema in schemas.RECORDS.items()
    },
    "streamed_requests": (
        columns(request_id=LONG, requested_at=TIME, endpoint=TEXT, success=FLAG),
        partition_by_day("requested_at", "request_day"),
    ),
    "request_hours": (
        monitoring.HOURLY_REQUESTS_SCHEMA,
        partition_by_month("hour_start", "request_month"),
    ),
}

TABLES = BRONZE | SILVER | GOLD | PLAIN | OPERATIONS


class Warehouse:
    """A collection of tables under one root directory, which must be accessible to every executor.

    ``spark.shoplake.keyBuckets`` sets the bucket count for tables that are updated by key. Set it once per
    warehouse, so that each bucket of the largest dimension stays under roughly 1 GB.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.key_buckets = int(spark.conf.get(KEY_BUCKETS_SETTING, str(KEY_BUCKETS)))
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a standard table by name."""
        if name not in TABLES:
            raise ValueError(f"unknown table {name!r}")
        schema, partitioning = TABLES[name]
        return self.declare(
            name,
            schema,
            partitioning(self.key_buckets) if callable(partitioning) else partitioning,
        )

    def declare(
        self, name: str, schema: StructType, partitioning: Partitioning = UNPARTITIONED
    ) -> Table:
        """Define a custom table alongside the standard ones."""
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a standard table."""
        return self.table(name).read()
