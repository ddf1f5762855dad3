"""Bronze-to-silver transformations: deduplicate by business key, clean, and map to warehouse column names."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shoplake.functions.commerce import (
    age_group,
    is_active_product,
    percent_below_price,
)
from shoplake.functions.dates import to_naive_utc, timestamp_ntz_literal
from shoplake.functions.json_values import (
    parse_record,
    parse_records,
    read_value,
    with_parsed_json,
)
from shoplake.functions.text import full_name, trim_lower, trim_upper
from shoplake.operators.bronze import get_arrival_order_columns
from shoplake.operators.dedup import first_per_key, last_per_key
from shoplake.operators.joins import lookup_join
from shoplake.schemas import (
    ADDRESS,
    DATE,
    DOUBLE,
    ERP_MONEY,
    ERP_QUANTITY,
    FLAG,
    INT,
    LONG,
    MONEY,
    ORDER_ITEM,
    TEXT,
    TIME,
    columns,
)

# The source record's arrival number and the time its key was first loaded. Both are propagated to gold.
ORIGIN_SCHEMA = columns(arrival_no=LONG, first_loaded_at=TIME)
LINEAGE_SCHEMA = columns(columns(processed_at=TIME), ORIGIN_SCHEMA)

ORDER = columns(
    order_id=LONG,
    reference_id=TEXT,
    order_status=TEXT,
    order_date=TIME,
    customer_id=LONG,
    customer_name=TEXT,
    customer_email=TEXT,
    customer_mobile=TEXT,
    payment_method=TEXT,
    shipping_method=TEXT,
    shipping_country=TEXT,
    shipping_city=TEXT,
    shipping_address_line=TEXT,
    shipping_postal_code=TEXT,
    subtotal_amount=MONEY,
    discount_amount=MONEY,
    tax_amount=MONEY,
    shipping_cost=MONEY,
    total_amount=MONEY,
    currency=TEXT,
    coupon_code=TEXT,
    notes=TEXT,
    items=ArrayType(ORDER_ITEM),
    items_count=INT,
    created_at=TIME,
    updated_at=TIME,
)

CUSTOMER_SCHEMA = columns(
    customer_id=LONG,
    full_name=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    mobile=TEXT,
    mobile_code=TEXT,
    country=TEXT,
    city=TEXT,
    gender=TEXT,
    birthday=DATE,
    age_group=TEXT,
    customer_status=TEXT,
    avatar_url=TEXT,
    registration_date=TIME,
    last_updated=TIME,
)

PRODUCT_SCHEMA = columns(
    product_id=LONG,
    product_name=TEXT,
    product_description=TEXT,
    regular_price=MONEY,
    sale_price=MONEY,
    cost_price=MONEY,
    profit_margin=DOUBLE,
    discount_percentage=DOUBLE,
    sku=TEXT,
    quantity_available=INT,
    is_unlimited=FLAG,
    product_type=TEXT,
    product_status=TEXT,
    is_active=FLAG,
    weight=DOUBLE,
    weight_unit=TEXT,
    with_tax=FLAG,
    is_taxable=FLAG,
    requires_shipping=FLAG,
    meta_title=TEXT,
    meta_description=TEXT,
    created_at=TIME,
    updated_at=TIME,
)

ERP_ORDER_SCHEMA = columns(
    order_id=LONG,
    order_name=TEXT,
    order_date=DATE,
    order_state=TEXT,
    company=TEXT,
    customer_id=LONG,
    customer_name=TEXT,
    amount_untaxed=ERP_MONEY,
    amount_tax=ERP_MONEY,
    amount_total=ERP_MONEY,
    payment_method=TEXT,
    payment_slug=TEXT,
    is_cod=FLAG,
    shipping_city=TEXT,
    shipping_address=TEXT,
    shipment_id=TEXT,
    shipping_number=TEXT,
    tracking_number=TEXT,
    tracking_link=TEXT,
    shop_order_id=TEXT,
    shop_order_status=TEXT,
    shop_ref_id=TEXT,
    shop_store_instance_id=LONG,
    source_system=TEXT,
)

ERP_LINE_SCHEMA = columns(
    order_line_id=LONG,
    order_id=LONG,
    product_description=TEXT,
    product_name=TEXT,
    product_barcode=TEXT,
    price_unit=ERP_MONEY,
    price_without_tax=ERP_MONEY,
    price_with_tax=ERP_MONEY,
    quantity=ERP_QUANTITY,
    shop_line_id=TEXT,
    source_system=TEXT,
)

# Order columns required by the daily sales summary.
SALE_SCHEMA = columns(
    order_id=LONG,
    customer_id=LONG,
    order_date=DATE,
    total_amount=MONEY,
    order_status=TEXT,
)


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Return the earliest record per id by arrival order. Used to deduplicate orders and products."""
    return first_per_key(records, "id", get_arrival_order_columns(records))


def get_latest_customer_versions(records: DataFrame) -> DataFrame:
    """Return the latest version per id by source timestamps, breaking ties by arrival order."""
    tiebreakers = [
        name for name in get_arrival_order_columns(records) if name != "loaded_at"
    ]
    return last_per_key(records, "id", ["created_at", "updated_at", *tiebreakers])


def silver_orders(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return one cleaned row per order."""
    return clean_orders(
        get_earliest_records(bronze).withColumnRenamed("loaded_at", "first_loaded_at"),
        as_of,
    )


def silver_customers(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return one cleaned row per customer."""
    first_loads_df = bronze.groupBy("id").agg(
        F.min("loaded_at").alias("first_loaded_at")
    )
    return clean_customers(
        get_latest_customer_versions(bronze).join(first_loads_df, "id", "left"), as_of
    )


def silver_products(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return one cleaned row per product."""
    return clean_products(
        get_earliest_records(bronze).withColumnRenamed("loaded_at", "first_loaded_at"),
        as_of,
    )


def clean_orders(records: DataFrame, as_of: datetime) -> DataFrame:
    """Flatten the address, parse the items and standardise the status. No orders are dropped."""
    parsed_df = records.withColumns(
        {
            "_address": parse_record("shipping_address", ADDRESS),
            "_items": parse_records("items_json", ORDER_ITEM),
        }
    )
    return project_to_schema(
        parsed_df,
        columns(ORDER, LINEAGE_SCHEMA),
        order_id="id",
        order_status=trim_upper("status"),
        order_date="created_at",
        shipping_country="_address.country",
        shipping_city="_address.city",
        shipping_address_line="_address.address",
        shipping_postal_code="_address.postal_code",
        subtotal_amount="amount",
        items="_items",
        items_count=F.coalesce(F.array_size("_items"), F.lit(0)),
        processed_at=timestamp_ntz_literal(as_of),
    )


def clean_customers(records: DataFrame, as_of: datetime) -> DataFrame:
    """Add the full name and the age group, and standardise email and gender."""
    return project_to_schema(
        records,
        columns(CUSTOMER_SCHEMA, LINEAGE_SCHEMA),
        customer_id="id",
        full_name=full_name("first_name", "last_name"),
        email=trim_lower("email"),
        gender=trim_upper("gender"),
        age_group=age_group("birthday", to_naive_utc(as_of).date()),
        customer_status="status",
        avatar_url="avatar",
        registration_date="created_at",
        last_updated="updated_at",
        processed_at=timestamp_ntz_literal(as_of),
    )


def clean_products(records: DataFrame, as_of: datetime) -> DataFrame:
    """Add margin, discount and the active flag, and standardise the status."""
    return project_to_schema(
        records,
        columns(PRODUCT_SCHEMA, LINEAGE_SCHEMA),
        product_id="id",
        product_name="name",
        product_description="description",
        regular_price="price",
        profit_margin=percent_below_price(F.col("price"), F.col("cost_price")),
        discount_percentage=percent_below_price(F.col("price"), F.col("sale_price")),
        quantity_available="quantity",
        is_unlimited="unlimited_quantity",
        product_type="type",
        product_status=trim_upper("status"),
        is_active=is_active_product("status"),
        requires_shipping="require_shipping",
        meta_title="metadata_title",
        meta_description="metadata_description",
        processed_at=timestamp_ntz_literal(as_of),
    )


def silver_erp_orders(headers: DataFrame) -> DataFrame:
    """Return one row per ERP order, using the earliest header with a non-null id and name."""
    valid_df = headers.filter(F.col("order_name").isNotNull())
    return project_to_schema(
        first_per_key(valid_df, "order_id", ["loaded_at", "response_no"]),
        ERP_ORDER_SCHEMA,
        order_date=F.to_date("date_order"),
        amount_untaxed="order_amount_untaxed",
        amount_tax="order_amount_tax",
        amount_total="order_amount_total",
        payment_method="shop_order_payment_name",
        payment_slug="shop_order_payment_slug",
        shipping_city="shop_order_ship_to_city",
        shipping_address="shop_order_ship_to",
        shipment_id="shop_order_shipment_id",
        shipping_number="shop_order_shipping_number",
        tracking_number="shop_order_tracking_number",
        tracking_link="shop_order_tracking_link",
        shop_order_status="shop_order_status_name",
        shop_ref_id="shop_order_ref_id",
    )


def silver_erp_lines(lines: DataFrame, erp_orders: DataFrame) -> DataFrame:
    """Return the earliest record per ERP order line, dropping lines with no matching order in ``erp_orders``."""
    earliest_df = first_per_key(
        lines, "order_line_id", ["loaded_at", "response_no", "line_position"]
    )
    return project_to_schema(
        lookup_join(earliest_df, erp_orders.select("order_id"), "order_id", "inner"),
        ERP_LINE_SCHEMA,
        product_description="name",
        quantity="qty",
        shop_line_id="shop_order_line_id",
    )


def parse_raw_sales(raw_orders: DataFrame) -> DataFrame:
    """Parse the earliest raw JSON record per ``order_id`` into one sales row."""
    earliest_df = first_per_key(raw_orders, "order_id", ["extracted_at", "arrival_no"])
    return project_to_schema(
        with_parsed_json(earliest_df, "raw_data", "_order"),
        SALE_SCHEMA,
        customer_id=read_value("_order", "$.customer.id", LONG),
        order_date=F.to_date(read_value("_order", "$.created_at", TIME)),
        total_amount=read_value("_order", "$.total.amount", MONEY),
        order_status=trim_upper(read_value("_order", "$.status", TEXT)),
    )


def project_to_schema(
    rows: DataFrame, schema: StructType, **column_mapping: Column | str
) -> DataFrame:
    """Select the columns of ``schema``, taking each from ``column_mapping`` or else the column of the same name."""
    expressions = {
        name: F.col(source) if isinstance(source, str) else source
        for name, source in column_mapping.items()
    }
    return rows.withColumns(expressions).selectExpr(*schema.names)
