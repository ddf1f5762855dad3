"""Explicit schemas for all warehouse inputs.

Timestamps are ``timestamp_ntz`` in UTC and monetary amounts are decimals. Nested fields remain JSON strings
until the silver layer, so schema drift within them never fails a load.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
JSON = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
ERP_MONEY = DecimalType(15, 2)
ERP_QUANTITY = DecimalType(15, 4)

ENTITIES = ("orders", "customers", "products")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``column_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def require_entity(entity: str) -> str:
    """Return ``entity``, or raise ``ValueError`` if it is not a known shop entity."""
    if entity not in ENTITIES:
        raise ValueError(
            f"unknown entity {entity!r}; expected one of {', '.join(ENTITIES)}"
        )
    return entity


ADDRESS = columns(address=TEXT, city=TEXT, country=TEXT, postal_code=TEXT)

ORDER_ITEM = columns(product_id=LONG, quantity=INT, price=MONEY, total=MONEY)

ORDER = columns(
    id=LONG,
    reference_id=TEXT,
    status=TEXT,
    amount=MONEY,
    currency=TEXT,
    customer_id=LONG,
    customer_name=TEXT,
    customer_email=TEXT,
    customer_mobile=TEXT,
    payment_method=TEXT,
    shipping_method=TEXT,
    shipping_address=JSON,
    items_json=JSON,
    created_at=TIME,
    updated_at=TIME,
    notes=TEXT,
    coupon_code=TEXT,
    discount_amount=MONEY,
    tax_amount=MONEY,
    shipping_cost=MONEY,
    total_amount=MONEY,
)

CUSTOMER = columns(
    id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    mobile=TEXT,
    mobile_code=TEXT,
    country=TEXT,
    city=TEXT,
    gender=TEXT,
    birthday=DATE,
    avatar=TEXT,
    addresses=JSON,
    created_at=TIME,
    updated_at=TIME,
    status=TEXT,
    notes=TEXT,
)

PRODUCT = columns(
    id=LONG,
    name=TEXT,
    description=TEXT,
    price=MONEY,
    sale_price=MONEY,
    cost_price=MONEY,
    sku=TEXT,
    quantity=INT,
    unlimited_quantity=FLAG,
    status=TEXT,
    type=TEXT,
    weight=DOUBLE,
    weight_unit=TEXT,
    images=JSON,
    categories=JSON,
    options=JSON,
    metadata_title=TEXT,
    metadata_description=TEXT,
    created_at=TIME,
    updated_at=TIME,
    with_tax=FLAG,
    is_taxable=FLAG,
    require_shipping=FLAG,
)

RECORDS = {"orders": ORDER, "customers": CUSTOMER, "products": PRODUCT}

ERP_HEADER = columns(
    order_id=LONG,
    date_order=TIME,
    company=TEXT,
    order_state=TEXT,
    order_name=TEXT,
    customer_id=LONG,
    customer_name=TEXT,
    order_amount_untaxed=ERP_MONEY,
    order_amount_tax=ERP_MONEY,
    order_amount_total=ERP_MONEY,
    is_cod=FLAG,
    shop_order=FLAG,
    shop_order_complete=TEXT,
    shop_order_courier_name=TEXT,
    shop_order_date=TIME,
    shop_order_id=TEXT,
    shop_order_operation=TEXT,
    shop_order_payment_methods_id=LONG,
    shop_order_payment_name=TEXT,
    shop_order_payment_slug=TEXT,
    shop_order_ref_id=TEXT,
    shop_order_ship_to=JSON,
    shop_order_ship_to_city=TEXT,
    shop_order_shipment_id=TEXT,
    shop_order_shipping_number=TEXT,
    shop_order_shipping_pdf=TEXT,
    shop_order_status_id=LONG,
    shop_order_status_name=TEXT,
    shop_order_tracking_link=TEXT,
    shop_order_tracking_number=TEXT,
    shop_order_update_date=TIME,
    shop_store_instance_id=LONG,
)

ERP_LINE = columns(
    order_line_id=LONG,
    order_id=LONG,
    name=TEXT,
    product_name=TEXT,
    product_barcode=TEXT,
    price_without_tax=ERP_MONEY,
    price_with_tax=ERP_MONEY,
    price_unit=ERP_MONEY,
    qty=ERP_QUANTITY,
    shop_order_line=FLAG,
    shop_order_line_id=TEXT,
)

# Ingestion metadata that the loader adds to each record. Rows with the same arrival_no are exact duplicates.
DELIVERY = columns(arrival_no=LONG, loaded_at=TIME, source_system=TEXT)

# One row per page request attempt. A scan is one paginated read of an endpoint, starting at page 1.
API_PAGE = columns(
    response_no=LONG,
    scan_id=LONG,
    source_system=TEXT,
    endpoint=TEXT,
    page=INT,
    per_page=INT,
    http_status=INT,
    fetched_at=TIME,
    body=JSON,
)

# One row per attempt to fetch an ERP order by name.
ERP_RESPONSE = columns(
    response_no=LONG, order_name=TEXT, http_status=INT, fetched_at=TIME, body=JSON
)

RAW_ORDER = columns(
    arrival_no=LONG, extracted_at=TIME, source_system=TEXT, raw_data=JSON
)

ORDER_CHANGE = columns(
    start_lsn=LONG,
    seqval=LONG,
    operation=INT,
    commit_time=TIME,
    id=LONG,
    status=TEXT,
    customer_id=LONG,
    total_amount=MONEY,
    created_at=TIME,
    updated_at=TIME,
)

DEAD_LETTER = columns(
    letter_id=LONG,
    failed_at=TIME,
    source_system=TEXT,
    entity_type=TEXT,
    error_type=TEXT,
    error_message=TEXT,
    record=JSON,
    traceback=TEXT,
    attempts=INT,
)

ERROR_CONTEXT = columns(
    operation=TEXT, source_system=TEXT, entity_type=TEXT, record_index=INT
)

ERROR = columns(
    error_id=LONG,
    logged_at=TIME,
    error_type=TEXT,
    error_message=TEXT,
    severity=TEXT,
    category=TEXT,
    context=ERROR_CONTEXT,
    traceback=TEXT,
)

RUN = columns(
    run_id=LONG,
    job_name=TEXT,
    start_time=TIME,
    end_time=TIME,
    status=TEXT,
    records_processed=LONG,
    error_message=TEXT,
    warehouse_name=TEXT,
    credits_used=MONEY,
)

REQUEST = columns(
    request_id=LONG,
    run_id=LONG,
    requested_at=TIME,
    endpoint=TEXT,
    page=INT,
    success=FLAG,
    duration_seconds=DOUBLE,
    record_count=LONG,
    memory_mb=DOUBLE,
    response_size_kb=DOUBLE,
    error=TEXT,
)

FIELD_MAPPING = columns(
    mapping_id=LONG,
    source_system=TEXT,
    source_field=TEXT,
    target_field=TEXT,
    transformation_rule=TEXT,
    is_active=FLAG,
)

# Schemas of the tables in the input directory, each stored as <name>.parquet.
INPUT_TABLES = {
    "shop_orders": columns(DELIVERY, ORDER),
    "shop_customers": columns(DELIVERY, CUSTOMER),
    "shop_products": columns(DELIVERY, PRODUCT),
    "api_pages": API_PAGE,
    "erp_responses": ERP_RESPONSE,
    "raw_orders": RAW_ORDER,
    "order_changes": ORDER_CHANGE,
    "dead_letters": DEAD_LETTER,
    "error_log": ERROR,
    "run_log": RUN,
    "request_log": REQUEST,
    "field_mappings": FIELD_MAPPING,
}
