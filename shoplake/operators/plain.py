"""A lightweight model for already clean sources: renames columns without cleaning and keeps natural keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.gold import (
    PRODUCT_CATEGORY,
    VALIDITY_SCHEMA,
    build_initial_versions,
)
from shoplake.operators.silver import get_earliest_records, project_to_schema
from shoplake.schemas import INT, LONG, MONEY, TEXT, TIME, columns, require_entity

# The fact table is at order grain, so product_id and quantity are placeholders.
PLACEHOLDER = 1

# Audit columns: ingestion time, promotion time and source system.
_AUDIT_SCHEMA = columns(created_at=TIME, updated_at=TIME, source_system=TEXT)

_ORDER_SCHEMA = columns(
    order_id=LONG,
    reference_id=TEXT,
    status=TEXT,
    amount=MONEY,
    currency=TEXT,
    customer_id=LONG,
    customer_name=TEXT,
    payment_method=TEXT,
    order_date=TIME,
)
_CUSTOMER_SCHEMA = columns(
    customer_id=LONG,
    full_name=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    mobile=TEXT,
    country=TEXT,
    city=TEXT,
    gender=TEXT,
    registration_date=TIME,
)
_PRODUCT_SCHEMA = columns(
    product_id=LONG,
    product_name=TEXT,
    description=TEXT,
    price=MONEY,
    sale_price=MONEY,
    cost_price=MONEY,
    sku=TEXT,
)

SILVER_SCHEMAS = {
    "orders": columns(_ORDER_SCHEMA, _AUDIT_SCHEMA),
    "customers": columns(_CUSTOMER_SCHEMA, _AUDIT_SCHEMA),
    "products": columns(
        columns(_PRODUCT_SCHEMA, quantity=INT, status=TEXT), _AUDIT_SCHEMA
    ),
}

GOLD_SCHEMAS = {
    "orders": columns(
        order_id=LONG,
        customer_id=LONG,
        product_id=LONG,
        order_date=TIME,
        quantity=INT,
        unit_price=MONEY,
        total_amount=MONEY,
        currency=TEXT,
        status=TEXT,
        payment_method=TEXT,
        promoted_at=TIME,
    ),
    "customers": columns(_CUSTOMER_SCHEMA, VALIDITY_SCHEMA),
    "products": columns(_PRODUCT_SCHEMA, VALIDITY_SCHEMA, category=TEXT),
}


def to_silver(entity: str, bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Map the earliest record per id to the silver schema, preserving case, whitespace and nulls."""
    column_mapping = {
        "orders": {"order_id": "id", "order_date": "created_at"},
        "customers": {
            "customer_id": "id",
            "registration_date": "created_at",
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
        },
        "products": {"product_id": "id", "product_name": "name"},
    }[require_entity(entity)]
    audit_columns = {
        "created_at": "loaded_at",
        "updated_at": timestamp_ntz_literal(as_of),
    }
    return project_to_schema(
        get_earliest_records(bronze),
        SILVER_SCHEMAS[entity],
        **column_mapping,
        **audit_columns
    )


def to_gold(entity: str, silver: DataFrame, as_of: datetime) -> DataFrame:
    """Build flat fact rows for orders, or current dimension rows for customers and products."""
    if require_entity(entity) != "orders":
        return project_to_schema(
            build_initial_versions(silver, as_of),
            GOLD_SCHEMAS[entity],
            category=F.lit(PRODUCT_CATEGORY),
        )
    return project_to_schema(
        silver,
        GOLD_SCHEMAS[entity],
        product_id=F.lit(PLACEHOLDER).cast(LONG),
        quantity=F.lit(PLACEHOLDER),
        unit_price="amount",
        total_amount="amount",
        promoted_at=timestamp_ntz_literal(as_of),
    )
