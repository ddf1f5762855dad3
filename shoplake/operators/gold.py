"""Build the star schema from silver: a date dimension, four other dimensions, and order and item facts.

Rows built here include their foreign keys. Their own surrogate keys are assigned on write.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.dates import date_key, timestamp_ntz_literal
from shoplake.functions.numbers import from_cents, prorate, to_cents
from shoplake.operators import silver
from shoplake.operators.history import END_OF_TIME, get_versions_at
from shoplake.operators.joins import lookup_join
from shoplake.operators.silver import project_to_schema
from shoplake.schemas import DATE, FLAG, INT, LONG, MONEY, TEXT, TIME, columns

FIRST_YEAR, LAST_YEAR = 2020, 2030

# The sources do not provide these attributes, so every product and method starts with a default value.
PRODUCT_CATEGORY = "General"
METHOD_TYPES = {"payment": "Online", "shipping": "Standard"}

VALIDITY_SCHEMA = columns(effective_date=TIME, expiration_date=TIME, is_current=FLAG)

DIM_CUSTOMER_SCHEMA = columns(
    columns(customer_key=LONG),
    silver.CUSTOMER_SCHEMA,
    VALIDITY_SCHEMA,
    silver.ORIGIN_SCHEMA,
)

DIM_PRODUCT_SCHEMA = columns(
    columns(product_key=LONG),
    silver.PRODUCT_SCHEMA,
    VALIDITY_SCHEMA,
    silver.ORIGIN_SCHEMA,
    category=TEXT,
)

DIM_DATE_SCHEMA = columns(
    date_key=INT,
    full_date=DATE,
    day_of_week=INT,
    day_name=TEXT,
    day_of_month=INT,
    day_of_year=INT,
    week_of_year=INT,
    month_number=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
    is_weekend=FLAG,
    is_holiday=FLAG,
    fiscal_year=INT,
    fiscal_quarter=INT,
)

# The fact keeps the customer's business key so that reports can join to the current customer version,
# regardless of which version the order was loaded against.
ORDER_MEASURES_SCHEMA = columns(
    order_id=LONG,
    reference_id=TEXT,
    customer_id=LONG,
    order_date_key=INT,
    order_status=TEXT,
    items_count=INT,
    subtotal_amount=MONEY,
    discount_amount=MONEY,
    tax_amount=MONEY,
    shipping_cost=MONEY,
    total_amount=MONEY,
    currency=TEXT,
    coupon_code=TEXT,
    shipping_country=TEXT,
    shipping_city=TEXT,
    order_created_at=TIME,
    order_updated_at=TIME,
)

FACT_ORDER_SCHEMA = columns(
    columns(
        order_key=LONG,
        customer_key=LONG,
        payment_method_key=LONG,
        shipping_method_key=LONG,
    ),
    ORDER_MEASURES_SCHEMA,
    silver.ORIGIN_SCHEMA,
    loaded_at=TIME,
)

FACT_ORDER_ITEM_SCHEMA = columns(
    order_item_key=LONG,
    order_key=LONG,
    product_key=LONG,
    order_id=LONG,
    item_position=INT,
    product_id=LONG,
    quantity=INT,
    unit_price=MONEY,
    discount_amount=MONEY,
    tax_amount=MONEY,
    total_amount=MONEY,
    order_date=TIME,
    loaded_at=TIME,
)


def get_method_dimension_schema(kind: str) -> StructType:
    """Return the schema of the payment or shipping method dimension."""
    method_fields = {
        f"{kind}_method_key": LONG,
        f"{kind}_method_name": TEXT,
        f"{kind}_type": TEXT,
    }
    return columns(**method_fields, is_active=FLAG, created_at=TIME)


def calendar(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build the daily date dimension. Monday is day 1, weeks are ISO weeks, and the fiscal year is the calendar year."""
    years = spark.range(first_year, last_year + 1, numPartitions=1)
    return project_to_schema(
        years.selectExpr(
            "explode(sequence(make_date(id, 1, 1), make_date(id, 12, 31))) AS full_date"
        ),
        DIM_DATE_SCHEMA,
        date_key=date_key("full_date"),
        day_of_week=F.weekday("full_date") + 1,
        day_name=F.date_format("full_date", "EEEE"),
        day_of_month=F.dayofmonth("full_date"),
        day_of_year=F.dayofyear("full_date"),
        week_of_year=F.weekofyear("full_date"),
        month_number=F.month("full_date"),
        month_name=F.date_format("full_date", "MMMM"),
        quarter=F.quarter("full_date"),
        year=F.year("full_date"),
        is_weekend=F.weekday("full_date") >= 5,
        is_holiday=F.lit(False),
        fiscal_year=F.year("full_date"),
        fiscal_quarter=F.quarter("full_date"),
    )


def build_initial_versions(silver_df: DataFrame, as_of: datetime) -> DataFrame:
    """Convert silver rows to current dimension rows, effective from ``as_of``."""
    return silver_df.drop("processed_at").withColumns(
        {
            "effective_date": timestamp_ntz_literal(as_of),
            "expiration_date": timestamp_ntz_literal(END_OF_TIME),
            "is_current": F.lit(True),
        }
    )


def build_method_dimension(orders: DataFrame, kind: str, as_of: datetime) -> DataFrame:
    """Build dimension rows from the orders' distinct payment or shipping methods, without normalizing the names."""
    method_names = (
        orders.select(F.col(f"{kind}_method").alias(f"{kind}_method_name"))
        .dropna()
        .distinct()
    )
    return method_names.withColumns(
        {
            f"{kind}_type": F.lit(METHOD_TYPES[kind]),
            "is_active": F.lit(True),
            "created_at": timestamp_ntz_literal(as_of),
        }
    )


def select_order_measures(orders: DataFrame) -> DataFrame:
    """Map silver orders to the fact table's column names, before any dimension lookups."""
    return orders.withColumn(
        "order_date_key", date_key("order_date")
    ).withColumnsRenamed(
        {"created_at": "order_created_at", "updated_at": "order_updated_at"}
    )


def build_order_facts(
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_payment: DataFrame,
    dim_shipping: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one fact row per order. Orders with no matching dimension row are kept with a null foreign key."""
    facts = lookup_join(
        select_order_measures(orders),
        get_versions_at(dim_customers).select("customer_id", "customer_key"),
        "customer_id",
    )
    for kind, dimension in (("payment", dim_payment), ("shipping", dim_shipping)):
        method_keys = dimension.selectExpr(
            f"{kind}_method_name AS {kind}_method", f"{kind}_method_key"
        )
        facts = lookup_join(facts, method_keys, f"{kind}_method")
    return facts.withColumn("loaded_at", timestamp_ntz_literal(as_of)).selectExpr(
        *FACT_ORDER_SCHEMA.names[1:]
    )


def explode_order_items(orders: DataFrame, *order_columns: Column | str) -> DataFrame:
    """Explode silver orders into one row per item, with the order id, order date and any ``order_columns``."""
    # An inner explode would make the optimizer evaluate each array two more times to filter out empty ones.
    exploded = orders.select("*", F.posexplode_outer("items").alias("_index", "_item"))
    return exploded.filter(F.col("_index").isNotNull()).select(
        "order_id",
        "order_date",
        (F.col("_index") + 1).alias("item_position"),
        F.col("_item.product_id").alias("product_id"),
        F.col("_item.quantity").alias("quantity"),
        F.col("_item.price").alias("unit_price"),
        F.col("_item.total").alias("total_amount"),
        *order_columns,
    )


def build_item_facts(
    orders: DataFrame, fact_orders: DataFrame, dim_products: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one fact row per item, allocating each order's discount and tax across its items.

    Amounts are prorated by item total and rounded to cents. The remainder goes to the last item, so the
    allocations sum exactly to the order's amounts.
    """
    orders_with_keys = orders.join(
        fact_orders.select("order_id", "order_key"), "order_id"
    )
    items = explode_order_items(
        orders_with_keys, "order_key", "items_count", "discount_amount", "tax_amount"
    )
    order_window = Window.partitionBy("order_id")
    weight = F.coalesce(to_cents(F.col("total_amount")), F.lit(0))
    is_last_item = F.col("item_position") == F.col("items_count")

    def prorate_amount(amount_col: str) -> Column:
        cents = prorate(to_cents(F.col(amount_col)), weight, F.col("_order_weight"))
        return from_cents(F.coalesce(F.when(~is_last_item, cents), F.lit(0)))

    def allocate_amount(amount_col: str) -> Column:
        remainder = F.col(amount_col) - F.sum(f"_{amount_col}").over(order_window)
        return (
            F.when(is_last_item, remainder)
            .when(F.col(amount_col).isNotNull(), F.col(f"_{amount_col}"))
            .try_cast(MONEY)
        )

    amount_cols = ("discount_amount", "tax_amount")
    allocated_items = (
        items.withColumn(
            "_order_weight", F.sum("total_amount").over(order_window) * 100
        )
        .withColumns(
            {f"_{amount_col}": prorate_amount(amount_col) for amount_col in amount_cols}
        )
        .withColumns(
            {amount_col: allocate_amount(amount_col) for amount_col in amount_cols}
        )
    )
    facts = lookup_join(
        allocated_items,
        get_versions_at(dim_products).select("product_id", "product_key"),
        "product_id",
    )
    return facts.withColumn("loaded_at", timestamp_ntz_literal(as_of)).selectExpr(
        *FACT_ORDER_ITEM_SCHEMA.names[1:]
    )
