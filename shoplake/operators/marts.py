"""Summary marts over the silver layer. Amounts are order totals summed across all statuses and currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoplake.functions.numbers import distinct_sketch, exact_mean, ratio
from shoplake.functions.text import trim_upper
from shoplake.operators.gold import PRODUCT_CATEGORY
from shoplake.operators.silver import project_to_schema
from shoplake.schemas import DATE, DOUBLE, FLAG, INT, LONG, MONEY_TOTAL, TEXT, columns

PERIOD_KINDS = ("month", "quarter", "year")

SALES_SUMMARY_SCHEMA = columns(
    summary_date=DATE,
    total_orders=LONG,
    total_revenue=MONEY_TOTAL,
    total_customers=LONG,
    average_order_value=DOUBLE,
    total_products_sold=LONG,
)

DAILY_REVENUE_SCHEMA = columns(
    revenue_date=DATE,
    payment_method=TEXT,
    daily_revenue=MONEY_TOTAL,
    order_count=LONG,
    customer_count=LONG,
    avg_order_value=DOUBLE,
)

CUSTOMER_METRICS_SCHEMA = columns(
    customer_id=LONG,
    customer_name=TEXT,
    email=TEXT,
    total_orders=LONG,
    total_spent=MONEY_TOTAL,
    average_order_value=DOUBLE,
    first_order_date=DATE,
    last_order_date=DATE,
    customer_lifetime_days=INT,
    is_active=FLAG,
)

PRODUCT_SALES_SCHEMA = columns(
    product_id=LONG,
    product_name=TEXT,
    sku=TEXT,
    category=TEXT,
    total_orders=LONG,
    total_quantity_sold=LONG,
    total_revenue=MONEY_TOTAL,
    average_price=DOUBLE,
    current_stock=INT,
    is_active=FLAG,
)

DAILY_BUYERS_SCHEMA = columns(order_date=DATE, order_count=LONG, buyers=BinaryType())


def sales_summary(orders: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and customers by day.

    For compatibility with downstream dashboards, ``total_products_sold`` counts completed orders. See
    ``product_sales`` for units sold.
    """
    return (
        _filter_dated_orders(orders)
        .groupBy(F.to_date("order_date").alias("summary_date"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.count_distinct("customer_id").alias("total_customers"),
            exact_mean("total_amount").alias("average_order_value"),
            F.count_if(F.col("order_status") == "COMPLETED").alias(
                "total_products_sold"
            ),
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and customers by day and payment method."""
    return (
        _filter_dated_orders(orders)
        .groupBy(F.to_date("order_date").alias("revenue_date"), "payment_method")
        .agg(
            F.sum("total_amount").alias("daily_revenue"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            exact_mean("total_amount").alias("avg_order_value"),
        )
    )


def customer_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order totals and lifetime for each customer, including those with no orders."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("total_amount").alias("total_spent"),
        exact_mean("total_amount").alias("average_order_value"),
        F.to_date(F.min("order_date")).alias("first_order_date"),
        F.to_date(F.max("order_date")).alias("last_order_date"),
    )
    return project_to_schema(
        customers.join(totals, "customer_id", "left"),
        CUSTOMER_METRICS_SCHEMA,
        customer_name="full_name",
        total_orders=F.coalesce("total_orders", F.lit(0)),
        customer_lifetime_days=F.datediff("last_order_date", "first_order_date"),
        is_active=trim_upper("customer_status").eqNullSafe("ACTIVE"),
    )


def product_sales(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute orders, units sold, revenue and stock for each product, including those with no sales."""
    totals = order_items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return project_to_schema(
        products.join(totals, "product_id", "left"),
        PRODUCT_SALES_SCHEMA,
        category=F.lit(PRODUCT_CATEGORY),
        total_orders=F.coalesce("total_orders", F.lit(0)),
        average_price=ratio(F.col("total_revenue"), F.col("total_quantity_sold")),
        current_stock="quantity_available",
    )


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Compute daily order counts and HLL sketches of buyers. Unlike distinct counts, sketches can be merged."""
    return (
        _filter_dated_orders(orders)
        .groupBy(F.to_date("order_date").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )


def estimate_buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_buyers`` to order counts and approximate distinct buyers by month, quarter and year."""
    periods = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            F.trunc("order_date", grain).alias("period_start"),
        )
        for grain in PERIOD_KINDS
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def _filter_dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())
