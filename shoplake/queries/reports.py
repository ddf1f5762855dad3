"""Sales, customer and product reports, and the data marts that feed the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import baskets, marts, reports, views
from shoplake.operators.gold import calendar, explode_order_items, select_order_measures
from shoplake.operators.sql_steps import SqlStep, run_sql_steps
from shoplake.plans.publishing import update_mart
from shoplake.queries.common import (
    NOW,
    START_OF_YEAR,
    customers,
    erp_orders,
    create_temp_warehouse,
    orders,
    products,
)
from shoplake.sources.inputs import read_input

REPEAT_BUYER_STEPS = (
    SqlStep(
        "first_orders",
        """
        SELECT id, customer_id, total_amount
        FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, arrival_no) AS place FROM shop_orders)
        WHERE id IS NOT NULL AND place = 1
        """,
    ),
    SqlStep(
        "large_orders",
        "SELECT * FROM first_orders WHERE total_amount >= :min_total",
        {"min_total": 500},
    ),
    SqlStep(
        "repeat_buyers",
        """
        SELECT customer_id FROM large_orders WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING count(*) >= :min_orders
        """,
        {"min_orders": 2},
    ),
    SqlStep(
        "known_buyers",
        "SELECT customer_id FROM repeat_buyers JOIN (SELECT DISTINCT id FROM shop_customers) ON customer_id = id",
    ),
)


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, customer counts and order status counts by day and currency."""
    return views.sales_overview(orders(spark, data_dir))


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's name, email and location."""
    return views.order_details(orders(spark, data_dir), customers(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock status, discount and effective price."""
    return views.product_performance(products(spark, data_dir))


def customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, tenure and segment."""
    return views.customer_analysis(
        orders(spark, data_dir), customers(spark, data_dir), NOW.date()
    )


def customer_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of order totals and lifetime per customer."""
    return _write_and_read_mart(
        "customer_metrics",
        marts.customer_metrics(customers(spark, data_dir), orders(spark, data_dir)),
    )


def product_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of order counts, units sold, revenue and stock per product."""
    items_df = explode_order_items(orders(spark, data_dir))
    return _write_and_read_mart(
        "product_sales", marts.product_sales(products(spark, data_dir), items_df)
    )


def daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of revenue per day and payment method."""
    return _write_and_read_mart(
        "daily_revenue", marts.daily_revenue(orders(spark, data_dir))
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily cardinality sketches and merge them to estimate distinct customers per month, quarter and year."""
    return marts.estimate_buyers_per_period(
        _write_and_read_mart(
            "daily_buyers", marts.daily_buyers(orders(spark, data_dir))
        )
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and sales by calendar day."""
    return reports.daily_sales(
        select_order_measures(orders(spark, data_dir)), calendar(spark)
    )


def year_orders_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous year's orders with the current customer name and the calendar date."""
    facts_df = select_order_measures(orders(spark, data_dir))
    return reports.orders_of_year(
        facts_df, customers(spark, data_dir), calendar(spark), START_OF_YEAR.year
    )


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer names by total sales."""
    return reports.sales_by_customer(
        orders(spark, data_dir), customers(spark, data_dir)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer names by total sales."""
    return reports.sales_by_customer(
        orders(spark, data_dir), customers(spark, data_dir), limit=5
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by distinct order count."""
    return reports.top_products(
        explode_order_items(orders(spark, data_dir)), products(spark, data_dir)
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four shipping cities by sales, with all remaining orders grouped as "Other"."""
    return reports.top_cities(orders(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and order counts per currency, with month-over-month growth."""
    return reports.monthly_growth(orders(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's sales KPIs as a single row."""
    return reports.sales_kpis(
        sales_overview(spark, data_dir), customers(spark, data_dir)
    )


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, order counts and spend by customer segment and, separately, by city."""
    return reports.customer_distribution(customer_analysis(spark, data_dir))


def erp_shop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ERP order with the shop order it references."""
    return reports.reconcile_with_shop(
        erp_orders(spark, data_dir), orders(spark, data_dir)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    return reports.cohort_retention(orders(spark, data_dir))


def monthly_product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit per product, using the cost price in effect at order time."""
    items_df = explode_order_items(orders(spark, data_dir))
    return reports.monthly_product_profit(
        items_df, read_input(spark, data_dir, "shop_products")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.find_frequent_product_pairs(orders(spark, data_dir))


def sql_step_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known customers with multiple large orders in four SQL steps, and return each step's row count."""
    for table in ("shop_orders", "shop_customers"):
        read_input(spark, data_dir, table).createOrReplaceTempView(table)
    return run_sql_steps(spark, REPEAT_BUYER_STEPS)


def _write_and_read_mart(mart_name: str, mart_df: DataFrame) -> DataFrame:
    warehouse = create_temp_warehouse(mart_df.sparkSession)
    update_mart(warehouse, mart_name, mart_df, NOW)
    return warehouse.read(mart_name).drop("updated_at")
