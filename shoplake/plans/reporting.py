"""Reporting queries over a loaded warehouse."""

from datetime import date

from pyspark.sql import DataFrame

from shoplake.functions.dates import month_key_of
from shoplake.operators import reports, views
from shoplake.operators.history import get_versions_at
from shoplake.plans.warehouse import Warehouse


class Reports:
    """Warehouse reports as of ``today``. Each method builds one report from the appropriate layer."""

    def __init__(self, warehouse: Warehouse, today: date):
        self._warehouse = warehouse
        self._read = warehouse.read
        self._today = today

    def daily_sales(self) -> DataFrame:
        """Return order counts and sales per calendar day."""
        return reports.daily_sales(
            self._read("fact_orders"), self._read("dim_date")
        ).orderBy("full_date")

    def orders_of_year(self) -> DataFrame:
        """Return this year's orders with current customer names, reading only the year's twelve partitions."""
        year = self._today.year
        facts = self._warehouse.table("fact_orders").read(
            month_key_of(date(year, month, 1)) for month in range(1, 13)
        )
        return reports.orders_of_year(
            facts, self._current("dim_customers"), self._read("dim_date"), year
        )

    def sales_by_customer(self) -> DataFrame:
        """Return all customer names, ranked by sales."""
        ranked = reports.sales_by_customer(
            self._read("fact_orders"), self._current("dim_customers")
        )
        return ranked.orderBy("sales_rank")

    def top_products(self) -> DataFrame:
        """Return the top ten products by order count."""
        return reports.top_products(
            self._read("fact_order_items"), self._current("dim_products")
        )

    def top_cities(self) -> DataFrame:
        """Return sales for the top four shipping cities and for all other cities combined."""
        return reports.top_cities(self._read("fact_orders")).orderBy("city_rank")

    def monthly_growth(self) -> DataFrame:
        """Return revenue, order counts and their growth per currency and month."""
        return reports.monthly_growth(self._read("silver_orders")).orderBy(
            "currency", "month_start"
        )

    def sales_kpis(self) -> DataFrame:
        """Return the dashboard's sales KPIs."""
        return reports.sales_kpis(
            views.sales_overview(self._read("silver_orders")),
            self._read("silver_customers"),
        )

    def customer_distribution(self) -> DataFrame:
        """Return customer counts, orders and spend per buyer segment and per city."""
        analysis = views.customer_analysis(
            self._read("silver_orders"), self._read("silver_customers"), self._today
        )
        return reports.customer_distribution(analysis).orderBy(
            "customer_count", ascending=False
        )

    def cohort_retention(self) -> DataFrame:
        """Return customer retention per cohort, where cohorts are defined by first-order month."""
        return reports.cohort_retention(self._read("silver_orders")).orderBy(
            "cohort_month", "months_since"
        )

    def erp_reconciliation(self) -> DataFrame:
        """Reconcile each ERP order against its shop order."""
        return reports.reconcile_with_shop(
            self._read("silver_erp_orders"), self._read("silver_orders")
        )

    def _current(self, dimension: str) -> DataFrame:
        return get_versions_at(self._read(dimension))


REPORT_NAMES = tuple(name for name in vars(Reports) if not name.startswith("_"))
