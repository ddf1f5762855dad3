"""Test reports and audits on a warehouse populated from the sample inputs by the daily load."""

from datetime import date

import pytest

from shoplake.plans.audit import audit_warehouse
from shoplake.plans.daily_load import run_daily_load
from shoplake.plans.layers import load_gold_items
from shoplake.plans.raw_sales import land_raw_orders
from shoplake.plans.reporting import Reports
from shoplake.quality.rules import read_rules
from shoplake.queries import reports_sql
from shoplake.schemas import RAW_ORDER
from tests.rows import NOW, create_df, values

STATEMENTS = {
    "daily_sales": reports_sql.DAILY_SALES,
    "orders_of_year": reports_sql.YEAR_ORDERS_SLICE,
    "sales_by_customer": reports_sql.SALES_BY_CUSTOMER,
    "top_products": reports_sql.TOP_PRODUCTS,
    "top_cities": reports_sql.TOP_CITIES,
    "monthly_growth": reports_sql.MONTHLY_REVENUE_GROWTH,
    "sales_kpis": reports_sql.SALES_KPIS,
    "customer_distribution": reports_sql.CUSTOMER_DISTRIBUTION,
    "cohort_retention": reports_sql.CUSTOMER_COHORT_RETENTION,
    "erp_reconciliation": reports_sql.ERP_SHOP_RECONCILIATION,
}


def test_audit_detects_integrity_violations_and_applies_configured_rules(
    spark, warehouse, tmp_path
):
    fact_table = warehouse.table("fact_orders")
    fact_table.append(
        create_df(
            spark,
            fact_table.schema,
            [{"order_key": key, "order_id": 7, "customer_key": 9} for key in (1, 2)],
        )
    )
    land_raw_orders(
        warehouse,
        create_df(spark, RAW_ORDER, [(n, NOW, "SHOP", {"id": 1}) for n in range(3)]),
        NOW,
    )
    (tmp_path / "rules.json").write_text(
        """[{"name": "no_duplicates", "severity": "low"},
            {"name": "no_null_critical_fields", "severity": "critical", "enabled": false}]"""
    )
    assert values(
        audit_warehouse(warehouse, NOW, read_rules(tmp_path / "rules.json"))
    ) == [
        ("foreign_key", "fact_orders.customer_key", 2),
        ("rule", "no_duplicates", 2),
        ("unique_key", "fact_orders.order_id", 1),
    ]
