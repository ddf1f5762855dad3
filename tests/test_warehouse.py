"""End-to-end tests for warehouse loads: stored output, idempotency and recovery after a failure."""

from pathlib import Path

import pytest

from shoplake.plans import daily_load, health, layers, raw_sales, updates
from shoplake.plans.promotion import promote
from shoplake.schemas import RAW_ORDER
from tests.rows import (
    NOW,
    TOMORROW,
    Stopped,
    create_delivery_df,
    create_df,
    stop,
    values,
)


def order(order_id, **overrides):
    defaults = {
        "customer_id": 1,
        "created_at": "2024-05-01",
        "updated_at": "2024-05-01",
        "payment_method": "card",
    }
    return {
        "id": order_id,
        "amount": 10,
        "total_amount": 12,
        "items_json": [{"product_id": 1}],
        **defaults,
        **overrides,
    }


@pytest.fixture
def shop(spark):
    return {
        "orders": create_delivery_df(
            spark,
            "orders",
            order(1),
            order(1, total_amount=99),
            order(2, customer_id=2),
            order(None),
        ),
        "customers": create_delivery_df(
            spark,
            "customers",
            {"id": 1, "first_name": " Bea", "email": " BEA@shop.example"},
        ),
        "products": create_delivery_df(spark, "products", {"id": 1, "name": "Lamp"}),
    }


def test_updates_apply_in_place_and_preserve_surrogate_keys(
    spark, warehouse, shop, monkeypatch
):
    daily_load.run_daily_load(warehouse, shop, NOW)
    layers.load_gold_items(warehouse, NOW)
    order_keys = values(warehouse.read("fact_orders"), "order_id", "order_key")
    updated_order = order(
        1,
        updated_at="2024-06-02",
        created_at="2024-06-01",
        payment_method="cash",
        items_json=[{}, {}],
    )
    next_batch = {
        "orders": create_delivery_df(
            spark,
            "orders",
            updated_order,
            order(2, updated_at="2024-01-01", total_amount=0),
            first_no=10,
        ),
        "customers": create_delivery_df(
            spark,
            "customers",
            {"id": 1, "email": "new", "updated_at": NOW},
            {"id": 2},
            first_no=9,
        ),
    }
    daily_load.run_daily_load(warehouse, next_batch, TOMORROW)
    customer_keys = dict(
        values(warehouse.read("dim_customers"), "customer_id", "customer_key")
    )
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(updates, "_update_facts", stop)
        updates.apply_updates(warehouse, TOMORROW)

    updates.apply_updates(warehouse, TOMORROW)

    facts_df = warehouse.read("fact_orders")
    assert values(facts_df, "order_id", "order_key") == order_keys
    assert values(
        facts_df, "order_id", "order_date_key", "customer_key", "total_amount"
    ) == [
        (1, 20240601, customer_keys[1], "12.00"),
        (2, 20240501, customer_keys[2], "12.00"),
    ]
    updated_customer_df = warehouse.read("dim_customers").filter("customer_id = 1")
    assert values(updated_customer_df, "customer_key", "email") == [
        (customer_keys[1], "new")
    ]
    assert values(warehouse.read("dim_payment_method"), "payment_method_name") == [
        "card",
        "cash",
    ]
    assert values(warehouse.read("fact_order_items"), "order_id", "item_position") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert not any(updates.apply_updates(warehouse, TOMORROW).values())


def test_health_reports_missing_empty_and_unreadable_tables(warehouse, shop):
    def get_statuses():
        rows = values(
            health.check_warehouse_health(warehouse),
            "layer",
            "entity_name",
            "status",
            "overall_status",
        )
        return {
            (layer, entity): status
            for layer, entity, status, _ in rows
            if status != "healthy"
        }, rows[0][3]

    assert set(get_statuses()[0].values()) == {"unhealthy"}
    daily_load.load_layers(
        warehouse, {**shop, "products": shop["products"].limit(0)}, NOW
    )
    no_data_statuses = {
        (layer, "products"): "no_data" for layer in ("bronze", "silver", "gold")
    }
    assert get_statuses() == (no_data_statuses, "warning")
    # Simulate a corrupted Parquet file.
    next(Path(warehouse.table("silver_customers").path).glob("*/*.parquet")).write_text(
        "not parquet"
    )
    assert get_statuses() == (
        {**no_data_statuses, ("silver", "customers"): "unhealthy"},
        "unhealthy",
    )


def test_promotion_preserves_raw_values_and_is_idempotent(warehouse, shop):
    assert promote(warehouse, shop, NOW)["plain_gold_orders"] == 2
    assert not any(promote(warehouse, shop, TOMORROW).values())
    customers = values(
        warehouse.read("plain_gold_customers"), "full_name", "email", "is_current"
    )
    assert customers == [(" Bea", " BEA@shop.example", True)]
    with pytest.raises(ValueError, match="unknown entity"):
        promote(warehouse, {"invoices": shop["orders"]}, NOW)


def test_late_raw_order_refreshes_only_its_summary_date_after_restart(
    spark, warehouse, monkeypatch
):
    def create_raw_orders_df(first_arrival_no, *orders):
        payloads = [
            {"id": order_id, "created_at": created_at, "total": {"amount": "1.50"}}
            for order_id, created_at in orders
        ]
        return create_df(
            spark,
            RAW_ORDER,
            [
                (first_arrival_no + n, NOW, "SHOP", payload)
                for n, payload in enumerate(payloads)
            ],
        )

    initial_df = create_raw_orders_df(
        0, (1, "2024-01-01"), (2, "2024-01-02"), (None, None)
    )
    assert raw_sales.load_raw_sales(warehouse, initial_df, NOW) == []
    late_df = create_raw_orders_df(5, (3, "2024-01-02"), (1, "2024-01-03"))
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(raw_sales, "update_mart", stop)
        raw_sales.load_raw_sales(warehouse, late_df, TOMORROW)
    findings = raw_sales.load_raw_sales(warehouse, late_df, TOMORROW)
    assert findings == ["silver_sales holds 3 of the 4 rows of bronze_raw_orders"]
    assert values(
        warehouse.read("raw_sales_summary"),
        "summary_date",
        "total_revenue",
        "updated_at",
    ) == [
        ("2024-01-01", "1.50", str(NOW)),
        ("2024-01-02", "3.00", str(TOMORROW)),
    ]
    assert warehouse.read("dead_letters").count() == 1
