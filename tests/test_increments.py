"""Test that incremental loads do not lose or duplicate rows and leave unchanged data untouched."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shoplake.operators.merge import upsert
from shoplake.plans import daily_load, history, layers, updates
from shoplake.sources.table import Table, get_archive_table
from tests.events import shuffled_rows
from tests.rows import NOW, TOMORROW, Stopped, create_delivery_df, stop, values

LATER = TOMORROW + timedelta(days=1)


def orders(spark, *records, first_no=1):
    return {"orders": create_delivery_df(spark, "orders", *records, first_no=first_no)}


def read_watermarks(warehouse):
    return values(warehouse.read("watermarks"), "last_load_timestamp")


def create_large_payload_orders(spark, count):
    """Create orders with 4 KB of synthetic notes each, which shuffle compression cannot shrink."""
    df = create_delivery_df(
        spark, "orders", {"created_at": "2024-05-01", "updated_at": "2024-05-01"}
    )
    df = df.withColumn("id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(count))))
    notes = F.expr(
        "array_join(transform(sequence(1, 32), n -> sha2(concat(id, '/', n), 512)), '')"
    )
    return df.withColumns({"arrival_no": F.col("id"), "notes": notes})


def test_update_does_not_shuffle_unchanged_orders(spark, warehouse, tmp_path):
    change_df = create_delivery_df(
        spark,
        "orders",
        {"id": 7, "status": "paid", "updated_at": "2024-06-01"},
        first_no=9000,
    )
    daily_load.load_layers(
        warehouse,
        {"orders": create_large_payload_orders(spark, 2000).union(change_df)},
        NOW,
    )
    with shuffled_rows(spark, tmp_path / "log", unit="Bytes") as shuffle_bytes:
        update_counts = updates.apply_updates(warehouse, NOW)
    assert update_counts["silver_orders"] == update_counts["fact_orders"] == 1
    assert values(warehouse.read("fact_orders"), "order_status") == [None] * 1999 + [
        "PAID"
    ]
    assert sum(shuffle_bytes) < 2000 * 4096 / 10


def test_retry_completes_partial_item_append_without_duplicates(
    spark, warehouse, monkeypatch
):
    order_records = (
        {"id": n, "items_json": [{"total": 1}] * 3, "tax_amount": 1} for n in range(20)
    )
    daily_load.load_layers(warehouse, orders(spark, *order_records), NOW)
    original_append = Table.append

    def append_half_and_fail(table, rows, **options):
        stop(
            original_append(
                table, rows.filter("(order_id + item_position) % 2 = 0"), **options
            )
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "append", append_half_and_fail)
        layers.load_gold_items(warehouse, NOW)
    assert layers.load_gold_items(warehouse, NOW) == {"fact_order_items": 30}
    items_df = warehouse.read("fact_order_items")
    expected_allocations = [
        (n, position, tax)
        for n in range(20)
        for position, tax in enumerate(("0.33", "0.33", "0.34"), start=1)
    ]
    assert (
        values(items_df, "order_id", "item_position", "tax_amount")
        == expected_allocations
    )
    assert len(set(values(items_df, "order_item_key"))) == 60


def test_changing_one_customer_leaves_most_files_untouched(spark, warehouse):
    def list_data_files():
        return [
            set(warehouse.read(name).inputFiles())
            for name in ("dim_customers", "customer_history")
        ]

    customers_df = create_delivery_df(
        spark, "customers", *({"id": n, "updated_at": "2024-01-01"} for n in range(100))
    )
    daily_load.load_layers(warehouse, {"customers": customers_df}, NOW)
    history.record_histories(warehouse, NOW)
    files_before = list_data_files()
    change_df = create_delivery_df(
        spark,
        "customers",
        {"id": 7, "email": "new", "updated_at": "2024-02-01"},
        first_no=500,
    )
    history.update_history(warehouse, history.CUSTOMER_HISTORY, change_df, TOMORROW)
    upsert(
        warehouse.table("dim_customers"),
        warehouse.read("dim_customers").filter("customer_id = 7"),
        "customer_id",
    )
    assert [
        (len(old), len(old - new)) for old, new in zip(files_before, list_data_files())
    ] == [(warehouse.key_buckets, 1)] * 2
