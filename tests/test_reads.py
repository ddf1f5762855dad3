"""Test how often loads scan source and target tables, and how they handle null and duplicate IDs."""

import pytest

from shoplake.operators import keys, merge
from shoplake.plans import daily_load, layers, updates
from shoplake.schemas import ENTITIES
from shoplake.sources.inputs import input_path, read_input
from tests.events import scanned_rows
from tests.rows import (
    NOW,
    TOMORROW,
    Stopped,
    create_delivery_df,
    create_df,
    pages,
    stop,
    values,
)

HISTORY = [
    {"id": n, "created_at": "2024-05-01", "total_amount": 1, "items_json": [{}, {}]}
    for n in range(0, 200, 2)
]


def create_input_folder(spark, tmp_path, **records_by_entity):
    input_dir = str(tmp_path / "input")
    for entity in ENTITIES:
        df = create_delivery_df(spark, entity, *records_by_entity.get(entity, ()))
        df.coalesce(1).write.parquet(input_path(input_dir, f"shop_{entity}"))
    return input_dir


def test_surrogate_keys_are_rescanned_only_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.declare(
        "numbered", create_df(spark, "id bigint, key bigint", []).schema
    )
    with scanned_rows(spark, tmp_path / "log") as count_scanned_rows:
        for id_range in ((0, 1), (1, 1), (1, 2)):
            merge.append_with_surrogate_keys(table, spark.range(*id_range), "id", "key")
    assert count_scanned_rows("numbered") == 0

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge, "note_highest_key", stop)
        merge.append_with_surrogate_keys(table, spark.range(2, 3), "id", "key")
    merge.append_with_surrogate_keys(table, spark.range(3, 4), "id", "key")
    assigned_keys = [key for _, key in values(table.read())]
    assert (
        assigned_keys[0]
        < assigned_keys[1]
        < assigned_keys[2]
        < assigned_keys[3]
        == keys.get_max_key(table, "key")
    )


def test_method_dimension_load_scans_orders_once(spark, warehouse, tmp_path):
    orders = [
        {"payment_method": name} for name in ("card", "Card", "cash", "cash", None)
    ]
    source_df = read_input(
        spark, create_input_folder(spark, tmp_path, orders=orders), "shop_orders"
    )
    layers.load_method_dimension(
        warehouse, source_df.filter("arrival_no = 1"), "payment", NOW
    )

    with scanned_rows(spark, tmp_path / "log") as count_scanned_rows:
        layers.load_method_dimension(warehouse, source_df, "payment", TOMORROW)

    assert values(warehouse.read("dim_payment_method"), "payment_method_name") == [
        "Card",
        "card",
        "cash",
    ]
    assert count_scanned_rows("shop_orders") == len(orders)


def test_update_does_not_rescan_silver_for_replaced_rows(spark, warehouse, tmp_path):
    june_orders = [
        {
            "id": key,
            "created_at": "2024-06-01",
            "updated_at": "2024-06-01",
            "status": "old",
        }
        for key in (7, 9, 11)
    ]
    daily_load.load_bronze(
        warehouse,
        {"orders": create_delivery_df(spark, "orders", *HISTORY, *june_orders)},
        NOW,
    )
    updates.update_silver(warehouse, NOW)
    undated_order = {
        "id": 7,
        "arrival_no": 999,
        "updated_at": "2024-06-02",
        "status": "undated",
    }
    next_batch = (
        undated_order,
        undated_order,
        {**june_orders[1], "status": "tie"},
        {"id": 11, "status": "stale"},
        {"status": "no id"},
    )
    daily_load.load_bronze(
        warehouse,
        {"orders": create_delivery_df(spark, "orders", *next_batch, first_no=900)},
        TOMORROW,
    )

    with scanned_rows(spark, tmp_path / "log") as count_scanned_rows:
        assert updates.update_silver(warehouse, TOMORROW)["silver_orders"] == 2

    silver_table = warehouse.table("silver_orders")
    assert values(silver_table.read([202406]), "order_id", "order_status") == [
        (9, "TIE"),
        (11, "OLD"),
    ]
    assert values(silver_table.read([0]), "order_id", "order_status") == [
        (7, "UNDATED")
    ]
    # Expect three scans: one each for new IDs, redelivered IDs and their existing versions.
    assert count_scanned_rows("silver_orders") // len(HISTORY) == 3
