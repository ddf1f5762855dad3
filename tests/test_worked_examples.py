"""Test reports against hand-calculated results on a small synthetic dataset with ties and nulls."""

import pyarrow.parquet as pq
import pytest

from shoplake.operators.baskets import find_frequent_product_pairs
from shoplake.schemas import INPUT_TABLES
from tests.rows import create_delivery_df, create_df, pages, values


def make_order_item(product_id, quantity=1, total=10):
    return {"product_id": product_id, "quantity": quantity, "total": total}


ORDER_COLUMNS = (
    "id",
    "customer_id",
    "created_at",
    "status",
    "currency",
    "amount",
    "total_amount",
    "items_json",
)
ORDERS = [
    (
        1,
        1,
        "2024-01-10",
        " Completed",
        "SAR",
        10,
        12,
        [make_order_item(1, 2), make_order_item(1), make_order_item(2)],
    ),
    (1, 1, "2024-01-10", "cancelled", "SAR", 99, 99, [make_order_item(3)]),
    (
        2,
        1,
        "2024-03-05",
        "PENDING",
        "SAR",
        30,
        18,
        [make_order_item(1), make_order_item(2, None)],
    ),
    (
        3,
        2,
        "2024-01-10 23:59",
        "cancelled",
        "SAR",
        20,
        30,
        [make_order_item(3), make_order_item(9)],
    ),
    (4, 99, "2019-12-31", None, None, None, None, [make_order_item(4)]),
    (5, None, None, "completed", "sar", 6, 5, {}),
    (None, 1, "2024-01-10", "completed", "SAR", 7, 7, [make_order_item(1)]),
]
CUSTOMERS = [
    {"id": 1, "first_name": "Old"},
    {
        "id": 1,
        "first_name": " Bo",
        "email": " BO@x.example",
        "city": "Oslo",
        "status": "Active ",
    },
    {"id": 2, "first_name": "Al", "last_name": "Ng", "city": "Oslo"},
    {"id": 3},
]
PRODUCTS = [
    {"id": 1, "name": "Lamp", "sku": "L", "cost_price": 3, "updated_at": "2024-01-10"},
    {"id": 1, "name": "Renamed", "cost_price": 4, "updated_at": "2024-02-01"},
    {"id": 2, "name": "Lamp", "sku": "L", "cost_price": 1},
    {"id": 3},
    {"id": 4, "name": "Vase"},
]
PAGE_RECORDS = [[{"id": 1, "status": None}, None], [{"id": 2}]]
ERP_ORDERS = [
    (1, "1", 12),
    (2, "3", "29.50"),
    (3, "4", 1),
    (4, "77", 1),
    (5, None, 1),
    (1, "2", 0),
]
RUN_COLUMNS = "run_id", "warehouse_name", "start_time", "end_time", "credits_used"
RUNS = [
    (1, "A", "2024-12-25 01:59", "2024-12-25 03:00", 9),
    (3, "A", "2024-12-25 02:00", "2024-12-25 02:00:20", "1.25"),
    (2, "A", "2024-12-25 23:59:50", "2024-12-26 00:00:10", None),
    (4, None, "2025-02-01", "2025-02-01 00:00:10", None),
    (5, "A", None, None, 1),
]
ERRORS = [
    {"error_id": n, "logged_at": "2024-12-31" if n == 1 else "2024-12-01"}
    for n in range(1, 13)
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    header_fields = "order_id", "shop_order_id", "order_amount_total"
    headers = [
        {"order": dict(zip(header_fields, order), order_name="SO")}
        for order in ERP_ORDERS
    ]
    responses = [(n, "SO", 200, "2024-06-01", body) for n, body in enumerate(headers)]
    tables = {
        "shop_orders": create_delivery_df(
            spark, "orders", *(dict(zip(ORDER_COLUMNS, order)) for order in ORDERS)
        ),
        "shop_customers": create_delivery_df(spark, "customers", *CUSTOMERS),
        "shop_products": create_delivery_df(spark, "products", *PRODUCTS),
        "api_pages": pages(
            spark, *({"body": {"data": records}} for records in PAGE_RECORDS)
        ),
        "erp_responses": create_df(spark, INPUT_TABLES["erp_responses"], responses),
        "run_log": create_df(
            spark,
            INPUT_TABLES["run_log"],
            [dict(zip(RUN_COLUMNS, run)) for run in RUNS],
        ),
        "error_log": create_df(spark, INPUT_TABLES["error_log"], ERRORS),
    }
    shop_dir = tmp_path_factory.mktemp("shop")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, df in tables.items():
        arrow_table = df.toArrow()
        pq.write_table(arrow_table, shop_dir / f"{name}.parquet")
        pq.write_table(arrow_table[:0], empty_dir / f"{name}.parquet")
    return str(shop_dir), str(empty_dir)


def test_basket_split_across_tasks_counts_each_pair_once(spark):
    baskets = [
        ([{"product_id": product_id} for product_id in range(size)],)
        for size in (8, 7, 2)
    ]
    pairs_df = find_frequent_product_pairs(
        create_df(spark, "items array<struct<product_id: bigint>>", baskets),
        products_per_task=3,
    )
    expected = [(a, b, 2 + (b == 1)) for a in range(7) for b in range(a + 1, 7)]
    assert values(pairs_df, "product_a", "product_b", "pair_orders") == expected
