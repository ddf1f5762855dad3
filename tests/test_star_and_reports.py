from shoplake.operators import gold, silver
from shoplake.plans import layers
from tests.rows import NOW, create_delivery_df, values


def orders(spark, *records):
    records_with_ids = (
        {"id": order_id, **record} for order_id, record in enumerate(records, start=1)
    )
    return silver.silver_orders(
        create_delivery_df(spark, "orders", *records_with_ids), NOW
    )


def test_calendar_uses_iso_weeks(spark):
    calendar_df = gold.calendar(spark)
    new_year_df = calendar_df.filter("date_key = 20210101")
    assert calendar_df.count() == 4018
    date_parts = values(
        new_year_df, "day_name", "day_of_week", "week_of_year", "year", "is_weekend"
    )
    assert date_parts == [("Friday", 5, 53, 2021, False)]


def test_item_discount_allocations_sum_to_order_discount(spark, warehouse):
    # Each case is (order discount, item totals, expected discount per item).
    cases = [
        ("0.10", [1, 1, 1], ["0.03", "0.03", "0.04"]),
        ("-0.01", [1, 1], ["-0.01", "0.00"]),
        ("5.00", [3, -3, None], ["0.00", "0.00", "5.00"]),
        ("1.00", [None, 2, "n/a"], ["0.00", "1.00", "0.00"]),
        (None, [1, 1], [None, None]),
        (
            "9999999999999999.99",
            ["9999999999999999.99"] * 3,
            ["3333333333333333.33"] * 3,
        ),
        ("1.00", [], []),
    ]
    records = (
        {"discount_amount": amount, "items_json": [{"total": t} for t in totals]}
        for amount, totals, _ in cases
    )
    orders_df = orders(spark, *records)
    layers.load_order_facts(warehouse, orders_df, NOW)
    layers.load_item_facts(warehouse, orders_df, NOW)
    assert layers.load_item_facts(warehouse, orders_df, NOW) == 0
    actual = values(
        warehouse.read("fact_order_items"),
        "order_id",
        "item_position",
        "discount_amount",
    )
    assert [share for _, _, share in actual] == [
        share for _, _, shares in cases for share in shares
    ]
