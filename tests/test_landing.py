from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.operators import incremental
from shoplake.operators.bronze import to_deliveries, parse_nested_erp_orders
from shoplake.plans import extraction, replication
from shoplake.quality.contracts import Contract, check_contracts
from shoplake.schemas import ERP_RESPONSE, INT, LONG, ORDER_CHANGE, TIME, columns
from shoplake.sources.feeds import SHOP_FEEDS
from shoplake.sources.table import Table
from tests.rows import NOW, TOMORROW, create_delivery_df, create_df, pages, stop, values


def test_limit_per_run_counts_duplicates_once(spark):
    arrivals = [(3, NOW), (1, NOW), (1, NOW), (2, NOW), (5, TOMORROW), (4, TOMORROW)]
    limited_df = incremental.limit_per_run(
        create_df(spark, "arrival_no bigint, loaded_at timestamp_ntz", arrivals),
        limit=2,
    )
    assert values(limited_df, "arrival_no", "run_position", "cut_short") == [
        (1, 1, True),
        (2, 2, True),
        (4, 1, False),
        (5, 2, False),
    ]


def test_table_records_are_conformed_like_api_page_records(spark):
    source_df = create_df(
        spark,
        "id string, amount double, created_at string, items array<int>",
        [("7", 1.005, "soon", [1])],
    )
    conformed_df = to_deliveries(
        source_df, SHOP_FEEDS["orders"], F.lit(1).cast("long"), NOW
    )
    actual = values(
        conformed_df, "id", "amount", "created_at", "items_json", "currency"
    )
    assert actual == [(7, "1.01", None, "[1]", "SAR")]


def test_erp_lines_can_stay_nested_under_their_header(spark):
    bodies = [
        {"order": {"order_id": 1}, "order_lines": [{"name": "a"}, {}]},
        {"order": {"order_id": 2}},
        {"order": {}},
    ]
    responses_df = create_df(
        spark,
        ERP_RESPONSE,
        [(n, "SO1", 200, NOW, body) for n, body in enumerate(bodies)],
    )
    assert values(
        parse_nested_erp_orders(responses_df), "order_id", "order_lines.name"
    ) == [(1, ["a", None]), (2, [])]


def test_reader_resumes_strictly_after_stored_position(spark, warehouse):
    positions_table = warehouse.table("read_positions")
    noon = datetime(2024, 1, 1, 12)
    incremental.store_position(
        positions_table, "reader", incremental.ReadPosition(noon, 5), NOW
    )
    versions = [(5, noon), (6, noon), (None, noon), (7, None), (None, "2024-01-02")]
    source_df = create_delivery_df(
        spark,
        "orders",
        *({"id": key, "updated_at": updated_at} for key, updated_at in versions)
    )
    target = warehouse.declare("changed", source_df.schema)
    assert [
        replication.copy_changed_records(warehouse, "reader", source_df, target, NOW)
        for _ in range(2)
    ] == [2, 0]
    assert values(target.read(), "arrival_no") == [2, 5]
    assert incremental.read_position(positions_table, "reader") == (
        datetime(2024, 1, 2),
        None,
    )


def test_cdc_applies_changes_after_stored_lsn_and_ignores_deletes(spark, warehouse):
    snapshot_df = create_delivery_df(
        spark, "orders", *({"id": key, "status": "stored"} for key in (1, 2, 3))
    )
    replication.seed_replica(warehouse, snapshot_df, log_position=10, as_of=NOW)
    change_log = [
        (10, 4, 1, "old"),
        (11, 3, 2, "before"),
        (11, 4, 2, None),
        (12, 2, 4, "new"),
        (13, 1, 3, "deleted"),
    ]
    column_names = "start_lsn", "operation", "id", "status"
    changes_df = create_df(
        spark,
        ORDER_CHANGE,
        [dict(zip(column_names, change), seqval=1) for change in change_log],
    )
    assert [
        replication.apply_change_log(warehouse, changes_df, NOW) for _ in range(2)
    ] == [2, 0]
    replica_rows = values(warehouse.read("order_replica"), "id", "status")
    assert replica_rows == [(1, "stored"), (2, None), (3, "stored"), (4, "new")]
    assert values(warehouse.read("read_positions"), "last_id") == [12]


def test_each_record_passes_contract_or_is_quarantined_once(spark, warehouse):
    contract = Contract(
        {"id": "int", "price": "float", "made": "datetime"},
        not_null=["id"],
        required=["id", "sku"],
    )
    records = [
        {"id": 1.0, "sku": None},
        {"id": "2", "sku": 5, "price": "1.5", "made": "2024-02-30"},
        {"id": 3.5, "sku": "", "price": 2, "made": "2024-02-29"},
        {"id": None, "price": None, "made": 7},
        None,
    ]
    feed = SHOP_FEEDS["orders"]
    pages_df = pages(spark, {"body": {"data": records}})
    for as_of, expected_count in ((NOW, 3), (TOMORROW, 0)):
        assert extraction.validate_and_land(
            warehouse, pages_df, [feed], {"orders": contract}, as_of
        ) == {"orders": expected_count}
    valid_df = extraction.get_validated_table(warehouse, feed).read()
    assert values(valid_df, "position", F.size("warnings")) == [(1, 0), (2, 3), (3, 1)]
    assert values(
        extraction.get_contract_violations(warehouse), "position", "errors", "warnings"
    ) == [
        (4, ["id is null", "sku is missing"], ["made is not of type datetime"]),
        (5, ["id is missing", "sku is missing"], []),
    ]
    findings_df = check_contracts(
        create_df(spark, "id bigint, sku int", [(1, 1)]), {"table": contract}
    )
    assert set(values(findings_df, "verdict")) == {"ok"}
