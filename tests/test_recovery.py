import pytest
from pyspark.sql.types import ArrayType

from shoplake.operators.dead_letters import (
    DLQ_SCHEMA,
    summarise_backlog,
    filter_dead_letters,
)
from shoplake.plans import recovery
from shoplake.schemas import DOUBLE, FLAG, INT, LONG, MONEY, TEXT, TIME, columns
from shoplake.sources.table import Table
from tests.rows import NOW, Stopped, create_delivery_df, create_df, stop, values


@pytest.fixture
def step():
    def increment_id(order):
        return {"next_id": order["id"] + 1}

    return recovery.ProcessingStep(
        "successors", increment_id, columns(next_id=LONG), "SHOP", "orders"
    )


@pytest.fixture
def records(spark):
    return create_delivery_df(
        spark,
        "orders",
        {"id": 2**60},
        {"id": 2**60, "arrival_no": 1},
        {"id": None, "amount": "1.10"},
    )


def test_process_records_routes_to_output_or_dlq_idempotently(warehouse, step, records):
    for _ in range(2):
        assert recovery.process_records(warehouse, step, records, NOW) == (2, 1, 1)
        assert values(step.output(warehouse, records).read(), "next_id") == [2**60 + 1]
        (dead_letter,) = warehouse.read("dead_letters").collect()
        assert (
            dead_letter.error_type,
            dead_letter.attempts,
            dead_letter.failed_at,
        ) == ("TypeError", 0, NOW)
        assert (
            '"id":null' in dead_letter.record
            and '"amount":1.10' in dead_letter.record
            and "Traceback" in dead_letter.traceback
        )
        logged_errors = values(
            warehouse.read("errors"), "severity", "category", "operation"
        )
        assert logged_errors == [("medium", "unknown_error", "successors")]


def test_result_with_wrong_type_is_sent_to_dlq(spark, warehouse):
    results = [
        {"next_id": 1},
        {"next_id": "two"},
        {"next_id": 2**70},
        "no mapping",
        {"next_id": None},
    ]
    step = recovery.ProcessingStep(
        "typed",
        lambda order: results[order["id"]],
        columns(next_id=LONG),
        "SHOP",
        "orders",
    )
    records = create_delivery_df(
        spark, "orders", *({"id": order_id} for order_id in range(len(results)))
    )
    assert recovery.process_records(warehouse, step, records, NOW) == (5, 2, 3)
    assert values(step.output(warehouse, records).read(), "id") == [0, 4]
    assert values(warehouse.read("dead_letters"), "origin") == [
        "typed/2",
        "typed/3",
        "typed/4",
    ]


def test_fail_fast_writes_nothing(warehouse, step, records):
    with pytest.raises(recovery.RecordProcessingError, match="1 of 2 records"):
        recovery.process_records(warehouse, step, records, NOW, fail_fast=True)
    outputs = (
        step.output(warehouse, records),
        warehouse.table("dead_letters"),
        warehouse.table("errors"),
    )
    assert not any(table.exists() for table in outputs)


def test_step_function_receives_native_python_values(spark, warehouse):
    schema = columns(
        arrival_no=INT,
        text=TEXT,
        flag=FLAG,
        weight=DOUBLE,
        price=MONEY,
        at=TIME,
        tags=ArrayType(INT),
    )
    df = create_df(
        spark,
        schema,
        [(1, "é", True, 0.5, "1.10", "9999-12-31", [1, None]), {"arrival_no": 2}],
    )
    repr_step = recovery.ProcessingStep(
        "shown",
        lambda row: {"seen": repr(list(row.values()))},
        columns(seen=TEXT),
        "SHOP",
        "things",
    )
    recovery.process_records(warehouse, repr_step, df, NOW)
    assert values(repr_step.output(warehouse, df).read(), "seen") == [
        "[1, 'é', True, 0.5, Decimal('1.10'), datetime.datetime(9999, 12, 31, 0, 0), [1, None]]",
        "[2, None, None, None, None, None, None]",
    ]


@pytest.fixture
def letters(spark):
    valid_record = {"id": "7", "email": ""}
    dlq_rows = [
        ("SHOP", "customers", valid_record, 2),
        ("SHOP", "customers", {"id": 8}, 0),
        ("SHOP", "customers", valid_record, 3),
        ("SHOP_SANDBOX", "customers", valid_record, 0),
        ("SHOP", "invoices", valid_record, 0),
    ]
    column_names = "source_system", "entity_type", "record", "attempts"
    return create_df(
        spark,
        DLQ_SCHEMA,
        [
            dict(zip(column_names, row), letter_id=n, failed_at=NOW)
            for n, row in enumerate(dlq_rows)
        ],
    )


def test_dlq_filters_match_exactly_and_are_optional(letters):
    assert values(filter_dead_letters(letters, "SHOP", "customers"), "letter_id") == [
        0,
        1,
        2,
    ]
    assert values(
        summarise_backlog(letters),
        "entity_type",
        "letter_count",
        "exhausted_count",
        "newest_letter_id",
    ) == [
        ("customers", 4, 1, 3),
        ("invoices", 1, 0, 4),
    ]


def test_interrupted_replay_resumes_without_data_loss_or_duplicates(
    warehouse, letters, monkeypatch
):
    warehouse.table("dead_letters").append(letters)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Table, "rewrite", stop)
        recovery.replay_dead_letters(warehouse)
    assert warehouse.read("dead_letters").count() == 5

    result = recovery.replay_dead_letters(warehouse)

    assert result.counts == (2, 1, 1)
    outcomes = [
        outcome for _, outcome in values(result.outcomes, "letter_id", "outcome")
    ]
    assert outcomes == ["recovered", "failed", "exhausted", "skipped", "skipped"]
    assert values(warehouse.read("dead_letters"), "letter_id", "attempts") == [
        (1, 1),
        (2, 3),
        (3, 0),
        (4, 0),
    ]
    assert values(warehouse.read("recovered_customers"), "id", "status") == [
        (7, "active")
    ]
    assert [
        recovery.land_recovered(warehouse, NOW)["bronze_customers"] for _ in range(2)
    ] == [1, 0]
