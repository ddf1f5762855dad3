"""Tests for user-configurable extension points: field mappings, additional sources and SQL steps."""

import pytest

from shoplake.operators.mapping import apply_field_mappings, unify_orders
from shoplake.schemas import FIELD_MAPPING, LONG, columns
from tests.rows import create_df, values


def run_field_mappings(spark, *mappings):
    source_df = create_df(
        spark,
        "n int, code string, day date",
        [(1, "12", "2024-01-01"), (2, "twelve", None)],
    )
    mapping_rows = [
        (n, "SHOP", field, "out", rule, active)
        for n, (field, rule, active) in enumerate(mappings)
    ]
    mappings_df = create_df(spark, FIELD_MAPPING, mapping_rows)
    result = apply_field_mappings(
        source_df, mappings_df, "SHOP", columns(out=LONG), keep=["n"]
    )
    return [value for _, value in values(result.rows)], list(result.unusable)


def test_applies_latest_active_mapping(spark):
    inactive = ("n", None, False), ("n", None, None)
    assert run_field_mappings(
        spark, ("n", None, True), ("code", None, True), *inactive
    ) == ([12, None], [])
    assert run_field_mappings(spark) == ([None, None], [])


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("CAST(code AS INT) + 1", [13, None]), ("2 / (n - 1)", [None, 2])],
)
def test_rule_returns_null_on_evaluation_error(spark, rule, expected):
    assert run_field_mappings(spark, (None, rule, True)) == (expected, [])
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize(
    "rule",
    [
        None,
        "",
        "n +",
        "missing",
        "nope(n)",
        "sum(n)",
        "rank() OVER (ORDER BY n)",
        "explode(array(1, 2))",
        "*",
        "day",
    ],
)
def test_reports_invalid_mappings(spark, rule):
    assert run_field_mappings(spark, ("N", rule, True)) == ([None, None], [0])


def test_new_source_requires_only_a_column_mapping(spark):
    market_df = create_df(spark, "order_no int, state string", [(1, " paid ")])
    unified_df = unify_orders(
        {"MARKET": market_df},
        {"MARKET": {"order_id": "order_no", "order_status": "state"}},
    )
    assert values(unified_df) == [("MARKET", 1, None, None, "PAID", None, None, None)]
