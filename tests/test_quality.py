import statistics
from datetime import date

import pytest

from shoplake.operators import silver
from shoplake.quality import contracts, metrics, profiling, rules
from shoplake.schemas import RAW_ORDER
from tests.rows import NOW, create_delivery_df, create_df, values

NAN = float("nan")


@pytest.fixture
def stock(spark):
    rows = [(1, "Lamp", 10.5, True), (2, None, 20.5, False), (3, "lamp", 30.5, True)]
    return create_df(spark, "id int, name string, price double, listed boolean", rows)


def test_contract_verdicts(stock):
    contracts_by_name = {
        "sound": contracts.Contract(
            {"id": "int", "name": "string", "price": "dict"}, not_null=["id"]
        ),
        "broken": contracts.Contract(
            {"name": "string", "sku": "string"}, not_null=["name"]
        ),
    }
    findings_df = contracts.check_contracts(stock, contracts_by_name)
    assert values(findings_df) == [
        ("broken", "name", True, True, 1, "error"),
        ("broken", "sku", False, None, None, "error"),
        ("sound", "id", True, True, 0, "ok"),
        ("sound", "name", True, True, 1, "ok"),
        ("sound", "price", True, False, 0, "warning"),
    ]
    assert values(contracts.summarize_contract_results(findings_df)) == [
        ("broken", False),
        ("sound", True),
    ]
    assert set(
        values(contracts.check_contracts(stock.limit(0), contracts_by_name), "verdict")
    ) == {"warning"}
    with pytest.raises(ValueError, match="unknown type families"):
        contracts.Contract({"id": "integer"})


def test_profile_statistics(stock):
    stats = {row.column_name: row for row in profiling.profile(stock).collect()}
    assert (
        stats["price"].mean_value,
        stats["price"].std_value,
        stats["price"].max_value,
    ) == (20.5, 10.0, 30.5)
    assert (
        stats["name"].null_count,
        stats["name"].unique_count,
        stats["name"].mean_value,
    ) == (1, 2, None)
    assert (
        stats["listed"].mean_value,
        stats["id"].table_null_percentage,
    ) == pytest.approx((2 / 3, 100 / 12))


def test_stddev_is_numerically_stable_for_large_ids(spark):
    ids = range(10**14, 10**14 + 5000)
    (stddev,) = values(profiling.profile(spark.range(ids.start, ids.stop)), "std_value")
    assert stddev == pytest.approx(statistics.stdev(ids), rel=1e-12)


def test_profiling_handles_edge_case_columns_and_empty_input(spark):
    rows = [(0.0, ["a, b"], None), (-0.0, ["a", "b"], None), (NAN, [None], None)]
    edge_cases_df = create_df(
        spark, "`a.b` double, `two words` array<string>, nothing string", rows
    )
    assert values(
        profiling.profile(edge_cases_df), "column_name", "null_count", "unique_count"
    ) == [
        ("a.b", 1, 1),
        ("nothing", 3, 0),
        ("two words", 0, 3),
    ]
    assert values(profiling.estimate_cardinality(edge_cases_df)) == [
        ("a.b", 3, 2),
        ("nothing", 0, 0),
        ("two words", 3, 3),
    ]
    assert (
        values(
            profiling.profile(edge_cases_df.limit(0)), "row_count", "null_percentage"
        )
        == [(0, 0.0)] * 3
    )


def test_default_checks_count_duplicate_rows_and_null_values(spark):
    unique_rows = [(None, "x", 1.0), ("x", "", NAN), ("x", "", None)]
    df = create_df(
        spark, "a string, b string, c double", [("x", None, 1.0)] * 3 + unique_rows
    )
    assert values(profiling.run_checks(df)) == [
        ("no_duplicate_rows", 2, False, 2),
        ("no_null_values", 6, False, 2),
    ]
    with pytest.raises(ValueError, match="unknown checks: no_typos"):
        profiling.run_checks(df, ["no_typos"])


def test_schema_drift(spark):
    old_df = create_df(
        spark,
        "text string",
        [({"gone": 1, "id": 1, "vague": None},), ({"id": 1.5},), ("[1]",)],
    )
    new_df = create_df(
        spark, "text string", [({"id": "1", "vague": 1, "ID": None},), ({"id": 2},)]
    )
    assert values(contracts.detect_schema_drift(old_df, new_df, "text")) == [
        ("ID", None, "", "added"),
        ("gone", "number", None, "removed"),
        ("id", "number", "number,string", "retyped"),
        ("vague", "", "number", "same"),
    ]


def test_rules_follow_their_configuration(spark):
    raw_df = create_df(
        spark,
        RAW_ORDER,
        [{"raw_data": {"id": 1}}, {"raw_data": {"id": "1"}}, {"raw_data": "[]"}],
    )
    configured_rules = [
        rules.Rule("no_duplicates", "low"),
        rules.Rule("valid_data_types", "high", enabled=False),
    ]
    assert values(rules.check_raw_orders(raw_df, NOW, configured_rules)) == [
        ("no_duplicates", "low", 3, 1, False)
    ]
    assert values(rules.check_raw_orders(raw_df, NOW, configured_rules[1:])) == []
    with pytest.raises(ValueError, match="unknown rules"):
        rules.check_raw_orders(raw_df, NOW, [rules.Rule("no_typos", "low")])


def test_invalid_order_does_not_fall_back_to_earlier_version(spark):
    required_fields = {"customer_id": 1, "created_at": NOW}
    totals = [(1, 5), (1, -5), (2, 0), (2, None)]
    orders_df = create_delivery_df(
        spark,
        "orders",
        *(
            {"id": key, "total_amount": total, **required_fields}
            for key, total in totals
        )
    )
    result = rules.validate_orders(orders_df, NOW)
    assert values(result.valid, "arrival_no") == [3]
    assert result.counts.first().asDict() == {
        "null_rows": 1,
        "duplicate_rows": 1,
        "valid_rows": 1,
    }
    with pytest.raises(ValueError, match="missing: customer_id"):
        rules.validate_orders(orders_df.drop("customer_id"), NOW)


def test_daily_null_rates_handle_window_boundaries(spark):
    boundary_rows = [
        ("2024-12-30 02:00", "2024-12-29 02:00", None),
        ("2024-12-30 02:00", "2024-12-29 01:59:59", None),
        ("2024-12-30 02:00:00.000001", "2042-01-01", 1),
        ("2024-12-30 02:00", None, None),
    ]
    orders_df = create_df(
        spark,
        "first_loaded_at timestamp_ntz, order_date timestamp_ntz, customer_id bigint",
        boundary_rows,
    )
    null_rates_df = metrics.compute_daily_null_rates(
        orders_df, "customer_id", "nulls", date(2024, 12, 29), NOW
    )
    assert values(
        null_rates_df, "metric_date", "order_count", "metric_value", "status"
    ) == [
        ("2024-12-29", 0, None, "PASS"),
        ("2024-12-30", 1, "100.00", "FAIL"),
        ("2024-12-31", 1, "0.00", "PASS"),
        ("2025-01-01", 1, "0.00", "PASS"),
    ]
