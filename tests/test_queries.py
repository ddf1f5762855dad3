"""Compare each built-in query with its reference SQL, checking invariants for columns with no exact expected value."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoplake.queries import (
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from shoplake.queries.common import NOW
from tests.comparing import collect_spark_rows, collect_sql_rows

JSON_COLUMNS = (
    "shipping_address",
    "items_json",
    "addresses",
    "images",
    "categories",
    "options",
    "raw_data",
    "shop_order_ship_to",
)

# Candidate natural keys for each surrogate key; the first one present in the query result is used.
NATURAL_KEYS = {
    "customer_key": [("matched_customer_id",), ("customer_id", "effective_date")],
    "product_key": [("product_id",)],
    "order_key": [("order_id",)],
    "order_item_key": [("order_id", "item_position")],
    "payment_method_key": [("payment_method",)],
    "shipping_method_key": [("shipping_method",)],
    "method_key": [("method_name",)],
}

MEASURED_COLUMNS = ("load_duration_seconds", "load_rate_records_per_sec")


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries four at a time, since a single query leaves most cores idle on this small dataset."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(
            lambda query=query: collect_spark_rows(query(spark.newSession(), data_dir))
        )
        for query in (item.callspec.params["query"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


def assert_valid_surrogate_keys(rows, key):
    """Assert that surrogate keys are positive, map one-to-one to natural keys, and increase across runs."""
    natural_key = next(
        columns for columns in NATURAL_KEYS[key] if set(columns) <= rows[0].keys()
    )
    key_pairs = {
        (row[key], tuple(row[name] for name in natural_key))
        for row in rows
        if row[key] is not None
    }
    assert (
        len(key_pairs)
        == len({surrogate for surrogate, _ in key_pairs})
        == len({natural for _, natural in key_pairs})
    )
    assert all(surrogate > 0 for surrogate, _ in key_pairs)
    if timestamp_col := next(
        (name for name in ("effective_date", "created_at") if name in rows[0]), None
    ):
        latest_run_flags = [
            row[timestamp_col] == NOW for row in sorted(rows, key=lambda row: row[key])
        ]
        assert latest_run_flags == sorted(latest_run_flags)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (quality.approx_column_cardinality, quality_sql.EXACT_COLUMN_CARDINALITY),
        (reports.approx_unique_customers, reports_sql.EXACT_UNIQUE_CUSTOMERS),
    ],
    ids=["approx_column_cardinality", "approx_unique_customers"],
)
def test_estimates_are_close_to_exact_counts(spark, data_dir, query, sql):
    def get_counts_by_group(rows):
        return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}

    estimates = get_counts_by_group(collect_spark_rows(query(spark, data_dir)))
    assert estimates == pytest.approx(
        get_counts_by_group(collect_sql_rows(sql, data_dir)), rel=0.05, abs=2
    )
