"""Tests for query plan properties that affect scalability, such as skew handling, shuffles and pruning."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from shoplake.operators import joins, merge
from shoplake.operators.dedup import first_per_key
from shoplake.operators.joins import lookup_join, filter_new_rows
from shoplake.operators.keys import with_surrogate_keys
from shoplake.plans import layers
from shoplake.queries import common, extraction, operations, quality, reports
from shoplake.session import setting
from shoplake.sources.table import Table, partition_by_month

ROW_COUNT = 90_000

# Lower the thresholds so the test data behaves like a table too large to broadcast or fit in one task.
SMALL_LIMITS = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with ExitStack() as stack:
        for name, value in SMALL_LIMITS.items():
            stack.enter_context(setting(spark, name, value))
        yield spark.range(0, ROW_COUNT, 1, 16).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
        )


def test_lookup_join_splits_skewed_key_after_deduplication(skewed):
    lookup_df = first_per_key(skewed, "key", ["id"]).selectExpr("key", "id AS first_id")
    partition_stats_df = (
        lookup_join(skewed, lookup_df, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.count("first_id"), F.max("payload"))
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == ROW_COUNT and max(partition_sizes) < ROW_COUNT / 10


def test_partial_deduplication_runs_before_single_shuffle(spark, skewed):
    plan = get_executed_plan(
        filter_new_rows(
            first_per_key(skewed, "key", ["id"]), spark.range(9).toDF("key"), "key"
        )
    )
    plan_nodes = re.findall(r"Exchange|WindowGroupLimit.*Partial|Range", plan)
    assert [node.split()[0] for node in plan_nodes] == [
        "Exchange",
        "WindowGroupLimit",
        "Range",
        "Exchange",
        "Range",
    ]


def test_small_batch_merge_pushes_down_key_filter(spark, warehouse, skewed):
    table = warehouse.declare("large", skewed.schema)
    table.append(skewed)
    plan = get_executed_plan(merge.prune_by_keys(table.read(), spark.range(500, 600)))
    assert (
        "GreaterThanOrEqual(id,500)" in plan and "Exchange hashpartitioning" not in plan
    )


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_upsert_is_correct_regardless_of_bloom_filter_saturation(
    spark, warehouse, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(300).selectExpr(
        "nullif(id, 0) AS id", "DATE '2024-01-01' AS day", "0 AS version"
    )
    table = warehouse.declare("sifted", df.schema, partition_by_month("day", "month"))
    table.append(df)
    assert (
        merge.upsert(
            table, df.where("nvl(id, 0) % 5 = 0").withColumn("version", F.lit(1)), "id"
        )
        == 60
    )
    actual = sorted((key or 0, version) for key, _, version in table.read().collect())
    assert actual == [(key, int(key % 5 == 0)) for key in range(300)]


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, skewed):
    df = skewed.withColumn("day", F.expr("DATE '2024-01-01'"))
    table = warehouse.declare("hot", df.schema, partition_by_month("day", "month"))
    table.append(df)
    assert len(table.read().inputFiles()) > 8


def test_surrogate_key_generation_splits_skewed_partition(warehouse, skewed):
    df = skewed.withColumn("day", F.expr("DATE '2024-01-01'"))
    keyed_df = with_surrogate_keys(
        df, "number", "id", layout=partition_by_month("day", "month"), lane_bytes=10_000
    )
    partition_sizes = (
        keyed_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("number"))
        .collect()
    )
    assert (
        keyed_df.select("number").distinct().count() == ROW_COUNT
        and max(size for _, size in partition_sizes) < ROW_COUNT / 8
    )


def test_order_fact_load_shuffles_orders_three_times(
    spark, data_dir, warehouse, skewed, monkeypatch
):
    orders_df = common.orders(spark, data_dir)
    save_calls = []
    layers.load_customer_dimension(
        warehouse, common.customers(spark, data_dir), common.NOW
    )
    monkeypatch.setattr(
        Table,
        "_save",
        lambda _, df, path, gather: save_calls.append((get_executed_plan(df), gather)),
    )
    layers.load_order_facts(warehouse, orders_df, common.NOW)
    ((plan, shuffled_on_write),) = save_calls
    exchanges = [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "_their_customer_id" not in line
    ]
    assert len(exchanges) == 3 and not shuffled_on_write


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_overview,
        reports.order_details,
        reports.customer_distribution,
        reports.sales_kpis,
        reports.year_orders_slice,
        reports.top_products,
        reports.top_cities,
        reports.erp_shop_reconciliation,
        quality.calendar_coverage,
        quality.orphan_keys,
        quality.profile_orders,
        quality.quality_rule_suite,
        operations.run_alerts,
        extraction.erp_order_lookup,
        extraction.cap_records_per_run,
    ],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, data_dir, query):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop",
        get_executed_plan(query(spark, data_dir)),
    )


def test_report_prunes_unused_columns(spark, data_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)]",
        get_executed_plan(reports.sales_overview(spark, data_dir)),
    )
    assert re.findall(r"(\w+)#", columns) == [
        "arrival_no",
        "loaded_at",
        "id",
        "status",
        "amount",
        "currency",
        "customer_id",
        "created_at",
    ]
    assert (
        get_executed_plan(reports.order_details(spark, data_dir)).count("FileScan") == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.top_products,
        reports.erp_shop_reconciliation,
        quality.validate_payload_keys,
        extraction.erp_order_lookup,
    ],
)
def test_json_is_parsed_once(spark, data_dir, query):
    with setting(spark, "spark.sql.maxMetadataStringLength", "4"):
        assert get_executed_plan(query(spark, data_dir)).count("parseJson") == 1
