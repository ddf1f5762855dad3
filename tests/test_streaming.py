"""Each stream gets shuffled rows, is killed in the middle of a batch and resumed, and must equal the batch job."""

import random
from datetime import datetime, timedelta
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException

from shoplake.operators import incremental, marts, monitoring, silver
from shoplake.operators.dedup import last_per_key
from shoplake.plans.retention import apply_retention
from shoplake.schemas import INPUT_TABLES
from shoplake.sources.table import Table, get_archive_table
from shoplake.streaming.files import replay, read_parquet_stream
from shoplake.streaming.orders import (
    add_sales,
    ingest_orders,
    replicate_orders,
    summarise_sales,
)
from shoplake.streaming.requests import watch_requests
from tests.rows import NOW, create_delivery_df, create_df, stop, values

BATCH_COUNT = 3


def timestamp_at_hour(number):
    return datetime(2024, 1, 30) + timedelta(hours=number)


@pytest.fixture
def drain(spark, warehouse, tmp_path, monkeypatch):
    def run(start, input_name, rows, stop_after_writing):
        """Stream the rows and some copies, stopping once right after the second write to the given table."""
        schema = INPUT_TABLES[input_name]
        folder = str(tmp_path / "incoming")
        shuffled = random.Random(5).sample(rows + rows[::4], len(rows + rows[::4]))
        for batch in range(BATCH_COUNT):
            create_df(spark, schema, shuffled[batch::BATCH_COUNT]).coalesce(
                1
            ).write.mode("append").parquet(folder)
        writes = []

        def write_then_stop(table, write, *arguments, **options):
            written = write(table, *arguments, **options)
            if table.path.endswith(stop_after_writing):
                writes.append(written)
                return stop() if len(writes) == 2 else written
            return written

        for write in (Table.append, Table.rewrite):
            monkeypatch.setattr(
                Table, write.__name__, partialmethod(write_then_stop, write)
            )
        stream = read_parquet_stream(spark, folder, schema, batch_bytes=1)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start(warehouse, stream).awaitTermination()
        start(warehouse, stream).awaitTermination()
        return create_df(spark, schema, rows)

    return run


@pytest.fixture
def deliveries():
    draw = random.Random(4)
    return [
        {
            "arrival_no": n,
            "loaded_at": timestamp_at_hour(draw.randrange(4)),
            "source_system": "SHOP",
            "id": draw.choice([None, *range(25)]),
            "status": draw.choice([" Completed", "pending", None]),
            "customer_id": draw.choice([None, 1, 2]),
            "created_at": draw.choice(
                [None, datetime(1970, 1, 1), timestamp_at_hour(24 * draw.randrange(30))]
            ),
            "total_amount": draw.choice([None, n]),
        }
        for n in range(80)
    ]


def test_orders_land_once_in_any_order(warehouse, drain, deliveries):
    everything = drain(
        ingest_orders, "shop_orders", deliveries, stop_after_writing="bronze_orders"
    )
    assert values(warehouse.read("bronze_orders"), *everything.columns) == values(
        silver.get_earliest_records(everything)
    )
    assert (
        warehouse.read("dead_letters").count()
        == everything.filter("id IS NULL").count()
        > 0
    )


@pytest.mark.parametrize("table", ["live_sales_summary", "streamed_sales"])
def test_the_summary_equals_that_of_one_batch(warehouse, drain, deliveries, table):
    everything = drain(
        summarise_sales, "shop_orders", deliveries, stop_after_writing=table
    )
    expected = marts.sales_summary(silver.silver_orders(everything, NOW))
    assert values(warehouse.read("live_sales_summary")) == values(expected)


def test_a_day_disappears_when_its_only_order_turns_out_to_be_of_another(
    spark, warehouse
):
    schema = warehouse.table("streamed_sales").schema
    for arrival_no, day in ((2, "2024-02-01"), (1, "2024-01-01")):
        sale = {
            "order_id": 1,
            "loaded_at": NOW,
            "arrival_no": arrival_no,
            "order_date": day,
        }
        add_sales(warehouse, create_df(spark, schema, [sale]))
    assert values(warehouse.read("live_sales_summary"), "summary_date") == [
        "2024-01-01"
    ]


def test_a_late_change_never_overwrites_a_newer_one(warehouse, drain):
    draw = random.Random(6)
    changes = [
        dict(
            start_lsn=n // 3,
            seqval=n % 3,
            operation=draw.randint(1, 4),
            id=n % 9,
            created_at=timestamp_at_hour(n * 20),
        )
        for n in range(60)
    ]
    everything = drain(
        replicate_orders, "order_changes", changes, stop_after_writing="order_replica"
    )
    replica = warehouse.read("order_replica")
    expected = last_per_key(
        incremental.get_after_images(everything), "id", incremental.LOG_ORDER
    )
    assert values(replica) == values(expected, *replica.columns)


def test_no_request_is_too_late_or_counted_twice(warehouse, drain):
    failed = {1, *range(2, 45, 3)}
    requests = [
        {
            "request_id": n,
            "requested_at": timestamp_at_hour(n % 3 * 400),
            "endpoint": "orders",
            "success": n not in failed,
        }
        for n in range(45)
    ]
    everything = drain(
        watch_requests, "request_log", requests, stop_after_writing="streamed_requests"
    )
    stored = warehouse.read("request_hours")
    assert values(stored) == values(monitoring.compute_hourly_failures(everything))
    assert values(stored, "failed_count", "alert_level") == [
        (0, "ok"),
        (1, "warning"),
        (15, "critical"),
    ]


def get_replay_batch_sizes(spark, path, rows, **options):
    table = spark.range(0, rows, 1, 1).selectExpr("xxhash64(id) AS id")
    sizes = []
    table.write.parquet(str(path))
    stream = replay(spark, str(path), table.schema, **options).writeStream
    counting = stream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    counting.trigger(availableNow=True).start().awaitTermination()
    return sorted(sizes)


def test_a_table_of_one_file_is_replayed_in_several_batches(spark, tmp_path):
    assert get_replay_batch_sizes(spark, tmp_path / "table", 10, batches=3) == [2, 4, 4]


def test_batches_do_not_grow_with_the_table(spark, tmp_path):
    small, large = (
        get_replay_batch_sizes(spark, tmp_path / str(n), n, batch_bytes=90_000)
        for n in (40_000, 120_000)
    )
    assert (sum(small), sum(large)) == (40_000, 120_000) and max(
        small + large
    ) <= 90_000 / 8


def test_an_archived_order_is_not_landed_again_by_a_later_version(
    spark, warehouse, tmp_path
):
    folder = str(tmp_path / "incoming")
    schema = INPUT_TABLES["shop_orders"]
    early = [{"id": 1}, {}]
    late = [{}, {"id": 1, "loaded_at": NOW}, {"id": 2, "loaded_at": NOW}]
    for first_no, records in enumerate((early, late), start=1):
        create_delivery_df(spark, "orders", *records, first_no=first_no).write.mode(
            "append"
        ).parquet(folder)
        ingest_orders(
            warehouse,
            read_parquet_stream(spark, folder, schema),
            clock=lambda: timestamp_at_hour(0),
        ).awaitTermination()
        apply_retention(warehouse, NOW)
    assert values(warehouse.read("bronze_orders"), "id") == [2]
    assert get_archive_table(warehouse.table("dead_letters")).read().count() == 1
