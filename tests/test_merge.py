from datetime import date, datetime
from functools import partial
from itertools import permutations
from pathlib import Path

import pytest

from shoplake.operators import merge
from shoplake.operators.keys import with_surrogate_keys
from shoplake.plans.retention import get_archive_table, compact
from shoplake.sources.table import Table, partition_by_month
from tests.rows import Stopped, create_df, stop, values

SCHEMA = "id bigint, day timestamp_ntz, version int"


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, SCHEMA, records)


@pytest.fixture
def table(warehouse, rows):
    return warehouse.declare("table", rows().schema, partition_by_month("day", "month"))


def test_insert_if_absent_does_not_update_existing_rows(table, rows):
    assert merge.insert_if_absent(table, rows((1, None, 1)), "id") == 1
    assert merge.insert_if_absent(table, rows((1, None, 2), (2, None, 2)), "id") == 1
    assert values(table.read(), "id", "version") == [(1, 1), (2, 2)]


def test_append_new_rows_keeps_batch_duplicates_and_loads_late_arrivals(table, rows):
    initial_rows = [(1, "2024-01-02", 0)] * 2
    new_rows = [(2, "2024-01-01", 0), (3, "2024-01-03", 0)]
    for batch, expected_count in (
        (initial_rows, 2),
        (initial_rows, 0),
        (initial_rows + new_rows, 2),
    ):
        assert (
            merge.append_new_rows(
                table, rows(*batch), table.read(), ["id", "day"], "day"
            )
            == expected_count
        )
    assert values(table.read(), "id") == [1, 1, 2, 3]


def test_upsert_updates_inserts_and_preserves_rows_with_null_safe_keys(table, rows):
    merge.upsert(
        table,
        rows((1, "2024-01-01", 1), (2, "2024-02-01", 1), (None, "2024-02-01", 1)),
        "id",
    )
    january_files = table.read([202401]).inputFiles()
    merge.upsert(
        table, rows((2, "2024-03-01", 2), (3, "2024-03-01", 2), (None, None, 2)), "id"
    )
    assert values(table.read(), "id", "version") == [(None, 2), (1, 1), (2, 2), (3, 2)]
    assert table.read([202401]).inputFiles() == january_files


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_upsert_latest_keeps_latest_version_across_partitions_in_any_order(
    table, rows, order
):
    versions = [(1, "2024-01-01", None), (1, "2024-02-01", 1), (1, None, 2)]
    for index in order:
        merge.upsert_latest(
            table, rows(versions[index], (None, None, 9)), "id", ["version"]
        )
    assert values(table.read()) == [(1, None, 2)]


def test_upsert_latest_writes_nothing_for_replayed_batch(table, rows):
    batch_df = rows((1, "2024-01-01", 1), (1, "2024-01-01", 2))
    merge.upsert_latest(table, batch_df, "id", ["version"])
    files = table.read().inputFiles()
    assert merge.upsert_latest(table, batch_df, "id", ["version"]) == 0
    assert table.read().inputFiles() == files


def test_load_unread_processes_each_write_once_unless_interrupted(
    warehouse, table, rows
):
    target = warehouse.declare("target", table.schema)
    table.append(rows((1, "2024-01-01", 1), (None, "2024-02-01", 1)))
    assert merge.load_unread(table, target, target.append) == 2
    table.append(rows((2, "2024-01-01", 1)))
    with pytest.raises(Stopped):
        merge.load_unread(table, target, stop)
    assert merge.load_unread(table, target, target.append) == 1
    assert merge.load_unread(table, target, stop) == 0
    assert values(target.read(), "id") == [None, 1, 2]


def test_load_unread_reprocesses_write_read_mid_commit(warehouse, table, rows):
    target = warehouse.declare("target", table.schema)
    table.append(rows((1, "2024-01-01", 1), (2, "2024-02-01", 1)))
    committed_path = next(Path(table.path, "month=202402").glob("*.parquet"))
    uncommitted_path = committed_path.rename(committed_path.with_name("_uncommitted"))
    load = partial(merge.insert_if_absent, target, key="id")
    assert merge.load_unread(table, target, load) == 1
    uncommitted_path.rename(committed_path)
    assert merge.load_unread(table, target, load) == 1


def test_upsert_does_not_rewrite_insert_only_partition(table, rows):
    table.append(rows((1, "2024-01-01", 1), (2, "2024-02-01", 1)))
    february_files = set(table.read([202402]).inputFiles())
    merge.upsert(table, rows((1, "2024-02-02", 2)), "id")
    assert february_files < set(table.read([202402]).inputFiles())
    assert values(table.read(), "id", "version") == [(1, 2), (2, 1)]


def test_reload_dates_preserves_other_dates_and_can_empty_a_partition(table, rows):
    table.append(
        rows(
            (1, "2024-01-30", 1),
            (2, "2024-01-31 23:59", 1),
            (3, "2024-02-01", 1),
            (4, None, 1),
        )
    )
    source_df = rows((1, "2024-01-30", 2), (5, "2024-01-31", 2), (6, None, 2))
    for _ in range(2):
        merge.reload_dates(
            table, source_df, "day", [date(2024, 1, 31), date(2024, 2, 1)]
        )
        assert values(table.read(), "id", "version") == [(1, 1), (4, 1), (5, 2)]


def test_archiving_does_not_lose_or_duplicate_rows_after_failure(
    table, rows, monkeypatch
):
    expired_rows = [(1, "2024-01-01", 1), (1, "2024-01-01", 1), (None, "2024-02-09", 1)]
    table.append(rows(*expired_rows, (2, "2024-02-10", 1), (3, None, 1)))
    archive_args = table, get_archive_table(table), "day", datetime(2024, 2, 10), "id"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "rewrite", stop)
        merge.archive_older_than(*archive_args)
    assert table.read().count() == 5
    for _ in range(2):
        merge.archive_older_than(*archive_args)
        assert (
            values(table.read(), "id"),
            values(get_archive_table(table).read(), "id"),
        ) == ([2, 3], [None, 1, 1])


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    for key, day in enumerate(["2024-01-01"] * 3 + ["2024-02-01"] * 2):
        table.append(rows((key, day, 1)))
    assert [compact(table, min_files=3) for _ in range(2)] == [[202401], []]
    assert [len(table.file_sizes(month)) for month in (202401, 202402)] == [1, 2]
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]


def test_surrogate_keys_are_unique_deterministic_and_above_existing_max(spark):
    keys, repartitioned_keys = (
        dict(
            with_surrogate_keys(
                spark.range(0, 50_000, 1, num_partitions), "key", "id", 70
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert keys == repartitioned_keys
    assert len(set(keys.values())) == 50_000 and min(keys.values()) > 70
