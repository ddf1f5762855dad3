"""Test order-dependent operators against row-by-row references, with one key spanning many partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shoplake.operators.history import END_OF_TIME, as_of_join, get_versions_at
from shoplake.operators.ordering import with_row_numbers, with_preceding_max
from shoplake.plans.history import CUSTOMER_HISTORY, update_history
from shoplake.session import setting
from tests.rows import NOW, create_delivery_df, create_df, values


@pytest.fixture(autouse=True)
def many_slices(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "9"):
            yield


def day(number):
    return datetime(2024, 1, 1) + timedelta(days=number)


def test_row_numbers_are_consecutive_across_partitions(spark):
    ranked_df = with_row_numbers(
        spark.range(500).selectExpr("id", "id * 7 % 13 AS score"),
        [F.desc("score"), "id"],
        "rank",
    )
    assert values(ranked_df, "rank", "id") == list(
        enumerate(sorted(range(500), key=lambda n: -(n * 7 % 13)), start=1)
    )


def test_preceding_max_propagates_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 2, 2, 2, 3]), n, rng.choice([None, rng.randrange(n + 1)]))
        for n in range(400)
    ]
    expected = [
        (
            n,
            max(
                (
                    value
                    for other_key, _, value in rows[:n]
                    if other_key == key and value is not None
                ),
                default=None,
            ),
        )
        for key, n, _ in rows
    ]
    result_df = with_preceding_max(
        create_df(spark, "key int, n int, value int", rows),
        "key",
        ["n"],
        F.col("value"),
        "before",
    )
    assert values(result_df, "n", "before") == expected


def test_as_of_join_matches_version_effective_at_timestamp(spark):
    rng = random.Random(2)
    versions = [
        (rng.choice([None, 1, 2, 2]), rng.choice([None, *map(day, range(3, 30))]), n)
        for n in range(60)
    ]
    rows = [
        (n, rng.choice([None, 1, 2, 2, 3]), rng.choice([None, day(9), day(n % 33)]))
        for n in range(400)
    ]

    def get_expected_label(key, as_of):
        key_versions = [
            (effective_date, label)
            for other_key, effective_date, label in versions
            if key and other_key == key and effective_date
        ]
        candidates = [
            version for version in key_versions if as_of and version[0] <= as_of
        ]
        return max(candidates)[1] if candidates else None

    events_df = create_df(spark, "n int, key int, at timestamp_ntz", rows)
    history_df = create_df(
        spark, "key int, effective_date timestamp_ntz, label int", versions
    )
    for as_of, resolve_timestamp in (
        ("at", lambda event_time: event_time),
        (day(9), lambda _: day(9)),
        (None, lambda _: END_OF_TIME),
    ):
        actual = values(as_of_join(events_df, history_df, "key", as_of), "n", "label")
        assert actual == [
            (n, get_expected_label(key, resolve_timestamp(event_time)))
            for n, key, event_time in rows
        ]


def replay_row_by_row(records):
    last_updated_at, versions = {}, {}
    for record in records:
        key, updated_at = record["id"], record["updated_at"]
        if key and updated_at and updated_at > last_updated_at.get(key, datetime.min):
            last_updated_at[key] = updated_at
            if key not in versions or versions[key][-1]["email"] != record["email"]:
                versions.setdefault(key, []).append(record)
    return sorted(
        (
            key,
            str(version["updated_at"]),
            str(expires_at),
            expires_at == END_OF_TIME,
            version["email"],
            version["city"],
        )
        for key, key_versions in versions.items()
        for version, expires_at in zip(
            key_versions,
            [next_version["updated_at"] for next_version in key_versions[1:]]
            + [END_OF_TIME],
        )
    )


@pytest.mark.parametrize("batch_size", [150, 50])
def test_history_is_independent_of_batch_boundaries(spark, warehouse, batch_size):
    rng = random.Random(3)
    records = [
        {
            "id": rng.choice([None, 1, 2, 2, 2, 3]),
            "updated_at": rng.choice(
                [None, *(day(n // 3 + offset) for offset in range(-4, 5))]
            ),
            "email": rng.choice([None, "a@shop.example", "b@shop.example"]),
            "city": f"city {n}",
        }
        for n in range(150)
    ]
    keys = set()
    for start in range(0, len(records), batch_size):
        batch_df = create_delivery_df(
            spark, "customers", *records[start : start + batch_size], first_no=start
        )
        update_history(warehouse, CUSTOMER_HISTORY, batch_df, NOW)
        previous_keys = keys
        keys = set(
            values(warehouse.read(CUSTOMER_HISTORY.table), "customer_key", "city")
        )
        assert previous_keys <= keys and len(dict(keys)) == len(keys)
    columns = (
        "customer_id",
        "effective_date",
        "expiration_date",
        "is_current",
        "email",
        "city",
    )
    assert values(
        warehouse.read(CUSTOMER_HISTORY.table), *columns
    ) == replay_row_by_row(records)


def test_late_change_older_than_noop_update_is_dead_lettered_once(spark, warehouse):
    def create_change(day_offset, email):
        return {"id": 1, "updated_at": day(day_offset), "email": email}

    first_df = create_delivery_df(
        spark,
        "customers",
        create_change(1, None),
        create_change(2, "a"),
        create_change(5, " A "),
    )
    second_df = create_delivery_df(
        spark, "customers", create_change(4, "late"), create_change(6, "b"), first_no=4
    )
    for batch_df in (first_df, second_df, second_df, first_df):
        update_history(warehouse, CUSTOMER_HISTORY, batch_df, NOW)
    history_df = warehouse.read(CUSTOMER_HISTORY.table)
    assert values(history_df, "email") == [None, "a", "b"]
    assert (
        values(get_versions_at(history_df, day(2)), "email"),
        values(get_versions_at(history_df), "email"),
    ) == (["a"], ["b"])
    assert values(
        warehouse.read("dead_letters"), F.get_json_object("record", "$.email")
    ) == ["late"]
