"""Idempotent insert, upsert, delete and archive operations. Each is safe to rerun after an interruption."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from shoplake.functions.dates import is_date_in, timestamp_ntz_literal
from shoplake.operators.dedup import Key, first_per_key, key_columns, last_per_key
from shoplake.operators.joins import (
    lookup_join,
    filter_new_rows,
    split_by_bloom_filter,
    anti_join,
)
from shoplake.operators.keys import get_max_key, note_highest_key, with_surrogate_keys
from shoplake.operators.stacking import union_all
from shoplake.session import create_literal_df
from shoplake.sources.scratch import materialized, materialized_with
from shoplake.sources.table import Table

# Called with the rows a merge is about to write and the existing rows they replace.
BeforeWriteHook = Callable[[DataFrame, DataFrame], object]

STORED_PARTITION_COLUMN = "_stored_in"
_MAX_BROADCAST_KEYS = 1_000_000


class BatchKeys:
    """The key columns of a batch, with statistics that are computed lazily and reused across tables."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def extent(self) -> Row:
        """The row count (``rows``) and the first column's non-null count (``filled``) and range (``low``, ``high``)."""
        first_column = self.rows.columns[0]
        stats = self.rows.agg(
            F.count("*"),
            F.count(first_column),
            F.min(first_column),
            F.max(first_column),
        )
        return stats.toDF("rows", "filled", "low", "high").first()

    def are_few(self) -> bool:
        """Return whether the key count is within the broadcast limit."""
        return self.extent.filled <= _MAX_BROADCAST_KEYS


def insert_if_absent(
    table: Table,
    rows: DataFrame,
    key: Key,
    surrogate_key: str | None = None,
    whole: bool = False,
) -> int:
    """Append the rows whose key is not yet in the table, and return the number inserted.

    Rows must be unique on ``key``. See ``anti_join_tables``.
    """
    new_rows = anti_join_tables(rows, key, table, whole=whole)
    return (
        append_with_surrogate_keys(table, new_rows, key, surrogate_key)
        if surrogate_key
        else table.append(new_rows)
    )


def anti_join_tables(
    rows: DataFrame,
    key: Key,
    *tables: Table,
    among: DataFrame | BatchKeys | None = None,
    whole: bool = False,
) -> DataFrame:
    """Return the rows whose key is in none of ``tables``. Rows must be unique on ``key``.

    ``among`` is an optional cheaper source of keys for pruning: a subset of the key columns that covers all
    their values in ``rows``. ``whole`` skips pruning, which saves two passes over the keys and suits lookup
    tables that do not grow over time.
    """
    existing = [table.read() for table in tables if table.partitions()]
    if not existing:
        return rows
    among = rows.select(*key_columns(key)) if among is None else among
    return filter_new_rows(
        rows,
        union_all(existing) if whole else prune_by_keys(union_all(existing), among),
        key,
    )


def filter_new_wide_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Like ``filter_new_rows``, but compare the keys first. Intended for wide rows that are cheap to re-read.

    The rows are not shuffled if they are all new or all exist already, for example after a source rewrite.
    """
    keys = BatchKeys(rows.select(key))
    candidates = prune_by_keys(existing, keys)
    new_keys = filter_new_rows(keys.rows, candidates, key)
    if not (count := new_keys.count()):
        return rows.limit(0)
    return (
        rows
        if count == keys.extent.rows
        else filter_new_rows(split_by_bloom_filter(rows, new_keys)[0], candidates, key)
    )


@contextmanager
def split_rivals(
    rows: DataFrame, key: str, *tables: Table, stored_as: str | None = None
) -> Iterator[tuple[DataFrame, DataFrame | None, DataFrame]]:
    """Split off possible duplicates, shuffling only keys, so that most rows skip deduplication and joins.

    Rows with a null key are dropped. Yields the rows whose key is guaranteed to be new and unique; the possible
    duplicates, or None if there are none; and the keys in ``tables`` that those may match. Pass ``stored_as``
    if the tables name the key column differently; the yielded keys use that name.
    """
    stored_key = stored_as or key
    keyed_rows = rows.filter(F.col(key).isNotNull())
    incoming_keys = keyed_rows.select(F.col(key).alias(stored_key))
    existing_keys = [
        table.read().select(stored_key) for table in tables if table.partitions()
    ]
    candidate_keys = (
        prune_by_keys(union_all(existing_keys), incoming_keys)
        if existing_keys
        else incoming_keys.limit(0)
    )
    # A key in both the batch and a table counts as a duplicate, so later lookups only need the duplicate keys.
    is_stored = F.bool_or("_stored") if existing_keys else F.lit(False)
    all_keys = union_all(
        [incoming_keys, candidate_keys.withColumn("_stored", F.lit(True))]
    )
    key_counts = all_keys.groupBy(stored_key).agg(
        F.count("*").alias("_count"), is_stored.alias("_stored")
    )
    with materialized_with(
        key_counts.filter("_count > 1").drop("_count"), F.count("*")
    ) as (duplicate_keys, duplicate_count):
        possible_duplicates, unique_rows = (
            split_by_bloom_filter(
                keyed_rows, duplicate_keys.select(F.col(stored_key).alias(key))
            )
            if duplicate_count
            else (None, keyed_rows)
        )
        yield unique_rows, possible_duplicates, (
            duplicate_keys.filter("_stored").select(stored_key)
            if existing_keys
            else candidate_keys
        )


def prune_by_keys(existing: DataFrame, keys: DataFrame | BatchKeys) -> DataFrame:
    """Prune ``existing`` at scan time, without a shuffle, to a superset of the rows that match ``keys``.

    Ids increase over time, so a range filter on the first key column lets Parquet skip most old files. If the
    keys are within the broadcast limit, a broadcast semi-join also narrows the result to exact matches.
    """
    batch = keys if isinstance(keys, BatchKeys) else BatchKeys(keys)
    (first_column, dtype), (_, non_null_count, min_key, max_key) = (
        batch.rows.dtypes[0],
        batch.extent,
    )
    if not non_null_count:
        return existing.limit(0)
    if isinstance(min_key, int):
        existing = existing.filter(F.col(first_column).between(min_key, max_key))
    elif dtype == "timestamp_ntz":
        existing = existing.filter(
            F.col(first_column).between(
                timestamp_ntz_literal(min_key), timestamp_ntz_literal(max_key)
            )
        )
    return (
        existing.join(F.broadcast(batch.rows), batch.rows.columns, "left_semi")
        if batch.are_few()
        else existing
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Assumes the join reads only key columns."""
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def append_with_surrogate_keys(
    table: Table, rows: DataFrame, key: Key, surrogate_key: str
) -> int:
    """Append the rows with new surrogate keys, all greater than the existing ones."""
    max_key = get_max_key(table, surrogate_key)
    observation = Observation()
    keyed_rows = with_surrogate_keys(
        rows, surrogate_key, key, max_key, table.partitioning, given=observation
    )
    if inserted_count := table.append(keyed_rows, gathered=True):
        note_highest_key(table, surrogate_key, observation.get["highest"])
    return inserted_count


def append_new_rows(
    table: Table, rows: DataFrame, seen: DataFrame, key: Key, timestamp_column: str
) -> int:
    """Append the rows whose ``key`` is not in ``seen``, keeping duplicates. The key must include ``timestamp_column``.

    Rows later than everything in ``seen`` are guaranteed to be new and are written without a shuffle. For the
    rest, only keys are compared; full rows are joined only if a key turns out to be missing.
    """
    watermark = None if seen.isEmpty() else seen.agg(F.max(timestamp_column)).first()[0]
    if watermark is None:
        return table.append(rows)
    is_after_watermark = F.col(timestamp_column) > timestamp_ntz_literal(watermark)
    incoming_keys = rows.filter(~is_after_watermark).select(*key_columns(key))
    incoming_keys, existing_keys = (
        incoming_keys.distinct(),
        prune_by_keys(seen, incoming_keys).select(*incoming_keys.columns).distinct(),
    )
    with materialized(
        filter_new_rows(incoming_keys, existing_keys, key)
    ) as missing_keys:
        late_rows = (
            []
            if missing_keys.isEmpty()
            else [
                lookup_join(
                    rows.filter(~is_after_watermark), missing_keys, key, "inner"
                )
            ]
        )
        return table.append(union_all([rows.filter(is_after_watermark), *late_rows]))


def load_unread(
    source: Table,
    target: Table,
    load: Callable[[DataFrame], int],
    purpose: str = "load",
) -> int:
    """Call ``load`` with the rows of ``source`` that ``target`` has not processed yet.

    No job runs if there are no such rows and ``target`` already exists. Rows from an interrupted run are
    delivered again, so ``load`` must be idempotent.
    """
    with source.unread_by(target, purpose) as rows:
        return load(rows) if rows.inputFiles() or not target.exists() else 0


def upsert(
    table: Table,
    rows: DataFrame,
    key: Key,
    before_write: BeforeWriteHook | None = None,
    matches: DataFrame | None = None,
) -> int:
    """Replace matched rows, insert unmatched rows and leave the rest unchanged. Key matching is null-safe.

    To skip the table lookup, a caller that has just joined the rows to the table can pass the materialized result
    as ``matches``: one row per input row, with the existing row's partition in ``STORED_PARTITION_COLUMN``.

    Returns the number of rows inserted or replaced.
    """
    if matches is not None:
        return _apply_changes(
            table, rows, key, *_get_change_scope(matches), before_write
        )
    if not table.partitions() and not before_write:
        return table.append(rows)
    first_column = key_columns(key)[0]
    existing = table.read()
    with materialized(rows) as incoming:
        candidates = prune_by_keys(
            existing.dropna(subset=first_column), incoming.select(first_column)
        )
        candidates = candidates.unionByName(
            existing.filter(F.col(first_column).isNull())
        )
        key_partitions = candidates.select(
            *key_columns(key), table.partitioning.value().alias(STORED_PARTITION_COLUMN)
        )
        changes = lookup_join(incoming, key_partitions, key)
        count, affected_partitions = _get_change_scope(changes)
        # The join only fans out if the table has duplicate keys; otherwise the full rows can bypass it.
        rows_to_write = (
            incoming
            if count == incoming.count()
            else changes.drop(STORED_PARTITION_COLUMN)
        )
        return _apply_changes(
            table, rows_to_write, key, count, affected_partitions, before_write
        )


def upsert_latest(
    table: Table, rows: DataFrame, key: Key, version: Sequence[str]
) -> int:
    """Upsert, keeping the row with the highest ``version`` per key regardless of arrival order or batching."""
    return _upsert_newer_rows(table, rows, key, version, newest=True, before_write=None)


def upsert_earliest(
    table: Table,
    rows: DataFrame,
    key: Key,
    version: Sequence[str],
    before_write: BeforeWriteHook | None = None,
) -> int:
    """Upsert, keeping the row with the lowest ``version`` per key regardless of arrival order or batching."""
    return _upsert_newer_rows(
        table, rows, key, version, newest=False, before_write=before_write
    )


def replace_keys(table: Table, rows: DataFrame, key: Key, partitions: set[int]) -> None:
    """Atomically insert ``rows`` and delete the existing rows with the same keys from ``partitions``."""
    candidates, unmatched = split_by_bloom_filter(
        table.read(partitions), rows.select(*key_columns(key))
    )
    table.rewrite(
        partitions,
        anti_join(candidates, rows, key).unionByName(rows),
        adding=True,
        kept=unmatched,
    )


def delete_keys(table: Table, keys: DataFrame, key: Key) -> None:
    """Delete the rows with the given keys from the table."""
    if not table.partitions():
        return
    keys = keys.select(*key_columns(key))
    if affected_partitions := table.partitions_of(
        prune_by_keys(table.read(), keys).join(
            keys.distinct(), keys.columns, "left_semi"
        )
    ):
        candidates, unmatched = split_by_bloom_filter(
            table.read(affected_partitions), keys
        )
        table.rewrite(
            affected_partitions, anti_join(candidates, keys, key), kept=unmatched
        )


def reload_dates(
    table: Table, new_rows: DataFrame, column: str, dates: Iterable[date]
) -> None:
    """Overwrite only the rows whose ``column`` falls on the given dates.

    A date with no rows in ``new_rows`` ends up empty. If the table is partitioned by ``column``, only the
    partitions for those dates are read and written.
    """
    days = sorted(set(dates))
    if not days:
        return
    if table.partitioning.source == column:
        affected_partitions = table.partitions_of(
            create_literal_df(table.spark, [(day,) for day in days], f"{column} date")
        )
    else:
        affected_partitions = table.partitions()
    is_reload_date = is_date_in(column, days)
    table.rewrite(
        affected_partitions,
        table.read(affected_partitions)
        .filter(~is_reload_date)
        .unionByName(new_rows.filter(is_reload_date)),
    )


def archive_older_than(
    live: Table, archive: Table, column: str, cutoff: datetime, key: Key
) -> None:
    """Move the rows whose ``column`` is strictly before ``cutoff`` into ``archive``.

    Rows that share ``key`` must be duplicates, and all of them are moved. The archive is written first; a
    rerun after an interruption overwrites the archived rows instead of appending them again.
    """
    is_expired = F.coalesce(F.col(column) < timestamp_ntz_literal(cutoff), F.lit(False))
    affected_partitions = live.partitions_of(live.read().filter(is_expired))
    if not affected_partitions:
        return
    expired = live.read(affected_partitions).filter(is_expired)
    archive_partitions = (
        affected_partitions
        if archive.partitioning == live.partitioning
        else archive.partitions_of(expired)
    )
    if archive_partitions & archive.partitions():
        replace_keys(archive, expired, key, archive_partitions)
    else:
        archive.append(expired)
    live.rewrite(
        affected_partitions, live.read(affected_partitions).filter(~is_expired)
    )


def _upsert_newer_rows(
    table: Table,
    rows: DataFrame,
    key: Key,
    version: Sequence[str],
    newest: bool,
    before_write: BeforeWriteHook | None,
) -> int:
    key_names = key_columns(key)
    deduplicated = (
        last_per_key(rows, key_names, version)
        if newest
        else first_per_key(rows, key_names, version)
    )
    if not table.partitions() and not before_write:
        return table.append(deduplicated)
    candidates = prune_by_keys(table.read(), rows.select(*key_names))
    row_version = F.struct(*version)
    stored_version = F.col("_stored")
    version_lookup = candidates.select(
        *key_names,
        table.partitioning.value().alias(STORED_PARTITION_COLUMN),
        row_version.alias("_stored"),
    )
    should_upsert = stored_version.isNull() | (
        row_version > stored_version if newest else row_version < stored_version
    )
    with materialized(
        deduplicated.join(version_lookup, key_names, "left")
        .filter(should_upsert)
        .drop("_stored")
    ) as changes:
        return _apply_changes(
            table,
            changes.drop(STORED_PARTITION_COLUMN),
            key_names,
            *_get_change_scope(changes),
            before_write,
        )


def _get_change_scope(changes: DataFrame) -> tuple[int, list[int]]:
    """Return the number of changed rows and the partitions containing the rows they replace."""
    return tuple(
        changes.agg(F.count("*"), F.collect_set(STORED_PARTITION_COLUMN)).first()
    )


def _apply_changes(
    table: Table,
    rows: DataFrame,
    key: Key,
    count: int,
    affected_partitions: list[int],
    before_write: BeforeWriteHook | None,
) -> int:
    """Rewrite only the partitions that contain replaced rows, or just append if every row is new."""
    if count and before_write:
        before_write(
            rows,
            table.read(affected_partitions).join(rows, key_columns(key), "left_semi"),
        )
    if affected_partitions:
        replace_keys(table, rows, key, set(affected_partitions))
    elif count:
        table.append(rows)
    return count
