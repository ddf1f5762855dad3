"""Slowly changing dimensions (SCD Type 2): history merges and point-in-time lookups.

A version is valid from its ``effective_date``, inclusive, to its ``expiration_date``, exclusive. A
change is a row with the business key, the attributes, the ``effective_date`` at which the source changed
the record, and an ``arrival`` column that defines the processing order.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.dedup import first_per_key, last_per_key
from shoplake.operators.joins import lookup_join
from shoplake.operators.keys import get_max_key, with_surrogate_keys
from shoplake.operators.merge import prune_by_keys, replace_keys
from shoplake.operators.ordering import with_preceding_max
from shoplake.operators.stacking import union_all
from shoplake.sources.scratch import materialized
from shoplake.sources.table import Table

END_OF_TIME = datetime(9999, 12, 31)

# Change types: opens a new version, confirms the current one, arrived out of order, or was already merged.
OPENS = "opens"
CONFIRMS = "confirms"
LATE = "late"
SEEN = "seen"

_SCD_METADATA_COLUMNS = (
    "expiration_date",
    "is_current",
    "confirmed_at",
    "confirmed_by",
)


def merge_history(
    dimension: Table,
    changes: DataFrame,
    key: str,
    surrogate_key: str,
    tracked_columns: Sequence[str],
    on_late_changes: Callable[[DataFrame], object] | None = None,
) -> None:
    """Merge a batch of changes into an SCD Type 2 dimension.

    A new value in any of ``tracked_columns`` expires the current version and opens the next. A batch may
    change a key any number of times. Changes older than one that arrived earlier are passed to
    ``on_late_changes``. The current version records the latest change that confirmed it, so the merge is
    idempotent and the result does not depend on batch boundaries.
    """
    keys = changes.select(key)
    current = prune_by_keys(get_versions_at(dimension.read()), keys).join(
        keys.distinct(), key, "left_semi"
    )
    with materialized(
        _detect_changes(changes, key, tracked_columns, current)
    ) as classified:
        change_types = {
            change_type
            for (change_type,) in classified.select("verdict").distinct().collect()
        }
        if on_late_changes and LATE in change_types:
            on_late_changes(classified.filter(F.col("verdict") == LATE).drop("verdict"))
        if change_types.isdisjoint({OPENS, CONFIRMS}):
            return
        inserts = classified.filter(F.col("verdict") == OPENS).drop(
            "verdict", "arrival"
        )
        new_versions = with_surrogate_keys(
            inserts,
            surrogate_key,
            [key, "effective_date"],
            get_max_key(dimension, surrogate_key),
        )
        confirmations = (
            classified.filter(F.col("verdict").isin(OPENS, CONFIRMS))
            .groupBy(key)
            .agg(
                F.max("effective_date").alias("confirmed_at"),
                F.max("arrival").alias("confirmed_by"),
            )
        )
        versions = lookup_join(
            current.drop(*_SCD_METADATA_COLUMNS).unionByName(new_versions),
            confirmations,
            key,
            "inner",
        )
        with materialized(_with_validity(versions, key)) as updated:
            replace_keys(
                dimension, updated, surrogate_key, dimension.partitions_of(current)
            )


def filter_in_order_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the changes with a later ``effective_date`` than every earlier arrival for the same key."""
    return (
        _detect_changes(changes, key, [key])
        .filter(F.col("verdict").isin(OPENS, CONFIRMS))
        .drop("verdict")
    )


def get_versions_at(dimension: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the versions valid at ``as_of``, or the current versions if it is ``None``."""
    if as_of is None:
        return dimension.filter("is_current")
    as_of_ts = timestamp_ntz_literal(as_of)
    return dimension.filter(
        (F.col("effective_date") <= as_of_ts) & (F.col("expiration_date") > as_of_ts)
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str | datetime | None = None
) -> DataFrame:
    """Join each row to the version of its key with the latest ``effective_date`` on or before ``at``.

    ``at`` is a column of ``rows``, a fixed timestamp, or ``None`` for the current version. Ties on the date
    are broken by the other columns, left to right. If no version matches, the added columns are null.

    When ``at`` is a column, rows and versions are unioned into one timeline instead of range-joined, so a
    key with n rows and m versions produces n + m intermediate rows rather than n * m.
    """
    attributes = [
        "effective_date",
        *(name for name in versions.columns if name not in (key, "effective_date")),
    ]
    valid_versions = versions.filter(
        F.col(key).isNotNull() & F.col("effective_date").isNotNull()
    )
    if not isinstance(at, str):
        candidates = (
            valid_versions
            if at is None
            else valid_versions.filter(
                F.col("effective_date") <= timestamp_ntz_literal(at)
            )
        )
        return lookup_join(
            rows,
            last_per_key(candidates, key, attributes).select(key, *attributes),
            key,
        )
    timeline = union_all(
        [
            rows.withColumn("_at", F.col(at)),
            valid_versions.select(
                key,
                F.col("effective_date").alias("_at"),
                F.struct(*attributes).alias("_version"),
            ),
        ]
    )
    is_input_row = F.col("_version").isNull()
    # The hash acts as a salt, so rows with the same key and timestamp can span several sort ranges.
    order_by = ["_at", is_input_row, F.xxhash64(*rows.columns)]
    matched = with_preceding_max(timeline, key, order_by, F.col("_version"), "_found")
    return matched.filter(is_input_row).select(*rows.columns, "_found.*")


def _detect_changes(
    changes: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    current: DataFrame | None = None,
) -> DataFrame:
    """Classify each change against the latest preceding one, from either the batch or the stored version."""
    timeline = first_per_key(changes, [key, "effective_date"], ["arrival"]).withColumn(
        "_stored", F.lit(False)
    )
    if current is not None:
        stored_changes = current.selectExpr(
            key,
            *tracked_columns,
            "confirmed_at AS effective_date",
            "confirmed_by AS arrival",
            "true AS _stored"
        )
        timeline = union_all([timeline, stored_changes])
    state = F.struct(
        "effective_date",
        "_stored",
        "arrival",
        F.struct(*tracked_columns).alias("tracked"),
    )
    with_previous = with_preceding_max(
        timeline, key, [F.desc("_stored"), "arrival"], state, "_before"
    )
    previous = F.col("_before")
    changed_at = F.col("effective_date")
    has_changed = F.struct(*tracked_columns) != previous["tracked"]
    change_type = (
        F.when(previous.isNull(), OPENS)
        .when(
            changed_at > previous["effective_date"],
            F.when(has_changed, OPENS).otherwise(CONFIRMS),
        )
        .when(
            (changed_at < previous["effective_date"])
            & (F.col("arrival") > previous["arrival"]),
            LATE,
        )
        .otherwise(SEEN)
    )
    return with_previous.filter("NOT _stored").select(
        *changes.columns, change_type.alias("verdict")
    )


def _with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Set the SCD metadata columns, expiring each version at the next version's ``effective_date``.

    In descending date order, the next version is the preceding row furthest from ``END_OF_TIME``.
    """
    end_of_time = timestamp_ntz_literal(END_OF_TIME)
    reverse_date_key = F.struct(end_of_time - F.col("effective_date"), "effective_date")
    with_next = with_preceding_max(
        versions, key, [F.desc("effective_date")], reverse_date_key, "_next"
    )
    is_current = F.col("_next").isNull()
    return with_next.withColumns(
        {
            "expiration_date": F.coalesce("_next.effective_date", end_of_time),
            "is_current": is_current,
            "confirmed_at": F.when(is_current, F.col("confirmed_at")),
            "confirmed_by": F.when(is_current, F.col("confirmed_by")),
        }
    ).drop("_next")
