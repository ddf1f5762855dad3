"""Row filters, watermarks and read positions for incremental loads."""

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import to_naive_utc, timestamp_ntz_literal
from shoplake.functions.numbers import ratio
from shoplake.operators.bronze import get_arrival_order_columns
from shoplake.operators.dedup import first_per_key
from shoplake.operators.merge import upsert
from shoplake.operators.stacking import union_with_label
from shoplake.schemas import DOUBLE, LONG, TEXT, TIME, columns
from shoplake.session import create_literal_df
from shoplake.sources.table import Table

WATERMARK_OVERLAP = timedelta(hours=1)
INITIAL_LOOKBACK = timedelta(days=30)

# Change data capture (CDC) operation codes; 1 is a delete and 3 is the before image of an update.
INSERT, AFTER_UPDATE = 2, 4
LOG_ORDER = ("start_lsn", "seqval", "operation")

WATERMARK_SCHEMA = columns(
    entity_name=TEXT,
    last_load_timestamp=TIME,
    records_loaded=LONG,
    load_duration_seconds=DOUBLE,
    load_rate_records_per_sec=DOUBLE,
    created_at=TIME,
    updated_at=TIME,
)

POSITION_SCHEMA = columns(
    reader_name=TEXT, last_timestamp=TIME, last_id=LONG, updated_at=TIME
)


class CompletedLoad(NamedTuple):
    """The records and duration of a successful load."""

    records: DataFrame
    seconds: float


class ReadPosition(NamedTuple):
    """A reader's checkpoint: a timestamp and the last id at that timestamp, or just a log offset."""

    timestamp: datetime | None = None
    last_id: int | None = None


def advance_watermarks(
    watermarks: Table, loads: Mapping[str, CompletedLoad], as_of: datetime
) -> None:
    """Record each entity's load metrics and advance its watermark to the maximum ``updated_at`` loaded.

    Watermarks never move backwards. An empty load leaves the entity's row unchanged.
    """

    def select_load_metadata(load: CompletedLoad) -> DataFrame:
        arrival = F.struct(*get_arrival_order_columns(load.records)).alias("arrival")
        return load.records.select(
            "updated_at", arrival, F.lit(float(load.seconds)).alias("seconds")
        )

    loaded = union_with_label(
        {entity: select_load_metadata(load) for entity, load in loads.items()},
        "entity_name",
    )
    totals = loaded.groupBy("entity_name", "seconds").agg(
        F.max("updated_at").alias("newest"),
        F.count_distinct("arrival").alias("records"),
    )
    now = timestamp_ntz_literal(as_of)
    was_loaded = F.col("records").isNotNull()
    rate = F.coalesce(ratio(F.col("records"), F.col("seconds")), F.lit(0.0))
    watermarks.replace(
        watermarks.read()
        .join(totals, "entity_name", "full")
        .select(
            "entity_name",
            F.greatest("last_load_timestamp", "newest").alias("last_load_timestamp"),
            F.coalesce("records", "records_loaded").alias("records_loaded"),
            F.coalesce("seconds", "load_duration_seconds").alias(
                "load_duration_seconds"
            ),
            F.coalesce(F.when(was_loaded, rate), "load_rate_records_per_sec").alias(
                "load_rate_records_per_sec"
            ),
            F.coalesce("created_at", now).alias("created_at"),
            F.coalesce(F.when(was_loaded, now), "updated_at").alias("updated_at"),
        )
    )


def set_watermarks(
    watermarks: Table, timestamps: Mapping[str, datetime], as_of: datetime
) -> None:
    """Set watermarks explicitly, to migrate from another loader or to backfill a period."""
    now = to_naive_utc(as_of)
    rows = [
        (entity, to_naive_utc(timestamp), 0, 0.0, 0.0, now, now)
        for entity, timestamp in timestamps.items()
    ]
    upsert(
        watermarks,
        create_literal_df(watermarks.spark, rows, WATERMARK_SCHEMA),
        "entity_name",
    )


def read_watermarks(watermarks: Table) -> dict[str, datetime | None]:
    """Return the stored watermark for each entity."""
    return dict(
        watermarks.read().select("entity_name", "last_load_timestamp").collect()
    )


def window_start(
    watermark: datetime | None, as_of: datetime, lookback: timedelta = INITIAL_LOOKBACK
) -> datetime:
    """Return the start of the incremental window, overlapping the watermark to catch late commits.

    Without a watermark, the window starts ``lookback`` before ``as_of``.
    """
    return as_of - lookback if watermark is None else watermark - WATERMARK_OVERLAP


def filter_updated_between(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the records whose ``updated_at`` is null or between ``start`` and ``end``, inclusive."""
    updated_at = F.col("updated_at")
    return records.filter(
        updated_at.isNull()
        | updated_at.between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def filter_changed_since(records: DataFrame, position: ReadPosition) -> DataFrame:
    """Return the records strictly after ``position``, comparing ``updated_at`` and then ``id``."""
    updated_at = F.col("updated_at")
    if position.timestamp is None:
        return records.filter(updated_at.isNotNull())
    since = timestamp_ntz_literal(position.timestamp)
    is_after_last_id = (
        F.col("id").isNotNull()
        if position.last_id is None
        else F.col("id") > position.last_id
    )
    return records.filter(
        (updated_at > since) | ((updated_at == since) & is_after_last_id)
    )


def get_after_images(changes: DataFrame, after_lsn: int | None = None) -> DataFrame:
    """Return the CDC inserts and update after images, past ``after_lsn`` if given. Deletes are ignored."""
    after_images = changes.filter(F.col("operation").isin(INSERT, AFTER_UPDATE))
    return (
        after_images
        if after_lsn is None
        else after_images.filter(F.col("start_lsn") > after_lsn)
    )


def arrived_after(position: ReadPosition) -> Column:
    """Build a predicate for rows strictly after ``position``, comparing ``loaded_at`` and then ``arrival_no``."""
    if position.timestamp is None:
        return F.lit(True)
    loaded_at = F.col("loaded_at")
    since = timestamp_ntz_literal(position.timestamp)
    return (loaded_at > since) | (
        (loaded_at == since) & (F.col("arrival_no") > position.last_id)
    )


def read_positions(positions: Table) -> defaultdict[str, ReadPosition]:
    """Return the stored position of each reader. Unknown readers default to the start of the source."""
    stored = (
        positions.read().select("reader_name", "last_timestamp", "last_id").collect()
    )
    return defaultdict(
        ReadPosition, {reader: ReadPosition(*position) for reader, *position in stored}
    )


def read_position(positions: Table, reader: str) -> ReadPosition:
    """Return the stored position of one reader."""
    return read_positions(positions)[reader]


def store_positions(
    positions: Table, new_positions: Mapping[str, ReadPosition], as_of: datetime
) -> None:
    """Persist reader positions. Call this only after all rows up to those positions have been written."""
    updates = create_literal_df(
        positions.spark,
        [
            (reader, *position, to_naive_utc(as_of))
            for reader, position in new_positions.items()
        ],
        POSITION_SCHEMA,
    )
    positions.replace(
        positions.read()
        .filter(~F.col("reader_name").isin(*new_positions))
        .unionByName(updates)
    )


def store_position(
    positions: Table, reader: str, position: ReadPosition, as_of: datetime
) -> None:
    """Persist the position of one reader."""
    store_positions(positions, {reader: position}, as_of)


def limit_per_run(records: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` records of each run (``loaded_at``), adding ``run_position`` and ``cut_short``.

    Spark applies the limit in every task before the shuffle, so a large run never lands on one task in full.
    """
    run_window = Window.partitionBy("loaded_at").orderBy("arrival_no")
    ranked = first_per_key(records, "arrival_no", ["loaded_at"]).withColumn(
        "run_position", F.row_number().over(run_window)
    )
    last_arrivals = records.groupBy("loaded_at").agg(
        F.max("arrival_no").alias("_last_arrival")
    )
    limited = ranked.filter(F.col("run_position") <= limit).join(
        last_arrivals, "loaded_at"
    )
    is_truncated = F.col("_last_arrival") > F.max("arrival_no").over(
        Window.partitionBy("loaded_at")
    )
    return limited.withColumn("cut_short", is_truncated).drop("_last_arrival")
