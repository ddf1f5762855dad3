"""Surrogate key generation."""

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from shoplake.operators.dedup import Key, key_columns
from shoplake.session import estimate_input_bytes
from shoplake.sources.table import UNPARTITIONED, Partitioning, Table, get_archive_table

BUCKET_BYTES = 512 << 20

# Up to this many partitions can have their own buckets. Beyond that they share, which only makes tasks longer.
_PARTITION_SLOTS = 64


def with_surrogate_keys(
    rows: DataFrame,
    surrogate_key: str,
    natural_key: Key,
    start_after: int = 0,
    layout: Partitioning = UNPARTITIONED,
    lane_bytes: int = BUCKET_BYTES,
    given: Observation | None = None,
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``start_after``.

    Rows must be unique on ``natural_key``. If provided, ``given`` observes the maximum key as ``highest``.

    Rows are hashed into ``n`` buckets, and bucket ``i`` assigns every ``n``-th number starting at offset ``i``.
    No task needs another's row count, and keys are deterministic across task retries. Keys are not consecutive.

    Each partition of ``layout`` gets one bucket per ``lane_bytes`` of input. The shuffle that numbers the rows
    therefore also clusters them for writing, while still splitting a skewed partition.
    """
    key_names = key_columns(natural_key)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_partition = min(
        max(1, math.ceil(estimate_input_bytes(rows) / lane_bytes)),
        4 * shuffle_partitions,
    )
    bucket = F.pmod(
        F.xxhash64(layout.value()), _PARTITION_SLOTS
    ) * buckets_per_partition + F.pmod(F.xxhash64(*key_names), buckets_per_partition)
    row_number = F.row_number().over(Window.partitionBy("_lane").orderBy(*key_names))
    numbered = rows.withColumn("_lane", bucket).withColumn("_place", row_number)
    key = (
        (F.col("_place").cast("long") - 1) * (_PARTITION_SLOTS * buckets_per_partition)
        + F.col("_lane")
        + (start_after + 1)
    )
    if given:
        # Observing directly after the window avoids an extra copy of each row.
        numbered = numbered.observe(given, F.max(key).alias("highest"))
    return numbered.withColumn(surrogate_key, key).drop("_lane", "_place")


def get_max_key(table: Table, column: str) -> int:
    """Return the maximum key ever observed in the table or its archive, or 0 if there is none.

    The result is stored with the table as a high-water mark, so each file is scanned only once and the keys
    of deleted rows are not reused.
    """
    mark_name = _high_water_mark_name(column)
    max_key = max(
        (int(mark) for mark in table.marks(mark_name) if mark.isdecimal()), default=0
    )
    for source in filter(Table.exists, (table, get_archive_table(table))):
        with source.unread_by(table, mark_name) as rows:
            if (
                rows.inputFiles()
                and (source_max := rows.agg(F.max(column)).first()[0] or 0) > max_key
            ):
                table.add_marks(mark_name, {str(max_key := source_max)})
    return max_key


def note_highest_key(table: Table, column: str, max_key: int) -> None:
    """Record the maximum key written since the last ``get_max_key`` call, so the next can skip those files."""
    mark_name = _high_water_mark_name(column)
    with table.unread_by(table, mark_name):
        table.add_marks(mark_name, {str(max_key)})


def _high_water_mark_name(key: str) -> str:
    return f"highest-{key}"
