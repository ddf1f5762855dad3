"""Order-dependent operations that avoid sending an entire key or table to a single task.

Rows are range-partitioned by the sort order into partitions of similar size, so a skewed key spans
several partitions. Each partition is processed independently and needs one aggregate from the preceding
partitions. These aggregates are broadcast: one row per shuffle partition, regardless of data size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_RANGE_PARTITION_COLUMN = "_slice"


def get_top_n(
    df: DataFrame, count: int, order_by: SortOrder, rank_column: str
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, ranked from 1. Each task emits only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add a global row number, starting at 1 and ordered by ``order_by``."""
    partitioned_df = _range_partition(df, order_by)
    preceding_window = Window.orderBy(_RANGE_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(_RANGE_PARTITION_COLUMN)
        .count()
        .select(
            _RANGE_PARTITION_COLUMN,
            F.sum("count").over(preceding_window).alias("_offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(_RANGE_PARTITION_COLUMN).orderBy(*order_by)
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), _RANGE_PARTITION_COLUMN)
    return joined_df.withColumn(
        output_column, F.coalesce("_offset", F.lit(0)) + local_row_number
    ).drop(_RANGE_PARTITION_COLUMN, "_offset")


def with_preceding_max(
    df: DataFrame, key: str, order_by: SortOrder, value: Column, output_column: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows with the same key, or null if there is no such value."""
    partitioned_df = _range_partition(df, [key, *order_by]).withColumn("_value", value)
    preceding_window = (
        Window.partitionBy(_RANGE_PARTITION_COLUMN, key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = lookup_join(
        partitioned_df,
        F.broadcast(_get_prior_partition_max(partitioned_df, key)),
        [_RANGE_PARTITION_COLUMN, key],
    )
    return joined_df.withColumn(
        output_column, F.greatest("_carried", F.max("_value").over(preceding_window))
    ).drop(_RANGE_PARTITION_COLUMN, "_value", "_carried")


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows. Bounds are sampled, so the result is materialized to keep partition ids stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_PARTITION_COLUMN, F.spark_partition_id()
        )
    )


def _get_prior_partition_max(partitioned_df: DataFrame, key: str) -> DataFrame:
    """For each partition's first key, return its maximum value in the preceding partitions.

    Only the first key can appear in a preceding partition, where it must be the last key. Keys are compared
    inside structs so that null sorts lowest instead of being ignored.
    """
    first_key = F.struct(
        F.min(F.struct(key))[key].alias(key),
        F.lit(None).alias("_value"),
        F.lit(True).alias("_head"),
    )
    last_key_max = F.max(F.struct(key, "_value", F.lit(False).alias("_head")))
    boundaries_df = (
        partitioned_df.groupBy(_RANGE_PARTITION_COLUMN)
        .agg(F.array(first_key, last_key_max).alias("_edges"))
        .select(_RANGE_PARTITION_COLUMN, F.inline("_edges"))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(_RANGE_PARTITION_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        boundaries_df.withColumn("_carried", F.max("_value").over(preceding_window))
        .filter("_head")
        .select(_RANGE_PARTITION_COLUMN, key, "_carried")
    )
