"""Primary key and foreign key checks, since Parquet cannot enforce these constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import date_key
from shoplake.operators.joins import filter_new_rows
from shoplake.operators.stacking import union_with_label


def find_duplicate_keys(
    df: DataFrame, key: str, delivery_col: str = "arrival_no"
) -> DataFrame:
    """Return duplicate keys, including null, with their row counts and distinct delivery counts."""
    counts_df = df.groupBy(key).agg(
        F.count("*").alias("duplicate_count"),
        F.count_distinct(delivery_col).alias("delivery_count"),
    )
    return counts_df.filter(F.col("duplicate_count") > 1)


def extract_foreign_keys(child_df: DataFrame, **constraints: Column) -> DataFrame:
    """Extract the non-null foreign keys per constraint in one scan. Each constraint is an array column of keys."""
    constraint_map = F.create_map(
        *(expr for name, keys in constraints.items() for expr in (F.lit(name), keys))
    )
    constraint_keys_df = child_df.select(
        F.explode(constraint_map).alias("constraint_name", "keys")
    )
    return constraint_keys_df.select(
        "constraint_name", F.explode("keys").alias("key")
    ).dropna()


def find_orphan_keys(
    foreign_keys_df: DataFrame, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys from ``extract_foreign_keys`` that have no parent row, with their child row counts.

    ``parent_dfs`` maps each constraint to a single-column DataFrame of parent keys. Both sides are reduced to
    one row per key before the join.
    """
    child_counts_df = foreign_keys_df.groupBy("constraint_name", "key").agg(
        F.count("*").alias("child_rows")
    )
    parent_keys_df = union_with_label(
        {name: df.toDF("key") for name, df in parent_dfs.items()}, "constraint_name"
    ).distinct()
    return filter_new_rows(
        child_counts_df, parent_keys_df, parent_keys_df.columns
    ).withColumnRenamed("key", "orphan_key")


def compute_calendar_coverage(
    calendar_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return one row with the calendar and order date ranges and counts of covered, uncovered and undated orders."""
    daily_counts_df = orders_df.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count("*").alias("orders")
    )
    joined_df = calendar_df.join(
        daily_counts_df, F.col("date_key") == date_key("order_day"), "full"
    )
    conditions = {
        "orders_covered": F.col("full_date").isNotNull(),
        "orders_outside": F.col("full_date").isNull() & F.col("order_day").isNotNull(),
        "orders_undated": F.col("order_day").isNull(),
    }
    return joined_df.agg(
        F.min("full_date").alias("earliest_date"),
        F.max("full_date").alias("latest_date"),
        F.count("full_date").alias("total_dates"),
        F.min("order_day").alias("first_order_date"),
        F.max("order_day").alias("last_order_date"),
        *(
            F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )
