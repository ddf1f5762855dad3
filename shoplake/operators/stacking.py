"""Helpers for combining multiple DataFrames into one."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs_by_label: Mapping[object, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each DataFrame's label."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    combined_df = union_all(summaries)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def count_rows_per_table(
    tables: Mapping[str, DataFrame],
    label_column: str,
    *aggregations: Column,
    using: Iterable[str] = (),
) -> DataFrame:
    """Return the ``row_count`` of each table, including empty tables, counted in a single stage.

    ``aggregations`` are additional aggregates over the ``using`` columns, which may be missing from some tables.
    """
    spark = next(iter(tables.values())).sparkSession
    projected_dfs = {
        name: df.selectExpr(
            "1 AS _row", *(column for column in using if column in df.columns)
        )
        for name, df in tables.items()
    }
    placeholders_df = create_literal_df(
        spark, [(name,) for name in tables], f"{label_column} string"
    )
    grouped = union_all(
        [union_with_label(projected_dfs, label_column), placeholders_df]
    ).groupBy(label_column)
    return grouped.agg(F.count("_row").alias("row_count"), *aggregations)
