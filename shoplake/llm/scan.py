"""Process long texts in chunks across tasks and combine the results with a parallel prefix scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tasks import (
    ComputeFn,
    text_or_empty,
    unique_column_name,
    with_computed_column,
)
from shoplake.operators.joins import lookup_join

FAN_IN = 256

CombineFn = Callable[[Column, Column], Column]


def prefix_scan(
    df: DataFrame, combine: CombineFn, max_length: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Compute an inclusive prefix scan of ``value`` for each ``key``, ordered by ``place``.

    ``place`` must be zero-based and less than ``max_length``, and ``combine`` must be associative. Blocks of
    ``fan_in`` rows are scanned independently, their totals are scanned recursively, and each block is then
    combined with the running total of the preceding blocks.
    """
    sorted_rows = F.array_sort(
        F.collect_list(F.struct("place", "value")),
        lambda left, right: (left["place"] - right["place"]).cast("int"),
    )
    running_totals = F.aggregate(
        F.slice("values", 2, fan_in),
        F.slice("values", 1, 1).cast(
            f"array<{df.schema['value'].dataType.simpleString()}>"
        ),
        lambda acc, value: F.array_append(acc, combine(F.element_at(acc, -1), value)),
    )
    blocks_df = df.groupBy("key", F.expr(f"place DIV {fan_in}").alias("block")).agg(
        sorted_rows["value"].alias("values")
    )
    blocks_df = blocks_df.withColumn("values", running_totals)
    scanned_df = blocks_df.select(
        "key", "block", F.posexplode_outer("values").alias("step", "value")
    )
    if max_length > fan_in:
        totals_df = blocks_df.select(
            "key",
            F.col("block").alias("place"),
            F.element_at("values", -1).alias("value"),
        )
        carry_df = prefix_scan(totals_df, combine, -(-max_length // fan_in), fan_in)
        carry_df = carry_df.selectExpr("key", "place + 1 AS block", "value AS before")
        global_prefix = F.when(F.col("block") == 0, F.col("value")).otherwise(
            combine(F.col("before"), F.col("value"))
        )
        scanned_df = scanned_df.join(carry_df, ["key", "block"], "left").withColumn(
            "value", global_prefix
        )
    return scanned_df.select(
        "key", (F.col("block") * fan_in + F.col("step")).alias("place"), "value"
    )


def with_column_by_length(
    docs_df: DataFrame,
    output_col: str,
    text_col: str,
    long_bytes: int,
    compute_short: ComputeFn,
    compute_chunked: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``output_col``, using ``compute_short`` for short texts and ``compute_chunked`` for long ones.

    Short texts are never shuffled. Texts over ``long_bytes`` bytes are deduplicated and passed to
    ``compute_chunked``, which takes ``key`` and ``text`` columns and returns ``key`` and ``value``.
    """
    is_long = F.coalesce(F.octet_length(text_col), F.lit(0)) > long_bytes
    key_col = unique_column_name(docs_df, "text_key")
    value_col = unique_column_name(docs_df, "text_value")
    long_docs_df = docs_df.filter(is_long).withColumn(
        key_col, F.unhex(F.sha2(text_col, 256))
    )
    texts_df = long_docs_df.select(
        F.col(key_col).alias("key"), text_or_empty(text_col).alias("text")
    ).dropDuplicates(["key"])
    results_df = compute_chunked(texts_df).select(
        F.col("key").alias(key_col), F.col("value").alias(value_col)
    )
    long_docs_df = (
        lookup_join(long_docs_df, results_df, key_col)
        .withColumn(output_col, F.col(value_col))
        .drop(key_col, value_col)
    )
    return_type = results_df.schema[value_col].dataType.simpleString()
    return with_computed_column(
        docs_df.filter(~is_long),
        output_col,
        text_or_empty(text_col),
        compute_short,
        return_type,
    ).unionByName(long_docs_df)
