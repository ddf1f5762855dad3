"""Schema-agnostic data profiling and default quality checks."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
    VariantType,
)

from shoplake.functions.json_values import record_json
from shoplake.functions.numbers import distinct_sketch, nan_as_null, ratio
from shoplake.schemas import DOUBLE, INT, columns
from shoplake.session import create_literal_df

DEFAULT_CHECKS = ("no_duplicate_rows", "no_null_values")

_STATISTICS_SCHEMA = columns(
    index=INT, mean_value=DOUBLE, std_value=DOUBLE, min_value=DOUBLE, max_value=DOUBLE
)

_FLOAT_TYPES = (FloatType, DoubleType)


def profile(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, with summary statistics for numeric and boolean columns.

    NaN counts as null. Columns are unpivoted, and equal values are partially aggregated within each task before
    the shuffle. Long values are compared by their SHA-256 hash.
    """
    string_values = [
        _as_text(_normalize_nan(value, data_type), data_type)
        for value, data_type in _get_typed_columns(df)
    ]
    value_or_hash = F.when(F.octet_length("cell") >= 64, F.sha2("cell", 256)).otherwise(
        F.col("cell")
    )
    counts_df = (
        _unpivot_columns(df, string_values)
        .withColumn("cell", value_or_hash)
        .groupBy("index")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("cell").isNull()).alias("null_count"),
            F.count_distinct("cell").alias("unique_count"),
        )
    )
    profile_df = (
        _build_column_metadata(df)
        .join(counts_df, "index", "left")
        .fillna(0)
        .join(_compute_statistics(df), "index", "left")
    )
    table_totals = F.expr("sum(null_count) OVER ()"), F.expr("sum(row_count) OVER ()")
    return profile_df.select(
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        _percent(F.col("null_count"), F.col("row_count")).alias("null_percentage"),
        _percent(*table_totals).alias("table_null_percentage"),
        "unique_count",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column.

    Each task emits one small HyperLogLog sketch per column, so no raw values are shuffled.
    """
    hashes = [
        F.when(value.isNotNull(), F.xxhash64(value))
        for value, _ in _get_typed_columns(df)
    ]
    counts_df = (
        _unpivot_columns(df, hashes)
        .groupBy("index")
        .agg(
            F.count("cell").alias("non_null_count"),
            F.hll_sketch_estimate(distinct_sketch("cell")).alias("approx_unique_count"),
        )
    )
    cardinality_df = (
        _build_column_metadata(df).join(counts_df, "index", "left").fillna(0)
    )
    return cardinality_df.select("column_name", "non_null_count", "approx_unique_count")


def run_checks(df: DataFrame, checks: Sequence[str] = DEFAULT_CHECKS) -> DataFrame:
    """Count duplicate rows and null values (including NaN), and report which checks pass."""
    if unknown := [name for name in checks if name not in DEFAULT_CHECKS]:
        raise ValueError(f"unknown checks: {', '.join(unknown)}")
    typed_columns = _get_typed_columns(df)
    # Compare rows by SHA-256 hash to shuffle 32 bytes per row instead of the full row.
    row_hash = F.unhex(
        F.sha2(F.to_json(F.array(*starmap(_as_text, typed_columns))), 256)
    )
    null_count = reduce(
        operator.add,
        (
            value.isNull().cast("long")
            for value in starmap(_normalize_nan, typed_columns)
        ),
    )
    violation_counts = {
        "no_duplicate_rows": F.count("*") - F.count_distinct("digest"),
        "no_null_values": F.coalesce(F.sum("nulls"), F.lit(0)),
    }
    findings = [
        F.struct(
            F.lit(name).alias("check_name"), violation_counts[name].alias("found_count")
        )
        for name in checks
    ]
    hashed_df = _rename_by_position(df).select(
        row_hash.alias("digest"), null_count.alias("nulls")
    )
    findings_df = hashed_df.agg(F.array(*findings).alias("all"))
    failed_count = F.size(F.filter("all", lambda finding: finding["found_count"] > 0))
    return findings_df.select(
        F.inline("all"), failed_count.alias("checks_failed")
    ).selectExpr(
        "check_name", "found_count", "found_count = 0 AS passed", "checks_failed"
    )


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to c0, c1, ... so that dots, quotes and duplicate names cannot break column resolution."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def _get_typed_columns(df: DataFrame) -> list[tuple[Column, DataType]]:
    return [
        (F.col(field.name), field.dataType) for field in _rename_by_position(df).schema
    ]


def _build_column_metadata(df: DataFrame) -> DataFrame:
    metadata = [
        (index, field.name, field.dataType.simpleString())
        for index, field in enumerate(df.schema)
    ]
    return create_literal_df(
        df.sparkSession, metadata, "index int, column_name string, data_type string"
    )


def _unpivot_columns(df: DataFrame, values: list[Column]) -> DataFrame:
    return _rename_by_position(df).select(
        F.posexplode(F.array(*values)).alias("index", "cell")
    )


def _compute_statistics(df: DataFrame) -> DataFrame:
    """Compute summary statistics in two passes, since one pass loses precision on large, closely spaced ids."""
    numeric_columns = {
        index: nan_as_null(value.cast("double"))
        for index, (value, data_type) in enumerate(_get_typed_columns(df))
        if isinstance(data_type, (NumericType, BooleanType))
    }
    if not numeric_columns:
        return create_literal_df(df.sparkSession, [], _STATISTICS_SCHEMA)
    means = _rename_by_position(df).agg(*map(F.avg, numeric_columns.values())).first()
    statistics = [
        F.struct(
            F.lit(index),
            F.avg(column),
            F.stddev_samp(column - (mean or 0.0)),
            F.min(column),
            F.max(column),
        )
        for (index, column), mean in zip(numeric_columns.items(), means)
    ]
    return (
        _rename_by_position(df)
        .agg(F.array(*statistics).alias("all"))
        .select(F.inline("all"))
        .toDF(*_STATISTICS_SCHEMA.names)
    )


def _normalize_nan(value: Column, data_type: DataType) -> Column:
    return nan_as_null(value) if isinstance(data_type, _FLOAT_TYPES) else value


def _as_text(value: Column, data_type: DataType) -> Column:
    """Serialize values to strings that are equal if and only if the values are equal."""
    if isinstance(data_type, _FLOAT_TYPES):
        return (value + 0.0).cast("string")
    if isinstance(
        data_type,
        (ArrayType, MapType, StructType, TimestampType, VariantType, BinaryType),
    ):
        return F.when(value.isNotNull(), record_json(value))
    return value.cast("string")


def _percent(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(ratio(numerator * 100, denominator), F.lit(0.0))
