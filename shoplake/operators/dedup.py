"""Deduplicate rows by key.

Spark applies a ``row_number() = 1`` filter within each input task before the shuffle, so a skewed
key shuffles only one row per task. This also allows unused columns to be pruned at the scan, which
``min_by`` over a struct would prevent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Return a single-column or composite key as a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def first_per_key(df: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by``, with nulls lowest. Rows with a null key column are dropped."""
    return _top_row_per_key(df, key_columns(key), [F.asc(name) for name in order_by])


def last_per_key(df: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls lowest. Rows with a null key column are dropped."""
    return _top_row_per_key(df, key_columns(key), [F.desc(name) for name in order_by])


def _top_row_per_key(
    df: DataFrame, key: list[str], order_by: list[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    valid_df = df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    return valid_df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
