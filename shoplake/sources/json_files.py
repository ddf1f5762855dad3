"""Lossless JSON export and import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake.functions.json_values import LOSSLESS_JSON_OPTIONS


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, preserving null fields, microsecond precision and non-ASCII text."""
    df.write.options(**LOSSLESS_JSON_OPTIONS).json(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType, arrays: bool = False
) -> DataFrame:
    """Read JSON Lines, or one JSON array per file if ``arrays`` is set. A malformed record fails the read."""
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_JSON_OPTIONS, mode="FAILFAST", multiLine=arrays)
        .json(path)
    )
