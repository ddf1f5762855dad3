"""Readers for the input directory, which holds one file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import ENTITIES, INPUT_TABLES
from shoplake.session import configure_session


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(INPUT_TABLES[table_name])
        .parquet(input_path(data_dir, table_name))
    )


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for use in schema checks."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the shop input tables, keyed by entity."""
    return {
        entity: read_input(spark, data_dir, f"shop_{entity}") for entity in ENTITIES
    }
