"""Shared query helpers: fixed timestamps, a temporary warehouse and silver-layer inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators import bronze, silver
from shoplake.plans.warehouse import Warehouse
from shoplake.sources.inputs import read_input
from shoplake.sources.scratch import create_scratch_folder

# Fixed as-of timestamps keep query results reproducible.
NOW = datetime(2025, 1, 1, 2)
START_OF_YEAR = datetime(2024, 1, 1)
MID_YEAR = datetime(2024, 7, 1)
LAST_QUARTER = datetime(2024, 10, 1)
LAST_MONTH = datetime(2024, 12, 1)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the application ends."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop orders and apply the silver transformations."""
    return silver.silver_orders(read_input(spark, data_dir, "shop_orders"), NOW)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop customers and apply the silver transformations."""
    return silver.silver_customers(read_input(spark, data_dir, "shop_customers"), NOW)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop products and apply the silver transformations."""
    return silver.silver_products(read_input(spark, data_dir, "shop_products"), NOW)


def erp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse orders from the ERP responses and apply the silver transformations."""
    return silver.silver_erp_orders(
        bronze.parse_erp_headers(read_input(spark, data_dir, "erp_responses"))
    )


def before(rows: DataFrame, cutoff: datetime, column: str = "loaded_at") -> DataFrame:
    """Return the rows whose ``column`` is strictly before ``cutoff``, simulating a run at that time."""
    return rows.filter(F.col(column) < timestamp_ntz_literal(cutoff))


def split_into_batches(
    rows: DataFrame, *cutoffs: datetime, column: str = "loaded_at"
) -> list[DataFrame]:
    """Split rows into consecutive batches. Each cutoff is the inclusive start of the next batch."""
    open_ended_dfs = [
        rows,
        *(
            rows.filter(F.col(column) >= timestamp_ntz_literal(cutoff))
            for cutoff in cutoffs
        ),
    ]
    return [
        before(df, cutoff, column) for df, cutoff in zip(open_ended_dfs, cutoffs)
    ] + open_ended_dfs[-1:]


def format_expiration_date(versions_df: DataFrame) -> DataFrame:
    """Format ``expiration_date`` as a string, since many clients cannot represent the year 9999 in a timestamp."""
    return versions_df.withColumn(
        "expiration_date", F.substring(F.col("expiration_date").cast("string"), 1, 19)
    )
