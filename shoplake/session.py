"""Spark session configuration and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Required for correct results, so every entry point applies them to the session it receives.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of treating the object as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning for skewed joins and efficient writes. Every entry point applies those the caller has not set.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle, as it does before grouping by the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use concurrent writers to avoid sorting and spilling when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

SETTINGS = {
    **REQUIRED_SETTINGS,
    **DEFAULT_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join and output partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitions of this size produce Parquet files of about 100 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Window group limits up to this threshold are applied before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # A refresh compiles several hundred generated classes, most of which the next run can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shoplake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any defaults the caller has not set, and return the session."""
    missing_defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (missing_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum Spark's size estimates for the plan's leaf nodes. The result is very large if statistics are missing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as config or counts, as a local relation so Spark knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each job separately so every thread gets its own copy of the job group and other local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
