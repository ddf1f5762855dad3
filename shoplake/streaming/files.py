"""Parquet file streaming sources and a ``foreachBatch`` job runner."""

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplake.plans.warehouse import Warehouse
from shoplake.session import configure_session
from shoplake.sources.scratch import create_scratch_folder

MAX_BATCH_BYTES = 4 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a folder's existing and newly arriving Parquet files as a stream.

    Each micro-batch is limited to ``batch_bytes`` in total, but always includes at least one file.
    """
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batches: int = 3,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a table to backfill a streaming job, in ``batches`` micro-batches or more if the table is large.

    Micro-batches consist of whole files, so a table whose files exceed the batch size is first copied to smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    total_bytes, max_file_bytes = _get_total_and_max_file_bytes(df)
    batches = max(batches, math.ceil(total_bytes / batch_bytes))
    if max_file_bytes >= total_bytes / batches:
        path = f"{create_scratch_folder(spark, 'replay').path}/rows"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        total_bytes, _ = _get_total_and_max_file_bytes(
            spark.read.schema(schema).parquet(path)
        )
    return read_parquet_stream(
        spark, path, schema, min(batch_bytes, math.ceil(total_bytes / batches))
    )


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start running ``job`` on each micro-batch, with a trigger interval such as ``"1 minute"`` or ``availableNow``.

    The checkpoint is stored in the warehouse under ``name``, so a restarted query resumes where it stopped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Cache the batch: a job reads it several times, and each uncached read would decode every column.
        batch.persist()
        try:
            job(batch)
        finally:
            batch.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()


def _get_total_and_max_file_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the total and maximum size in bytes of the DataFrame's input files."""
    files_df = df.sparkSession.read.format("binaryFile").load(
        [unquote(file) for file in df.inputFiles()]
    )
    total_bytes, max_file_bytes = files_df.agg(F.sum("length"), F.max("length")).first()
    return total_bytes or 0, max_file_bytes or 0
