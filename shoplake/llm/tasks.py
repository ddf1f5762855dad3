"""Helpers for running vectorized code in Spark tasks with bounded memory."""

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Vectorized code uses tens of bytes of memory per byte of text, so Arrow batches are processed in slices.
SLICE_SIZE = 3 << 20
MAX_BROADCAST_KEYS = 1_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ComputeFn = Callable[[pa.Array], object]


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of strings, lists or ``text`` structs, each up to ``size`` bytes or elements plus one row."""
    values = values.field("text") if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    lengths = lengths.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


@contextmanager
def memory_returned() -> Iterator[None]:
    """Release freed memory to the OS on exit. Spark's idle workers would otherwise each retain their peak usage."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_computed_column(
    df: DataFrame,
    name: str,
    values: Column,
    compute: ComputeFn,
    return_type: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add a column by applying ``compute`` to slices of ``values``. It must return one result per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with memory_returned():
            for batch in batches:
                chunks = [
                    pa.array(compute(batch[row_slice]), arrow_type)
                    for row_slice in iter_slices(batch, size)
                ]
                yield pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    return _limit_arrow_batch_size(df).withColumn(
        name, F.arrow_udf(apply, spark_type).asNondeterministic()(values)
    )


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    schema: StructType | str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``compute`` to slices of ``df``, sized by ``text``. It must return the output columns keyed by name."""
    return map_slices(df, partial(map, compute), schema, size)


def map_slices(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping]],
    schema: StructType | str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Like ``map_texts``, but ``compute`` iterates over all slices of a partition, so it can aggregate across them."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with memory_returned():
            for columns in compute(
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"], size)
            ):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return _limit_arrow_batch_size(df).mapInArrow(apply, spark_schema)


class WorkerLocal[Value]:
    """A model that is lazily initialized once per Python worker, and rebuilt if that worker is lost."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Value]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Value:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            # A reference cycle may still be keeping an earlier job's model in memory.
            gc.collect()
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``max_rows`` rows. Expects materialized, fixed-width rows."""
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def hash_sample(df: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` distinct rows with the smallest hashes, so the sample is independent of partitioning.

    Rows are pre-filtered by hash; otherwise every task would emit ``count`` rows of its own.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    return (
        df.where(row_hash / 2.0**63 <= 8 * count / max(df.count(), 1))
        .distinct()
        .orderBy(row_hash)
        .limit(count)
    )


def filter_most_frequent(counts: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Keep up to ``max_rows`` top rows of materialized ``counts``, using a power-of-two threshold to avoid a sort."""
    log2_bucket = F.floor(F.log2(column))
    running_total = 0
    min_bucket = 64
    for bucket, num_rows in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        running_total += num_rows
        min_bucket = bucket if running_total <= max_rows else min_bucket
    return counts.where(log2_bucket >= min_bucket)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at one slice unless already configured, because Spark buffers several copies of a batch."""
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_SIZE)
    return df
