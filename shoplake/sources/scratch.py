"""Intermediate results, written to the cluster's shared folder so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoplake.session import is_local
from shoplake.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty folder under the checkpoint directory, to be cleaned up when the application exits."""
    folder = Folder(
        spark, f"{shared_folder(spark)}/shoplake-{label}-{uuid.uuid4().hex}"
    ).create()
    folder.discard(at_exit=True)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. Use this for results returned to the caller."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up the scratch files when the ``with`` block exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.discard()


@contextmanager
def materialized_with(rows: DataFrame, *aggregates: Column) -> Iterator[tuple]:
    """Like ``materialized``, but yield the DataFrame followed by the ``aggregates`` observed during the write."""
    observation = Observation()
    with materialized(rows.observe(observation, *aggregates)) as materialized_df:
        yield materialized_df, *observation.get.values()


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Repeat ``step`` while ``until`` is false, materializing each iteration and cleaning up the previous one."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    rows = _write_and_read(rows, folder)
    while not until(rows):
        previous_folder = folder
        folder = create_scratch_folder(rows.sparkSession, "rows")
        rows = _write_and_read(step(rows), folder)
        previous_folder.discard()
    return rows


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
