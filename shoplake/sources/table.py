"""Partitioned Parquet tables with a declared schema.

A table is a plain folder that any Parquet reader can read. Concurrent writers are not supported.
"""

import json
import re
import secrets
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.dates import date_key, month_key
from shoplake.session import run_concurrently, create_literal_df
from shoplake.sources.folder import Folder

WRITE_MODES = ("append", "replace", "fail")

_METADATA_FILE = "_table.json"
_STAGING_DIR = "_staging"
_COMMIT_PLAN_FILE = "_ready.json"
_CLEARED_MARKER = "_cleared"
_DONE_MARKER = "_done"
_MARKS = "_marks"

# Spark includes the same UUID in the name of every file produced by one write.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or the stored files do not match the table's declared schema or partitioning."""


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme: an integer partition value derived from a date or key column.

    Rows with a null date go to partition 0. ``gather`` shuffles rows by partition before an append to avoid
    small files; disable it when each load writes to a single partition anyway.
    """

    name: str
    source: str | None = None
    number_of: Callable[[str], Column] | None = None
    gather: bool = False

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return (
            F.coalesce(self.number_of(self.source), F.lit(0))
            if self.source
            else F.lit(0)
        )


UNPARTITIONED = Partitioning("part")


def partition_by_month(source: str, name: str) -> Partitioning:
    """Partition by month, with yyyyMM partition values."""
    return Partitioning(name, source, month_key, gather=True)


def partition_by_day(source: str, name: str, gather: bool = True) -> Partitioning:
    """Partition by day, with yyyyMMdd partition values."""
    return Partitioning(name, source, date_key, gather)


def by_key(source: str, buckets: int) -> Partitioning:
    """Hash-partition by a key column, so that updating a row rewrites only its bucket."""
    return Partitioning(
        f"bucket_of_{buckets}",
        source,
        lambda key: F.pmod(F.hash(key), buckets),
        gather=True,
    )


def by_validity(key: str, buckets: int) -> Partitioning:
    """Partition an SCD Type 2 table: current versions by key hash bucket, expired versions by expiration month."""

    def get_partition_value(source: str) -> Column:
        return F.when(F.col("is_current"), by_key(source, buckets).value()).otherwise(
            month_key("expiration_date")
        )

    return Partitioning(
        f"month_or_bucket_of_{buckets}", key, get_partition_value, gather=True
    )


class Table:
    """A Parquet table with a declared schema. It is created on first write and reads as empty until then."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning = UNPARTITIONED,
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._folder.has(_METADATA_FILE)

    def partitions(self) -> set[int]:
        """Return the values of the existing partitions."""
        staging_dir = self._interrupted_rewrite()
        return self._partitions_in(self._folder) | set(
            _read_commit_plan(staging_dir)["filled"] if staging_dir else ()
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``rows``. The date range or bucket count bounds the result size."""
        return {
            partition
            for (partition,) in rows.select(self.partitioning.value())
            .distinct()
            .collect()
        }

    def file_sizes(self, partition: int) -> list[int]:
        """Return the size in bytes of each data file in a partition."""
        sizes = (self._folder / self._partition_name(partition)).sizes()
        return [size for name, size in sizes.items() if name.endswith(".parquet")]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current contents of the given partitions, or of the whole table by default."""
        selected = (
            self.partitions()
            if partitions is None
            else set(partitions) & self.partitions()
        )
        partitions_by_root = {self._folder: selected}
        if staging_dir := self._interrupted_rewrite():
            stale = (
                ()
                if staging_dir.has(_CLEARED_MARKER)
                else _read_commit_plan(staging_dir)["replaced"]
            )
            active = self._partitions_in(self._folder).difference(stale)
            pending_dir = staging_dir / "rows"
            partitions_by_root = {
                self._folder: selected & active,
                pending_dir: selected & self._partitions_in(pending_dir),
            }
        return self._scan(
            f"{root.path}/{self._partition_name(p)}"
            for root in partitions_by_root
            for p in sorted(partitions_by_root[root])
        )

    def appended_since(self, snapshot_df: DataFrame) -> DataFrame:
        """Return the rows added since ``snapshot_df``, an earlier full read. Assumes only appends have followed it."""
        new_files = set(self.read().inputFiles()).difference(snapshot_df.inputFiles())
        return self._scan(map(unquote, sorted(new_files)))

    @contextmanager
    def unread_by(
        self, consumer: "Table", purpose: str = "load"
    ) -> Iterator[DataFrame]:
        """Yield the rows of writes that ``consumer`` has not processed, and mark them processed if the block succeeds.

        Progress is tracked by file rather than by timestamp, so rows from out-of-order runs are not missed.
        A rewritten partition is delivered again, so the consumer must be idempotent.
        """
        kind = f"{purpose}-of-{self.path.rpartition('/')[2]}"
        table_df = self.read()
        files_by_write = defaultdict(list)
        for file in map(unquote, table_df.inputFiles()):
            files_by_write[_get_write_id(file)].append(file)
        # Each marker also records the write's file count, in case the write was still committing when it was read.
        markers = (
            marker.split(".")
            for marker in consumer.marks(kind)
            if marker[-1].isdecimal()
        )
        processed_counts = dict(
            sorted((write_id, int(file_count)) for write_id, file_count in markers)
        )
        unprocessed = {
            write_id: files
            for write_id, files in files_by_write.items()
            if len(files) > processed_counts.get(write_id, 0)
        }
        yield (
            self._scan(chain.from_iterable(unprocessed.values()))
            if processed_counts
            else table_df
        )
        consumer.add_marks(
            kind,
            {f"{write_id}.{len(files)}" for write_id, files in unprocessed.items()},
        )

    def marks(self, kind: str) -> set[str]:
        """Return the names of the table's marker files under ``kind``."""
        return set((self._folder / f"{_MARKS}/{kind}").names())

    def add_marks(self, kind: str, names: set[str]) -> None:
        """Create an empty marker file under ``kind`` for each new name."""
        if names and not self.exists():
            self._prepare_to_write()
        for name in names:
            (self._folder / f"{_MARKS}/{kind}").create_text(name, "")

    def sql_name(self) -> str:
        """Return a SQL identifier that resolves the table's files at query time. An empty table gets an empty file."""
        if not self.partitions():
            self._prepare_to_write()
            self._empty(0)
        return "parquet.`" + self.path.replace("`", "``") + "`"

    def write(self, rows: DataFrame, mode: str = "append") -> int:
        """Append, overwrite, or create the table and fail if it exists, depending on ``mode``. Return the row count."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"unknown write mode {mode!r}; expected one of {', '.join(WRITE_MODES)}"
            )
        if mode == "fail" and self.exists():
            raise TableExistsError(self.path)
        return self.replace(rows) if mode == "replace" else self.append(rows)

    def append(self, rows: DataFrame, gathered: bool = False) -> int:
        """Append rows and return the count. ``gathered`` skips the shuffle for rows already clustered by partition."""
        rows = self._conform(rows)
        self._prepare_to_write()
        return self._save(rows, self.path, self.partitioning.gather and not gathered)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        existing = self.partitions()
        return self.rewrite(existing, rows) if existing else self.append(rows)

    def rewrite(
        self,
        partitions: Iterable[int],
        rows: DataFrame,
        adding: bool = False,
        kept: DataFrame | None = None,
    ) -> int:
        """Atomically overwrite the given partitions with ``rows``, which may also create new partitions.

        With ``adding``, rows that belong to other existing partitions are appended to them. Data is written once,
        to a staging folder, and the files are then moved into place. If the job fails during the move, readers
        still see the new data, and the next write completes the commit.

        ``kept`` holds rows to retain, read directly from those partitions. Being clustered, they skip the shuffle.
        """
        existing = self.partitions()
        replaced = existing.intersection(partitions)
        rows = self._conform(rows)
        gather = self.partitioning.gather
        if kept is not None:
            rows = self._conform(kept).union(self._gathered(rows) if gather else rows)
            gather = False
        self._prepare_to_write()
        staging_dir = (self._folder / _STAGING_DIR / uuid.uuid4().hex).create()
        try:
            row_count = self._save(rows, f"{staging_dir.path}/rows", gather)
            staged_partitions = self._partitions_in(staging_dir / "rows")
            if not adding and staged_partitions & (existing - replaced):
                raise ValueError(
                    f"rows fall into partitions of {self.path} that are not being rewritten"
                )
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.create_text(
            _COMMIT_PLAN_FILE,
            json.dumps(
                {"filled": sorted(staged_partitions), "replaced": sorted(replaced)}
            ),
        )
        self._publish(staging_dir)
        staging_dir.discard()
        return row_count

    def _conform(self, rows: DataFrame) -> DataFrame:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        actual_types = dict(rows.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, declared as {expected_types.get(name, 'nothing')}"
            for name in expected_types | actual_types
            if expected_types.get(name) != actual_types.get(name)
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"rows do not fit {self.path}: {'; '.join(mismatches)}"
            )
        return (
            rows
            if rows.columns == self.schema.names
            else rows.select(*self.schema.names)
        )

    def _prepare_to_write(self) -> None:
        """Write a new table's metadata, or validate an existing table's and commit any interrupted rewrite."""
        metadata = json.dumps(
            {"schema": self.schema.simpleString(), "partition": self.partitioning.name}
        )
        if not self.exists():
            if any(
                not name.startswith(_METADATA_FILE) for name in self._folder.names()
            ):
                raise FileExistsError(
                    f"{self.path} holds files but is not a declared table"
                )
            self._folder.create_text(_METADATA_FILE, metadata)
        elif self._folder.read_text(_METADATA_FILE) != metadata:
            raise SchemaMismatchError(
                f"{self.path} was created with another schema or partitioning"
            )
        elif staging_dir := self._interrupted_rewrite():
            self._publish(staging_dir)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        partitioning = self.partitioning
        # Unlike repartition, a rebalance splits a skewed partition across as many tasks as it needs.
        rebalanced_df = rows.withColumn(partitioning.name, partitioning.value()).hint(
            "rebalance", partitioning.name
        )
        return rebalanced_df.sortWithinPartitions(
            partitioning.name, partitioning.source
        ).drop(partitioning.name)

    def _save(self, rows: DataFrame, path: str, gather: bool) -> int:
        partitioning = self.partitioning
        output_df = (self._gathered(rows) if gather else rows).withColumn(
            partitioning.name, partitioning.value()
        )
        observation = Observation()
        (
            output_df.observe(observation, F.count("*").alias("rows"))
            .write.mode("append")
            # A unique attempt directory prevents this job from committing files left behind by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
            .partitionBy(partitioning.name)
            .parquet(path, compression="zstd")
        )
        return observation.get["rows"]

    def _publish(self, staging_dir: Folder) -> None:
        plan = _read_commit_plan(staging_dir)
        if not staging_dir.has(_CLEARED_MARKER):
            jobs = {
                partition: partial(self._empty, partition, partition in plan["filled"])
                for partition in plan["replaced"]
            }
            run_concurrently(self.spark, jobs)
            staging_dir.create_text(_CLEARED_MARKER, "")
        for partition_name in map(self._partition_name, plan["filled"]):
            source = staging_dir / f"rows/{partition_name}"
            target = self._folder / partition_name
            for name in source.names():
                source.move(name, target)
        staging_dir.create_text(_DONE_MARKER, "")

    def _empty(self, partition: int, has_staged_data: bool = False) -> None:
        """Truncate a partition. Unless it has staged data, leave an empty file that preserves the schema."""
        empty_df = self._no_rows
        partition_col = self.partitioning.name
        writer = (
            empty_df.withColumn(partition_col, F.lit(0)).write.partitionBy(
                partition_col
            )
            if has_staged_data
            else empty_df.write
        )
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{self.path}/{self._partition_name(partition)}", mode="overwrite"
        )

    def _interrupted_rewrite(self) -> Folder | None:
        staging_root = self._folder / _STAGING_DIR
        folders = (staging_root / name for name in staging_root.names())
        return next(
            (
                folder
                for folder in folders
                if folder.has(_COMMIT_PLAN_FILE) and not folder.has(_DONE_MARKER)
            ),
            None,
        )

    def _partitions_in(self, folder: Folder) -> set[int]:
        prefix = f"{self.partitioning.name}="
        names = [name for name in folder.names() if "=" in name]
        if not all(name.startswith(prefix) for name in names):
            raise SchemaMismatchError(
                f"{self.path} was created with another partitioning"
            )
        return {int(name.removeprefix(prefix)) for name in names}

    def _partition_name(self, partition: int) -> str:
        return f"{self.partitioning.name}={partition}"

    @cached_property
    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.schema)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._no_rows
        )


def get_archive_table(table: Table) -> Table:
    """Return the archive table stored next to ``table``, with the same schema and partitioning."""
    return Table(table.spark, f"{table.path}_archive", table.schema, table.partitioning)


def _get_write_id(file: str) -> str:
    """Return the id of the write that produced a file. A file added by another tool counts as a separate write."""
    match = _WRITE_ID_PATTERN.search(file.rpartition("/")[2])
    return match[0] if match else str(uuid.uuid5(uuid.NAMESPACE_URL, file))


def _read_commit_plan(staging_dir: Folder) -> dict[str, list[int]]:
    return json.loads(staging_dir.read_text(_COMMIT_PLAN_FILE))
