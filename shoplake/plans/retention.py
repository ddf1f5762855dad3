"""Table maintenance: archiving expired rows and compacting small files."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from statistics import fmean

from shoplake.operators.merge import archive_older_than
from shoplake.plans.warehouse import Warehouse
from shoplake.schemas import ENTITIES
from shoplake.session import run_concurrently
from shoplake.sources.table import Table, get_archive_table


@dataclass(frozen=True)
class RetentionPolicy:
    """Rows are retained for ``days`` after the timestamp in ``column``. ``key`` is the deduplication key."""

    column: str
    days: int
    key: tuple[str, ...]


BRONZE_RETENTION = RetentionPolicy("loaded_at", 90, ("loaded_at", "arrival_no", "id"))
DEAD_LETTER_RETENTION = RetentionPolicy("failed_at", 30, ("failed_at", "letter_id"))

POLICIES = {
    **{f"bronze_{entity}": BRONZE_RETENTION for entity in ENTITIES},
    "dead_letters": DEAD_LETTER_RETENTION,
}

SMALL_FILE_BYTES = 8 * 2**20


def archive_expired(table: Table, retention: RetentionPolicy, as_of: datetime) -> None:
    """Move the rows that are strictly older than the retention period to the table's archive."""
    cutoff = as_of - timedelta(days=retention.days)
    archive_older_than(
        table, get_archive_table(table), retention.column, cutoff, retention.key
    )


def apply_retention(warehouse: Warehouse, as_of: datetime) -> None:
    """Archive expired rows from the bronze tables and the dead-letter queue."""
    jobs = {
        name: partial(archive_expired, warehouse.table(name), policy, as_of)
        for name, policy in POLICIES.items()
    }
    run_concurrently(warehouse.spark, jobs)


def compact(table: Table, min_files: int = 32) -> list[int]:
    """Compact the partitions that have accumulated many small files and return their partition values."""
    file_sizes = {
        partition: table.file_sizes(partition)
        for partition in sorted(table.partitions())
    }
    fragmented = [
        partition
        for partition, sizes in file_sizes.items()
        if len(sizes) >= min_files and fmean(sizes) < SMALL_FILE_BYTES
    ]
    if fragmented:
        table.rewrite(fragmented, table.read(fragmented).hint("rebalance"))
    return fragmented
