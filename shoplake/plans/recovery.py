"""Fault-tolerant record processing and dead-letter queue (DLQ) replay."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.functions.json_values import record_json, with_parsed_json
from shoplake.operators.dead_letters import (
    FAILED,
    REQUIRED_FIELDS,
    RECOVERED,
    file_dead_letters,
    retry_dead_letters,
)
from shoplake.operators.dedup import first_per_key
from shoplake.operators.errors import classify_errors
from shoplake.operators.keys import get_max_key
from shoplake.operators.merge import insert_if_absent
from shoplake.operators.per_record import RecordFunction, try_map_records
from shoplake.plans.landing import land_deliveries
from shoplake.plans.warehouse import RowsAdded, Warehouse
from shoplake.schemas import INT, TEXT, columns
from shoplake.session import run_concurrently
from shoplake.sources.feeds import SHOP, SHOP_FEEDS
from shoplake.sources.scratch import materialize, materialized
from shoplake.sources.table import Table

log = logging.getLogger(__name__)


class ProcessingCounts(NamedTuple):
    """Counts of attempted, successful and failed records."""

    total: int
    successful: int
    failed: int


class ReplayResult(NamedTuple):
    """Replay counts, plus every DLQ entry with its ``outcome``, ``attempts`` and ``record_id``."""

    counts: ProcessingCounts
    outcomes: DataFrame


class RecordProcessingError(RuntimeError):
    """Raised when a record fails and ``fail_fast`` is enabled."""


@dataclass(frozen=True)
class ProcessingStep:
    """A user-supplied function applied to each record of one source system and entity.

    The function takes a record as a dict and returns values matching the ``result`` schema, or raises. ``key``
    identifies a record and is used to deduplicate the input and make reruns idempotent.
    """

    name: str
    function: RecordFunction
    result: StructType
    source_system: str
    entity: str
    key: tuple[str, ...] = ("arrival_no",)

    def output(self, warehouse: Warehouse, records: DataFrame) -> Table:
        """Return the output table for successful records and their results."""
        return warehouse.declare(self.name, columns(records.schema, self.result))


def process_records(
    warehouse: Warehouse,
    step: ProcessingStep,
    records: DataFrame,
    as_of: datetime,
    fail_fast: bool = False,
) -> ProcessingCounts:
    """Run a step once per record, writing successes to its output table and failures to the DLQ and error log.

    With ``fail_fast``, any failure raises before these tables are written.
    """
    with materialized(
        try_map_records(
            first_per_key(records, step.key, step.key), step.function, step.result
        )
    ) as results:
        total, failed, sample_error = results.agg(
            F.count("*"), F.count("failure"), F.min("failure.error_message")
        ).first()
        if failed and fail_fast:
            raise RecordProcessingError(
                f"{failed} of {total} records failed in {step.name}, for example with: {sample_error}"
            )
        successes = results.filter("failure IS NULL").select(
            *records.columns, "result.*"
        )
        failures = results.filter("failure IS NOT NULL").select(
            F.concat_ws("/", F.lit(step.name), *step.key).alias("origin"),
            F.lit(step.source_system).alias("source_system"),
            F.lit(step.entity).alias("entity_type"),
            record_json(*records.columns).alias("record"),
            "failure.*",
        )
        run_concurrently(
            warehouse.spark,
            {
                "passed": partial(
                    insert_if_absent,
                    step.output(warehouse, records),
                    successes,
                    step.key,
                ),
                "letters": partial(
                    file_dead_letters, warehouse.table("dead_letters"), failures, as_of
                ),
                "errors": partial(_log_failures, warehouse, step, failures, as_of),
            },
        )
    counts = ProcessingCounts(total, total - failed, failed)
    log.info("%s: %s", step.name, counts)
    return counts


def log_errors(
    warehouse: Warehouse, errors: DataFrame, log_name: str = "error_log"
) -> int:
    """Classify errors from an external log and insert the new ones, preserving their ids."""
    classified = classify_errors(errors).withColumn(
        "origin", F.concat_ws("/", F.lit(log_name), "error_id")
    )
    return insert_if_absent(warehouse.table("errors"), classified, "origin")


def replay_dead_letters(
    warehouse: Warehouse,
    source_system: str = SHOP,
    required_fields: Mapping[str, Sequence[str]] = REQUIRED_FIELDS,
) -> ReplayResult:
    """Retry a source system's DLQ entries for the entities in ``required_fields``.

    Recovered records are written to ``recovered_<entity>`` before they are removed from the DLQ, so an
    interruption in between loses no data. Entries that fail again remain, with their attempt count incremented.
    """
    dlq = warehouse.table("dead_letters")
    outcomes = materialize(
        retry_dead_letters(dlq.read(), source_system, required_fields)
    )
    outcome = F.col("outcome")
    recovered, failed, affected_partitions = (
        outcomes.filter(outcome.isin(RECOVERED, FAILED))
        .agg(
            F.count_if(outcome == RECOVERED),
            F.count_if(outcome == FAILED),
            F.collect_set(dlq.partitioning.value()),
        )
        .first()
    )

    def write_recovered(entity: str) -> int:
        recovered_entries = outcomes.filter(
            (outcome == RECOVERED) & (F.col("entity_type") == entity)
        )
        parsed = with_parsed_json(recovered_entries, "record", "_record").select(
            "letter_id", "failed_at", *SHOP_FEEDS[entity].fields("_record")
        )
        return insert_if_absent(
            warehouse.table(f"recovered_{entity}"), parsed, ["letter_id", "failed_at"]
        )

    if affected_partitions:
        run_concurrently(
            warehouse.spark,
            {entity: partial(write_recovered, entity) for entity in required_fields},
        )
        remaining_entries = outcomes.filter(
            (outcome != RECOVERED) & dlq.partitioning.value().isin(affected_partitions)
        )
        # Record the id high-water mark first so that the ids of removed entries are not reused.
        get_max_key(dlq, "letter_id")
        dlq.rewrite(
            affected_partitions, remaining_entries.selectExpr(*dlq.schema.names)
        )
    counts = ProcessingCounts(recovered + failed, recovered, failed)
    log.info("replay of %s: %s", source_system, counts)
    return ReplayResult(counts, outcomes)


def land_recovered(warehouse: Warehouse, as_of: datetime) -> RowsAdded:
    """Ingest the recovered records whose ids are missing from bronze, so the next load propagates them downstream."""
    recovered = {
        entity: warehouse.read(f"recovered_{entity}")
        .withColumnsRenamed({"letter_id": "arrival_no", "failed_at": "loaded_at"})
        .withColumn("source_system", F.lit(SHOP))
        for entity in SHOP_FEEDS
    }
    return land_deliveries(warehouse, recovered, as_of)


def _log_failures(
    warehouse: Warehouse, step: ProcessingStep, failures: DataFrame, as_of: datetime
) -> int:
    null_literal = F.lit(None)
    context = F.struct(
        F.lit(step.name).alias("operation"),
        "source_system",
        "entity_type",
        null_literal.cast(INT).alias("record_index"),
    )
    errors = failures.select(
        "origin",
        "error_type",
        "error_message",
        "traceback",
        timestamp_ntz_literal(as_of).alias("logged_at"),
        null_literal.cast(TEXT).alias("severity"),
        null_literal.cast(TEXT).alias("category"),
        context.alias("context"),
    )
    return insert_if_absent(
        warehouse.table("errors"),
        classify_errors(errors),
        "origin",
        surrogate_key="error_id",
    )
