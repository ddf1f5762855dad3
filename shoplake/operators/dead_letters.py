"""The dead-letter queue: records that could not be processed, kept for inspection and replay."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.functions.json_values import key_path, read_value, with_parsed_json
from shoplake.operators.dedup import first_per_key
from shoplake.operators.merge import anti_join_tables, append_with_surrogate_keys
from shoplake.schemas import DEAD_LETTER, LONG, RECORDS, TEXT, columns
from shoplake.sources.table import Table, get_archive_table

MAX_REPLAYS = 3

# origin identifies the step and delivery that failed, so reruns do not create duplicate dead letters.
DLQ_SCHEMA = columns(DEAD_LETTER, origin=TEXT)
DLQ_KEY_COLUMNS = ("source_system", "entity_type", "origin")

# The fields that must be non-null for a record of each entity to be usable.
REQUIRED_FIELDS = {
    "orders": ("id", "customer_id", "total_amount"),
    "customers": ("id", "email"),
    "products": ("id", "name", "price"),
}

SKIPPED = "skipped"
EXHAUSTED = "exhausted"
RECOVERED = "recovered"
FAILED = "failed"


def file_dead_letters(queue: Table, failures: DataFrame, as_of: datetime) -> int:
    """Append deduplicated failures that are not already in the queue or its archive, and return the number added.

    ``failures`` has ``source_system``, ``entity_type``, ``origin``, ``error_type``, ``error_message``, the
    ``record`` as JSON text and, if an exception was raised, its ``traceback``.
    """
    dead_letters = first_per_key(
        failures, DLQ_KEY_COLUMNS, ["error_message"]
    ).withColumns(
        {
            "failed_at": timestamp_ntz_literal(as_of),
            "attempts": F.lit(0),
            "traceback": (
                F.col("traceback")
                if "traceback" in failures.columns
                else F.lit(None).cast(TEXT)
            ),
        }
    )
    new_dead_letters = anti_join_tables(
        dead_letters,
        DLQ_KEY_COLUMNS,
        queue,
        get_archive_table(queue),
        among=failures.select("origin"),
    )
    return append_with_surrogate_keys(
        queue, new_dead_letters, DLQ_KEY_COLUMNS, "letter_id"
    )


def filter_dead_letters(
    dead_letters: DataFrame, source_system: str | None = None, entity: str | None = None
) -> DataFrame:
    """Filter dead letters by exact source system and entity. An omitted filter matches all rows."""
    for column, value in (("source_system", source_system), ("entity_type", entity)):
        if value is not None:
            dead_letters = dead_letters.filter(F.col(column) == value)
    return dead_letters


def summarise_backlog(
    dead_letters: DataFrame, source_system: str | None = None, entity: str | None = None
) -> DataFrame:
    """Return dead-letter counts and the oldest and newest failure times per entity and error type."""
    return (
        filter_dead_letters(dead_letters, source_system, entity)
        .groupBy("entity_type", "error_type")
        .agg(
            F.count("*").alias("letter_count"),
            F.count_if(F.col("attempts") >= MAX_REPLAYS).alias("exhausted_count"),
            F.min("failed_at").alias("oldest"),
            F.max("failed_at").alias("newest"),
            F.max_by("letter_id", F.struct("failed_at", "letter_id")).alias(
                "newest_letter_id"
            ),
        )
    )


def retry_dead_letters(
    dead_letters: DataFrame,
    source_system: str,
    required_fields: Mapping[str, Sequence[str]] = REQUIRED_FIELDS,
) -> DataFrame:
    """Revalidate each dead letter, adding its ``outcome`` and ``record_id`` and updating ``attempts``.

    A dead letter is recovered if its record now has every required field. Those from other sources or entities
    are skipped, and those that have reached the retry limit are not retried.
    """

    def has_required_fields(entity: str) -> Column:
        values = (
            read_value("_record", key_path(name), RECORDS[entity][name].dataType)
            for name in required_fields[entity]
        )
        return reduce(
            operator.and_,
            (value.isNotNull() for value in values),
            F.col("entity_type") == entity,
        )

    is_in_scope = (F.col("source_system") == source_system) & F.col("entity_type").isin(
        *required_fields
    )
    outcome = (
        F.when(~is_in_scope, SKIPPED)
        .when(F.col("attempts") >= MAX_REPLAYS, EXHAUSTED)
        .when(
            reduce(operator.or_, map(has_required_fields, required_fields)), RECOVERED
        )
        .otherwise(FAILED)
    )
    return (
        with_parsed_json(dead_letters, "record", "_record")
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "attempts": F.col("attempts")
                + F.col("outcome").isin(RECOVERED, FAILED).cast("int"),
                "record_id": F.when(
                    F.col("outcome") == RECOVERED, read_value("_record", "$.id", LONG)
                ),
            }
        )
        .drop("_record")
    )
