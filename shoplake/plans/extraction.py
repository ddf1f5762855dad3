"""Ingest records from paginated feeds into per-feed tables, with or without data contract validation."""

import logging
import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.bronze import (
    ARRIVAL_SCHEMA,
    records_from_pages,
    get_rejected_records,
)
from shoplake.operators.dead_letters import file_dead_letters
from shoplake.operators.merge import insert_if_absent
from shoplake.operators.silver import get_earliest_records, project_to_schema
from shoplake.operators.stacking import union_with_label, union_all
from shoplake.plans.warehouse import BY_LANDING_DAY, RowsAdded, Warehouse
from shoplake.quality.contracts import FINDINGS_SCHEMA, Contract, validate_record
from shoplake.schemas import DELIVERY, INT, JSON, TIME, columns
from shoplake.session import run_concurrently
from shoplake.sources.feeds import Feed, extract_page_records
from shoplake.sources.rest import LiveApi, RecordedApi, read_pages
from shoplake.sources.scratch import materialized
from shoplake.sources.table import Table

log = logging.getLogger(__name__)

CONTRACT_VIOLATION = "ContractViolation"

_VIOLATION_PREFIX = "validation failed: "


@dataclass(frozen=True)
class Source:
    """A feed and the API client used to read it."""

    feed: Feed
    api: LiveApi | RecordedApi
    enabled: bool = True
    max_pages: int | None = None


@dataclass(frozen=True)
class ExtractionResult:
    """The result of extracting a feed: its bronze table, the number of rows added and each scan's outcome."""

    feed: Feed
    table: Table
    rows_added: int
    scans: DataFrame


def extract_sources(
    warehouse: Warehouse, sources: Sequence[Source], as_of: datetime
) -> dict[str, ExtractionResult]:
    """Load the earliest record per key from each enabled source into its table. Return results by table name.

    A failed scan is logged, writes no records and does not affect other scans. Records without a parseable key
    go to the dead-letter table. Source systems are read concurrently, but each system's feeds are read
    sequentially to respect its rate limit.
    """
    results, rejected_dfs = {}, []

    def extract_source(source: Source) -> None:
        feed = source.feed
        table_name = f"bronze_{_name(source.feed)}_records"
        read_result = read_pages(
            source.api, source.api.scans(warehouse.spark, feed), feed, source.max_pages
        )
        if incomplete_count := read_result.scans.filter(
            "cut_short OR NOT succeeded"
        ).count():
            log.warning(
                "%s %s: %d scans failed or were cut short",
                feed.source_system,
                feed.endpoint,
                incomplete_count,
            )
        records = exit_stack.enter_context(
            materialized(records_from_pages(read_result.pages, feed))
        )
        schema = columns(
            DELIVERY, feed.schema, position=INT, record_text=JSON, landed_at=TIME
        )
        table = warehouse.declare(table_name, schema, BY_LANDING_DAY)
        earliest_df = project_to_schema(
            get_earliest_records(records),
            schema,
            landed_at=timestamp_ntz_literal(as_of),
        )
        results[table_name] = ExtractionResult(
            feed,
            table,
            insert_if_absent(table, earliest_df, feed.key),
            read_result.scans,
        )
        rejected_dfs.append(get_rejected_records(records, feed.endpoint))

    def extract_system(system: str) -> None:
        for source in sources:
            if source.enabled and source.feed.source_system == system:
                extract_source(source)

    with ExitStack() as exit_stack:
        systems = {source.feed.source_system for source in sources}
        run_concurrently(
            warehouse.spark,
            {system: partial(extract_system, system) for system in systems},
        )
        if rejected_dfs:
            file_dead_letters(
                warehouse.table("dead_letters"), union_all(rejected_dfs), as_of
            )
    return results


def get_validated_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table holding the full JSON and warnings of a feed's records that passed contract validation."""
    schema = columns(
        DELIVERY,
        position=INT,
        record_text=JSON,
        warnings=FINDINGS_SCHEMA["warnings"].dataType,
        landed_at=TIME,
    )
    return warehouse.declare(f"checked_{_name(feed)}", schema, BY_LANDING_DAY)


def validate_and_land(
    warehouse: Warehouse,
    pages: DataFrame,
    feeds: Sequence[Feed],
    contracts: Mapping[str, Contract],
    as_of: datetime,
) -> RowsAdded:
    """Validate each record in ``pages`` against its endpoint's contract. Return the rows added per endpoint.

    Records without errors go to their feed's table (see ``get_validated_table``). The rest go to the dead-letter
    table, with their findings as JSON in the error message. Duplicate records are kept, and reruns are idempotent.
    """

    def validate_feed(feed: Feed) -> DataFrame:
        return extract_page_records(feed.own(pages), feed.records_path).select(
            F.col("response_no").alias("arrival_no"),
            F.col("fetched_at").alias("loaded_at"),
            "source_system",
            "position",
            F.coalesce("record_text", F.lit("null")).alias("record_text"),
            *validate_record("record", contracts[feed.endpoint]),
        )

    def insert_valid_records(feed: Feed) -> int:
        table = get_validated_table(warehouse, feed)
        valid_df = project_to_schema(
            feed.own(records).filter(F.size("errors") == 0),
            table.schema,
            landed_at=timestamp_ntz_literal(as_of),
        )
        return insert_if_absent(table, valid_df, ARRIVAL_SCHEMA.names)

    with materialized(
        union_with_label(
            {feed.endpoint: validate_feed(feed) for feed in feeds}, "endpoint"
        )
    ) as records:
        failures_df = records.filter(F.size("errors") > 0).select(
            F.concat_ws("/", F.lit("contract"), *ARRIVAL_SCHEMA.names).alias("origin"),
            "source_system",
            F.col("endpoint").alias("entity_type"),
            F.lit(CONTRACT_VIOLATION).alias("error_type"),
            F.concat(
                F.lit(_VIOLATION_PREFIX), F.to_json(F.struct(*FINDINGS_SCHEMA.names))
            ).alias("error_message"),
            F.col("record_text").alias("record"),
        )
        file_dead_letters(warehouse.table("dead_letters"), failures_df, as_of)
        return run_concurrently(
            warehouse.spark,
            {feed.endpoint: partial(insert_valid_records, feed) for feed in feeds},
        )


def get_contract_violations(warehouse: Warehouse) -> DataFrame:
    """Return the dead letters written by ``validate_and_land``, with their page positions and findings."""
    origin_parts = F.split("origin", "/")
    findings = F.from_json(
        F.substr("error_message", F.lit(len(_VIOLATION_PREFIX) + 1)), FINDINGS_SCHEMA
    )
    violations_df = warehouse.read("dead_letters").filter(
        F.col("error_type") == CONTRACT_VIOLATION
    )
    return violations_df.select(
        F.col("entity_type").alias("endpoint"),
        F.element_at(origin_parts, -2).cast("long").alias("arrival_no"),
        F.element_at(origin_parts, -1).cast("int").alias("position"),
        F.col("record").alias("record_text"),
        *(findings[name].alias(name) for name in FINDINGS_SCHEMA.names),
    )


def _name(feed: Feed) -> str:
    return re.sub(r"\W+", "_", f"{feed.source_system}_{feed.endpoint}".lower())
