"""Configurable data quality rules and order validation."""

import json
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.functions.json_values import (
    key_path,
    get_json_type,
    get_variant,
    read_value,
    with_parsed_json,
)
from shoplake.operators.bronze import get_arrival_order_columns
from shoplake.operators.dedup import last_per_key
from shoplake.operators.stacking import cross_join_summaries
from shoplake.schemas import FLAG, LONG, MONEY, TEXT, TIME, columns
from shoplake.session import create_literal_df

EARLIEST_ORDER = datetime(2020, 1, 1)

RULE_FINDING_SCHEMA = columns(
    rule_name=TEXT, severity=TEXT, rows_checked=LONG, violations=LONG, passed=FLAG
)

REQUIRED_COLUMNS = columns(
    id=LONG, customer_id=LONG, total_amount=MONEY, created_at=TIME
)

# The expected JSON type of each raw order field, and the fields that must be present and non-null.
RAW_ORDER_JSON_TYPES = {
    "id": "number",
    "status": "string",
    "customer": "object",
    "total": "object",
    "created_at": "string",
}
CRITICAL_FIELDS = ("id", "status", "total")


@dataclass(frozen=True)
class Rule:
    """Configuration for a data quality rule."""

    name: str
    severity: str
    enabled: bool = True


DEFAULT_RULES = (
    Rule("no_duplicates", "high"),
    Rule("no_null_critical_fields", "critical"),
    Rule("valid_data_types", "high"),
    Rule("date_range_validation", "medium"),
)


class ValidatedOrders(NamedTuple):
    """The valid orders and a single-row summary of null, duplicate and valid row counts."""

    valid: DataFrame
    counts: DataFrame


def read_rules(path: str) -> list[Rule]:
    """Read rules from a JSON file such as ``[{"name": "no_duplicates", "severity": "high", "enabled": true}]``."""
    return [Rule(**entry) for entry in json.loads(Path(path).read_text())]


def run_rules(
    df: DataFrame, violation_counts: Mapping[str, Column], rules: Iterable[Rule]
) -> DataFrame:
    """Evaluate the enabled rules in one pass. ``violation_counts`` maps rule names to aggregate expressions."""
    enabled_rules = [rule for rule in rules if rule.enabled]
    if unknown := [
        rule.name for rule in enabled_rules if rule.name not in violation_counts
    ]:
        raise ValueError(f"unknown rules: {', '.join(unknown)}")
    if not enabled_rules:
        return create_literal_df(df.sparkSession, [], RULE_FINDING_SCHEMA)
    findings = [
        F.struct(
            F.lit(rule.name),
            F.lit(rule.severity),
            F.count("*"),
            violation_counts[rule.name],
        )
        for rule in enabled_rules
    ]
    findings_df = df.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )
    return findings_df.toDF(*RULE_FINDING_SCHEMA.names[:-1]).withColumn(
        "passed", F.col("violations") == 0
    )


def check_raw_orders(
    raw_df: DataFrame, as_of: datetime, rules: Iterable[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Run the configured rules over raw order JSON. A row counts once per rule that it violates."""
    json_types = {
        field: get_json_type(get_variant("_order", key_path(field)))
        for field in RAW_ORDER_JSON_TYPES
    }
    fields_df = with_parsed_json(raw_df, "raw_data", "_order").select(
        read_value("_order", "$.id", LONG).alias("id"),
        read_value("_order", "$.created_at", TIME).alias("created_at"),
        *(json_type.alias(f"{field}_kind") for field, json_type in json_types.items()),
    )
    null_checks = [F.col(f"{field}_kind").isNull() for field in CRITICAL_FIELDS]
    type_mismatches = [
        F.col(f"{field}_kind") != json_type
        for field, json_type in RAW_ORDER_JSON_TYPES.items()
    ]
    parse_failures = [
        F.col(f"{field}_kind").isNotNull() & F.col(field).isNull()
        for field in ("id", "created_at")
    ]
    in_range = F.col("created_at").between(
        timestamp_ntz_literal(EARLIEST_ORDER), timestamp_ntz_literal(as_of)
    )
    violation_counts = {
        "no_duplicates": F.count("id") - F.count_distinct("id"),
        "no_null_critical_fields": F.count_if(reduce(operator.or_, null_checks)),
        "valid_data_types": F.count_if(
            reduce(operator.or_, type_mismatches + parse_failures)
        ),
        "date_range_validation": F.count_if(~in_range),
    }
    return run_rules(fields_df, violation_counts, rules)


def validate_orders(orders_df: DataFrame, as_of: datetime) -> ValidatedOrders:
    """Deduplicate to each order's latest complete record by arrival, then drop negative totals and future dates."""
    required_cols = REQUIRED_COLUMNS.names
    if missing := [name for name in required_cols if name not in orders_df.columns]:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
    typed_df = orders_df.withColumns(
        {
            name: F.col(name).try_cast(REQUIRED_COLUMNS[name].dataType)
            for name in required_cols
        }
    )
    is_complete = reduce(
        operator.and_, (F.col(name).isNotNull() for name in required_cols)
    )
    latest_df = last_per_key(
        typed_df.filter(is_complete), "id", get_arrival_order_columns(orders_df)
    )
    valid_df = latest_df.filter(
        (F.col("total_amount") >= 0)
        & (F.col("created_at") <= timestamp_ntz_literal(as_of))
    )
    dropped_counts_df = typed_df.agg(
        F.count_if(~is_complete).alias("null_rows"),
        (
            F.count_if(is_complete) - F.count_distinct(F.when(is_complete, F.col("id")))
        ).alias("duplicate_rows"),
    )
    return ValidatedOrders(
        valid_df,
        cross_join_summaries(
            dropped_counts_df, valid_df.agg(F.count("*").alias("valid_rows"))
        ),
    )
