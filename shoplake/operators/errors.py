"""Classify and summarise logged errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.text import contains_any

SEVERITIES = ("low", "medium", "high", "critical")
DEFAULT_SEVERITY = "medium"

# Message keywords for each category, in order of precedence.
CATEGORY_KEYWORDS = {
    "network_error": ("connection", "timeout", "network"),
    "authentication_error": ("auth", "token"),
    "validation_error": ("validation", "schema", "invalid"),
    "database_error": ("database", "sql"),
    "transformation_error": ("transform", "parse", "convert"),
}
UNKNOWN_CATEGORY = "unknown_error"

# api_error is never inferred from a message; callers must set it explicitly.
CATEGORIES = (*CATEGORY_KEYWORDS, "api_error", UNKNOWN_CATEGORY)


def categorize_error(message: Column | str) -> Column:
    """Return the first category with a keyword in the message, or ``UNKNOWN_CATEGORY`` if none matches."""
    matches = (
        F.when(contains_any(message, keywords), category)
        for category, keywords in CATEGORY_KEYWORDS.items()
    )
    return F.coalesce(*matches, F.lit(UNKNOWN_CATEGORY))


def classify_errors(errors: DataFrame) -> DataFrame:
    """Fill in the severity, category and operation of errors that were logged without them."""
    return errors.withColumns(
        {
            "severity": F.coalesce("severity", F.lit(DEFAULT_SEVERITY)),
            "category": F.coalesce("category", categorize_error("error_message")),
            "operation": F.coalesce("context.operation", F.lit("unknown")),
        }
    )


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Count errors in total, by severity and by category, including zero counts."""

    def build_count_struct(breakdown: str, bucket: str, count: Column) -> Column:
        return F.struct(
            F.lit(breakdown).alias("breakdown"),
            F.lit(bucket).alias("bucket"),
            count.alias("error_count"),
        )

    count_structs = [build_count_struct("total", "all", F.count("*"))] + [
        build_count_struct(breakdown, bucket, F.count_if(F.col(breakdown) == bucket))
        for breakdown, buckets in (("severity", SEVERITIES), ("category", CATEGORIES))
        for bucket in buckets
    ]
    return (
        classify_errors(errors)
        .agg(F.array(*count_structs).alias("tallies"))
        .select(F.inline("tallies"))
    )


def get_recent_errors(errors: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` errors, numbered from oldest to newest."""
    latest_errors = (
        classify_errors(errors)
        .orderBy(F.desc("logged_at"), F.desc("error_id"))
        .limit(count)
    )
    return latest_errors.select(
        F.row_number()
        .over(Window.orderBy("logged_at", "error_id"))
        .alias("list_position"),
        "error_id",
        "logged_at",
        "error_type",
        "error_message",
        "severity",
    )
