"""Readers for paginated and single-key lookup REST APIs.

Fetching is separate from response evaluation. A live or recorded API produces a DataFrame of request attempts.
Each request's final attempt and each scan's last page and outcome are derived from that DataFrame, so
replaying a recorded log gives the same result as the original run.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions.json_values import (
    array_length,
    is_non_empty_object,
    is_object,
    parse_json,
    read_value,
    with_parsed_json,
)
from shoplake.operators.joins import lookup_join
from shoplake.operators.stacking import union_all
from shoplake.session import create_literal_df
from shoplake.sources.feeds import HTTP_OK, Feed, extract_page_records
from shoplake.sources.http import MAX_ATTEMPTS, Connection, send_requests
from shoplake.sources.scratch import materialize, create_scratch_folder

# Page statuses, which determine whether a scan continues and how it ends.
MORE = "more"
LAST = "last"
CUT = "cut"
FAILED = "failed"

ERP_ORDER_ENDPOINT = "/api/sale/order"

_MAX_WAVE_PAGES_PER_TASK = 16
_RESPONSE_NUMBERS_PER_TASK = 2**33


class ScanFailedError(RuntimeError):
    """A scan failed before all of an endpoint's pages were read."""


@dataclass(frozen=True)
class RecordedApi:
    """An API that replays a log of request attempts, without network calls or delays.

    It returns the full log; readers filter to the requested pages or keys after projecting to narrow rows.
    """

    responses: DataFrame

    def scans(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Return the recorded scans for a feed."""
        return feed.own(self.responses).select("scan_id", "endpoint").distinct()

    def page_attempts(
        self, scans: DataFrame, feed: Feed, max_pages: int | None
    ) -> DataFrame:
        """Return the recorded page request attempts."""
        return self.responses

    def key_attempts(self, keys: DataFrame, endpoint: str) -> DataFrame:
        """Return the recorded key lookup attempts."""
        return self.responses


@dataclass(frozen=True)
class LiveApi:
    """An API accessed over HTTP. Responses are persisted as they arrive to avoid refetching."""

    connection: Connection
    page_size: int = 100

    def scans(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Return a single new scan for a feed."""
        return create_literal_df(
            spark, [(0, feed.endpoint)], "scan_id bigint, endpoint string"
        )

    def page_attempts(
        self, scans: DataFrame, feed: Feed, max_pages: int | None
    ) -> DataFrame:
        """Fetch pages in waves of parallel requests until every scan has finished.

        The API does not report a total page count, so the final wave may request pages past the end.
        """
        spark = scans.sparkSession
        num_tasks = self.connection.parallelism
        log_path = create_scratch_folder(spark, "responses").path
        active_scans, last_page = scans, 0
        for wave in count():
            first_page = last_page + 1
            last_page = last_page + num_tasks * min(2**wave, _MAX_WAVE_PAGES_PER_TASK)
            attempts = self._ask_for_pages(
                active_scans, feed, first_page, min(last_page, max_pages or last_page)
            )
            response_no = (
                F.col("response_no") + wave * num_tasks * _RESPONSE_NUMBERS_PER_TASK
            )
            attempts.withColumn("response_no", response_no).write.parquet(
                f"{log_path}/wave={wave}"
            )
            page_statuses = _classify_pages(
                spark.read.parquet(f"{log_path}/wave={wave}"), feed, max_pages
            )
            progress = page_statuses.groupBy("scan_id").agg(
                F.every(F.col("verdict") == MORE).alias("goes_on")
            )
            active_scans = scans.join(
                progress.filter("goes_on"), "scan_id", "left_semi"
            )
            if active_scans.isEmpty():
                return spark.read.parquet(log_path).select(*schemas.API_PAGE.names)

    def key_attempts(self, keys: DataFrame, endpoint: str) -> DataFrame:
        """Send one request per row of ``keys``, using its columns as query parameters."""
        parameters = {name: name for name in keys.columns}
        return materialize(
            send_requests(
                keys.withColumn("endpoint", F.lit(endpoint)),
                parameters,
                self.connection,
            )
        )

    def _ask_for_pages(
        self, scans: DataFrame, feed: Feed, first_page: int, last_page: int
    ) -> DataFrame:
        requests = scans.select(
            "scan_id",
            "endpoint",
            F.lit(feed.source_system).alias("source_system"),
            F.explode(F.sequence(F.lit(first_page), F.lit(last_page))).alias("page"),
            F.lit(self.page_size).alias("per_page"),
        )
        connection = replace(
            self.connection,
            method=feed.method,
            headers={**self.connection.headers, **feed.headers},
        )
        return send_requests(
            requests, dict(zip(feed.paging, ("page", "per_page"))), connection
        )


@dataclass(frozen=True)
class PagedReadResult:
    """The result of ``read_pages``.

    ``scans`` has ``scan_id``, ``succeeded``, ``pages_read`` and ``cut_short``, which is true if the scan hit the
    page limit while the API still indicated more pages. ``pages`` holds the responses of successful scans, ready
    for landing, and ``records`` holds their records with page number and position.
    """

    scans: DataFrame
    pages: DataFrame
    records: DataFrame


def read_pages(
    api: LiveApi | RecordedApi,
    scans: DataFrame,
    feed: Feed,
    max_pages: int | None = None,
) -> PagedReadResult:
    """Read each scan (``scan_id``, ``endpoint``) from page 1 to its last page, using the feed's pagination rules.

    A scan stops at an empty page, a page that indicates no next page, or ``max_pages``. If a page cannot be
    fetched in three attempts or is not a JSON object, its scan fails and returns no pages or records.
    """
    if max_pages is not None and max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    attempts = api.page_attempts(scans, feed, max_pages).filter(F.col("page") >= 1)
    page_statuses = materialize(_classify_pages(attempts, feed, max_pages))
    outcomes = _compute_scan_outcomes(scans, page_statuses)
    valid_pages = lookup_join(page_statuses, outcomes, "scan_id").filter(
        F.col("succeeded") & (F.col("page") <= F.col("pages_read"))
    )
    pages = attempts.join(valid_pages, "response_no", "left_semi")
    return PagedReadResult(
        outcomes, pages, extract_page_records(pages, feed.records_path)
    )


class FetchResult(NamedTuple):
    """The pages fetched from multiple endpoints, and the endpoints truncated by the page limit."""

    pages: DataFrame
    cut_short: set[str]


def fetch_endpoints(
    spark: SparkSession,
    api: LiveApi,
    feeds: Sequence[Feed],
    max_pages: int | None = None,
) -> FetchResult:
    """Read multiple endpoints of one API, each with its own feed config. Raise ``ScanFailedError`` if any scan fails."""
    results = {
        feed.endpoint: read_pages(api, api.scans(spark, feed), feed, max_pages)
        for feed in feeds
    }
    scans = {endpoint: result.scans.first() for endpoint, result in results.items()}
    if failures := [
        f"{name} at page {scan.pages_read + 1}"
        for name, scan in scans.items()
        if not scan.succeeded
    ]:
        raise ScanFailedError(", ".join(failures))
    return FetchResult(
        union_all(result.pages for result in results.values()),
        {name for name in scans if scans[name].cut_short},
    )


def look_up_erp_orders(
    api: LiveApi | RecordedApi, names: DataFrame, endpoint: str = ERP_ORDER_ENDPOINT
) -> DataFrame:
    """Look up each distinct ``order_name``. A failed lookup does not stop the others.

    Returns one row per name with its ``outcome`` (found, no_header or failed), ``attempts_used``, ``order_id`` and
    ``line_count``, plus the columns of the final response so the result can be landed.
    """
    order_names = names.select("order_name").dropna().distinct()
    body = parse_json(F.when(F.col("http_status") == HTTP_OK, F.col("body")))
    classified_df = (
        api.key_attempts(order_names, endpoint)
        .withColumn("_body", body)
        .select(
            *schemas.ERP_RESPONSE.names,
            F.when(is_non_empty_object("_body", "$.order"), "found")
            .when(is_object("_body"), "no_header")
            .alias("outcome"),
            read_value("_body", "$.order.order_id", schemas.LONG).alias("order_id"),
            array_length("_body", "$.order_lines").alias("line_count"),
        )
    )
    final_attempts = _select_final_attempts(
        classified_df, ["order_name"]
    ).withColumnRenamed("attempt", "attempts_used")
    return order_names.join(final_attempts, "order_name", "left").fillna(
        {"outcome": FAILED, "attempts_used": 0, "line_count": 0}
    )


def _select_final_attempts(
    attempts: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return each request's first success within ``MAX_ATTEMPTS``, or else its last attempt within that limit."""
    attempt_window = Window.partitionBy(*request_keys).orderBy("response_no")
    eligible_df = attempts.withColumn(
        "attempt", F.row_number().over(attempt_window)
    ).filter(F.col("attempt") <= MAX_ATTEMPTS)
    successful_attempt = F.when(F.col("http_status") == HTTP_OK, F.col("attempt"))
    rank_window = Window.partitionBy(*request_keys).orderBy(
        successful_attempt.asc_nulls_last(), F.desc("attempt")
    )
    return (
        eligible_df.withColumn("_rank", F.row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def _classify_pages(
    attempts: DataFrame, feed: Feed, max_pages: int | None
) -> DataFrame:
    """Return one status per scan and page. Response bodies are classified map-side to avoid shuffling them."""
    classified_df = with_parsed_json(attempts, "body", "_body").select(
        "scan_id",
        "page",
        "response_no",
        "http_status",
        _classify_page_body(F.col("_body"), feed, max_pages).alias("verdict"),
    )
    return _select_final_attempts(classified_df, ["scan_id", "page"]).select(
        "scan_id", "page", "response_no", "verdict"
    )


def _classify_page_body(body: Column, feed: Feed, max_pages: int | None) -> Column:
    record_count = array_length(body, feed.records_path)
    has_more = (record_count > 0) & feed.has_more(
        body, record_count >= F.col("per_page")
    )
    status_if_more = (
        MORE
        if max_pages is None
        else F.when(F.col("page") < max_pages, MORE).otherwise(CUT)
    )
    is_valid = F.col("http_status").eqNullSafe(HTTP_OK) & is_object(body)
    return F.when(~is_valid, FAILED).when(has_more, status_if_more).otherwise(LAST)


def _compute_scan_outcomes(scans: DataFrame, page_statuses: DataFrame) -> DataFrame:
    """Compute each scan's outcome from its first expected page that is missing or whose status is not ``MORE``.

    This is a min aggregation rather than a sequential traversal, so even long scans are distributed across tasks.
    """
    next_pages = page_statuses.filter(F.col("verdict") == MORE).select(
        "scan_id", (F.col("page") + 1).alias("page")
    )
    expected_pages = scans.select("scan_id", F.lit(1).alias("page")).unionByName(
        next_pages
    )
    terminal_pages = expected_pages.join(
        page_statuses, ["scan_id", "page"], "left"
    ).filter(~F.col("verdict").eqNullSafe(MORE))
    final_status = F.min_by(F.coalesce("verdict", F.lit(FAILED)), "page")
    outcomes = terminal_pages.groupBy("scan_id").agg(
        (final_status != FAILED).alias("succeeded"),
        (F.min("page") - (final_status == FAILED).cast("int")).alias("pages_read"),
        (final_status == CUT).alias("cut_short"),
    )
    return outcomes.join(scans.select("scan_id"), "scan_id")
