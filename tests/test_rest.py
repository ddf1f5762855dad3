"""Tests for the API readers, using recorded responses and a fake transport. No network access is needed."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from shoplake.plans.extraction import Source, extract_sources
from shoplake.sources import http
from shoplake.sources.feeds import MARKETPLACE_FEED, SHOP_FEEDS
from shoplake.sources.http import Connection, HttpResponse
from shoplake.sources.rest import LiveApi, RecordedApi, look_up_erp_orders, read_pages
from tests.rows import NOW, create_df, pages, values

URL = "https://api.example"
# Dummy token for tests.
TOKEN = "not-a-real-token"


def page(page_number, size, has_more=None):
    pagination = {} if has_more is None else {"pagination": {"hasMorePages": has_more}}
    return {
        "page": page_number,
        "body": {
            "data": [{"id": page_number * 10 + n} for n in range(size)],
            **pagination,
        },
    }


def refused(page_number):
    return {"page": page_number, "http_status": 429}


# Each case is (request attempts, expected success, expected pages read, expected record count).
SCAN_CASES = [
    ([page(1, 2, True), page(2, 2, False), page(3, 2, False)], True, 2, 4),
    ([page(1, 2), page(2, 1), page(3, 2)], True, 2, 3),
    ([page(1, 1, True), page(2, 0, True)], True, 2, 1),
    (
        [
            refused(1),
            {"page": 1, "http_status": None},
            page(1, 1, False),
            page(1, 2, False),
        ],
        True,
        1,
        1,
    ),
    ([refused(1), refused(1), refused(1), page(1, 1, False)], False, 0, 0),
    ([page(1, 2, True), page(3, 1, False)], False, 1, 0),
    ([page(1, 2, True), {"page": 2, "body": "<html>"}, page(2, 1, False)], False, 1, 0),
    ([page(0, 2, False), page(2, 1, False)], False, 0, 0),
    ([{"page": 1, "body": {}}], True, 1, 0),
]


def test_recorded_scans_follow_live_pagination_rules(spark):
    log_df = pages(
        spark,
        *(
            {**attempt, "scan_id": n}
            for n, (attempts, *_) in enumerate(SCAN_CASES)
            for attempt in attempts
        ),
    )
    result = read_pages(
        RecordedApi(log_df), log_df.select("scan_id").distinct(), SHOP_FEEDS["orders"]
    )
    record_counts = dict(result.records.groupBy("scan_id").count().collect())
    actual = [
        (succeeded, pages_read, record_counts.get(n, 0))
        for n, succeeded, pages_read, _ in values(result.scans)
    ]
    assert actual == [scan[1:] for scan in SCAN_CASES]
    assert values(result.records.filter("scan_id = 1"), "page", "position") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]


def test_read_pages_uses_feed_specific_record_path_and_pagination(spark):
    bodies = [
        {"result": {"rows": [{}]}, "next_page": next_page}
        for next_page in (2, None, None)
    ]
    log_df = pages(
        spark,
        *({"page": n, "body": body} for n, body in enumerate(bodies, start=1)),
        {"scan_id": 2},
    )
    result = read_pages(
        RecordedApi(log_df),
        create_df(spark, "scan_id bigint", [(1,), (3,)]),
        MARKETPLACE_FEED,
    )
    assert values(result.scans) == [(1, True, 2, False), (3, False, 0, False)]


@pytest.mark.parametrize(
    ("replies", "waits"),
    [
        ([HttpResponse(200, "{}")], [2]),
        (
            [
                HttpResponse(429, retry_after=17),
                HttpResponse(429),
                HttpResponse(200, "{}"),
            ],
            [17, 5, 2],
        ),
        ([HttpResponse(500), HttpResponse(None), HttpResponse(503)], [4, 8, 2]),
    ],
)
def test_requests_are_retried_with_expected_backoff(replies, waits):
    sent_requests, sleep_calls = [], []

    def send(*request):
        sent_requests.append(request)
        return replies[len(sent_requests) - 1]

    connection = Connection(
        URL,
        TOKEN,
        timeout=7,
        request_delay=0.5,
        parallelism=4,
        send=send,
        sleep=sleep_calls.append,
    )
    assert list(connection.attempts("orders", {"page": 3})) == replies
    assert sleep_calls == waits
    url, headers, timeout = sent_requests[0]
    assert (url, headers["Authorization"], timeout) == (
        f"{URL}/orders?page=3",
        f"Bearer {TOKEN}",
        7,
    )
    assert TOKEN not in repr(connection)


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            HTTPError(URL, 429, "slow down", {"Retry-After": "9"}, io.BytesIO()),
            HttpResponse(429, None, 9),
        ),
        (TimeoutError(), HttpResponse(None)),
    ],
)
def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch, error, reply):
    def urlopen(*_, **__):
        raise error

    monkeypatch.setattr(http, "urlopen", urlopen)
    assert http.http_request(URL, {}, 1) == reply


def make_fake_shop_api(record_counts):
    """Build a fake paginated API with the given record count per endpoint. Other endpoints return 503."""

    def send(url, headers, timeout):
        url_parts = urlsplit(url)
        query = dict(parse_qsl(url_parts.query))
        total = record_counts.get(url_parts.path.strip("/"))
        if total is None:
            return HttpResponse(503)
        end = int(query["page"]) * int(query["per_page"])
        data = [{"id": n} for n in range(end - int(query["per_page"]), min(end, total))]
        return HttpResponse(
            200, json.dumps({"data": data, "pagination": {"hasMorePages": end < total}})
        )

    return LiveApi(
        Connection(URL, TOKEN, parallelism=2, send=send, sleep=lambda _: None),
        page_size=3,
    )


def test_failed_erp_lookup_does_not_block_other_lookups(spark):
    bodies = {
        "A/1": '{"order": {"order_id": "7"}, "order_lines": [{}]}',
        "B": '{"order": {}, "order_lines": [1, 2]}',
        "C": "[]",
    }

    def send(url, headers, timeout):
        body = bodies.get(dict(parse_qsl(urlsplit(url).query))["order_name"])
        return HttpResponse(200, body) if body else HttpResponse(404)

    api = LiveApi(Connection(URL, TOKEN, send=send, sleep=lambda _: None))
    result_df = look_up_erp_orders(
        api,
        create_df(
            spark, "order_name string", [("A/1",), ("A/1",), ("B",), ("C",), ("D",)]
        ),
    )
    assert values(
        result_df, "order_name", "outcome", "attempts_used", "order_id", "line_count"
    ) == [
        ("A/1", "found", 1, 7, 1),
        ("B", "no_header", 1, None, 2),
        ("C", "failed", 1, None, 0),
        ("D", "failed", 3, None, 0),
    ]


def test_extract_sources_applies_per_feed_config(spark, warehouse):
    def send_marketplace_request(url, headers, timeout, body):
        payload = json.loads(body)
        assert (
            url,
            headers["X-Api-Key"],
            "Authorization" in headers,
            payload["n"],
        ) == (f"{URL}/orders", TOKEN, False, 2)
        rows = [{"order_no": payload["p"], "extra": 1}, {"order_no": "?"}]
        return HttpResponse(
            200,
            json.dumps(
                {
                    "result": {"rows": rows},
                    "next_page": 2 if payload["p"] == 1 else None,
                }
            ),
        )

    feed = replace(
        MARKETPLACE_FEED, method="POST", headers={"X-Api-Key": TOKEN}, paging=("p", "n")
    )
    shop_api = make_fake_shop_api({"orders": 4, "products": 1})
    sources = [
        Source(SHOP_FEEDS["customers"], shop_api),
        Source(SHOP_FEEDS["orders"], shop_api),
        Source(SHOP_FEEDS["products"], shop_api, enabled=False),
        Source(
            feed,
            LiveApi(
                Connection(URL, send=send_marketplace_request, sleep=lambda _: None),
                page_size=2,
            ),
        ),
    ]
    first_results = extract_sources(warehouse, sources, NOW)
    assert {
        name: (result.rows_added, values(result.scans, "succeeded"))
        for name, result in first_results.items()
    } == {
        "bronze_shop_customers_records": (0, [False]),
        "bronze_shop_orders_records": (4, [True]),
        "bronze_market_orders_records": (2, [True]),
    }
    (rerun_result,) = extract_sources(warehouse, sources[-1:], NOW).values()
    assert values(rerun_result.table.read(), "record_text") == [
        '{"order_no":1,"extra":1}',
        '{"order_no":2,"extra":1}',
    ]
    assert set(values(warehouse.read("dead_letters"), "record")) == {'{"order_no":"?"}'}
