"""HTTP requests sent from the executors, with retries and a shared rate limit."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shoplake import schemas
from shoplake.functions.dates import utc_now
from shoplake.sources.feeds import HTTP_OK

HTTP_TOO_MANY_REQUESTS = 429
MAX_ATTEMPTS = 3

# Retry delays in seconds: the exponential backoff bounds, and the delay after an
# HTTP 429 response without a usable Retry-After header.
MIN_BACKOFF, MAX_BACKOFF = 4, 10
RATE_LIMIT_WAIT_SECONDS = 5


class HttpResponse(NamedTuple):
    """The result of one request. ``status`` is ``None`` after a timeout or connection error."""

    status: int | None
    body: str | None = None
    retry_after: float | None = None


def http_request(
    url: str, headers: Mapping[str, str], timeout: float, body: str | None = None
) -> HttpResponse:
    """Send a GET, or a POST if ``body`` is given. Headers are dropped on redirect to avoid leaking the token."""
    request = Request(url, None if body is None else body.encode())
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return HttpResponse(
                response.status, response.read().decode(errors="replace")
            )
    except HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return HttpResponse(
            error.code,
            retry_after=float(retry_after) if retry_after.isdecimal() else None,
        )
    except (OSError, HTTPException):
        return HttpResponse(None)


@dataclass(frozen=True)
class Connection:
    """Connection settings for an API.

    ``request_delay`` is the mean delay between requests across all ``parallelism`` tasks, so adding tasks
    hides latency without raising the rate limit. ``send`` and ``sleep`` are injectable; ``send`` takes the same
    arguments as ``http_request``. ``token`` is sent as a bearer token, and ``headers`` are sent unchanged.
    """

    base_url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = 30.0
    request_delay: float = 0.5
    parallelism: int = 4
    send: Callable[..., HttpResponse] = http_request
    sleep: Callable[[float], None] = time.sleep
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def attempts(
        self, endpoint: str, parameters: Mapping[str, object]
    ) -> Iterator[HttpResponse]:
        """Send a request, retrying until it succeeds or reaches ``MAX_ATTEMPTS``, and yield every response."""
        request_args = self._request(endpoint, parameters)
        for attempt in range(1, MAX_ATTEMPTS + 1):
            response = self.send(*request_args)
            yield response
            if response.status == HTTP_OK or attempt == MAX_ATTEMPTS:
                break
            self.sleep(_get_retry_delay(response, attempt))
        self.sleep(self.request_delay * self.parallelism)

    def _request(self, endpoint: str, parameters: Mapping[str, object]) -> tuple:
        url = f"{self.base_url.rstrip('/')}/{endpoint.lstrip('/')}"
        auth_header = {"Authorization": f"Bearer {self.token}"} if self.token else {}
        headers = {**auth_header, "Accept": "application/json", **self.headers}
        if self.method == "POST":
            return (
                url,
                {"Content-Type": "application/json", **headers},
                self.timeout,
                json.dumps(parameters),
            )
        return f"{url}?{urlencode(parameters)}", headers, self.timeout


def send_requests(
    requests: DataFrame, parameters: Mapping[str, str], connection: Connection
) -> DataFrame:
    """Send requests and return one row per attempt, adding ``response_no``, ``http_status``, ``fetched_at`` and ``body``.

    ``requests`` must have an ``endpoint`` column, and ``parameters`` maps parameter names to columns. Every
    evaluation of the result resends the requests, so materialize it before use.
    """
    schema = schemas.columns(
        requests.schema,
        http_status=schemas.INT,
        fetched_at=schemas.TIME,
        body=schemas.JSON,
    )
    send_partition = partial(
        _send_batches, connection, parameters, to_arrow_schema(schema)
    )
    attempts = requests.repartition(connection.parallelism).mapInArrow(
        send_partition, schema
    )
    return attempts.withColumn("response_no", F.monotonically_increasing_id())


def _get_retry_delay(response: HttpResponse, attempt: int) -> float:
    if response.retry_after is not None:
        return response.retry_after
    if response.status == HTTP_TOO_MANY_REQUESTS:
        return RATE_LIMIT_WAIT_SECONDS
    return min(MIN_BACKOFF * 2 ** (attempt - 1), MAX_BACKOFF)


def _send_batches(
    connection: Connection,
    parameters: Mapping[str, str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            parameter_values = {
                name: request[column] for name, column in parameters.items()
            }
            responses = connection.attempts(request["endpoint"], parameter_values)
            attempts = [
                {
                    **request,
                    "http_status": response.status,
                    "fetched_at": utc_now(),
                    "body": response.body,
                }
                for response in responses
            ]
            yield pa.RecordBatch.from_pylist(attempts, schema)
