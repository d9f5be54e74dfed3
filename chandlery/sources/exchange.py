"""Fetch pages from an exchange's candle endpoint on executors, with bounded concurrency."""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.pages import PAGE_SIZE

# HTTP status and body, both None if no response was received.
HttpResult = tuple[int | None, str | None]

_REQUEST_COLUMNS = ("symbol", "bar_interval", "start_ms", "end_ms")
# Query parameter names for the request columns, followed by the page size.
_QUERY_PARAMS = ("symbol", "interval", "startTime", "endTime", "limit")
_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)
_TIMEOUT_SECONDS = 20


def http_get(url: str) -> HttpResult:
    """Send a GET request. Failures are returned, not raised, so the loader can quarantine them."""
    try:
        try:
            response = urlopen(url, timeout=_TIMEOUT_SECONDS)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def download_pages(
    requests: DataFrame,
    endpoint: str,
    max_connections: int = 4,
    pauses: tuple[float, ...] = (1, 5, 30),
    get: Callable[[str], HttpResult] = http_get,
) -> DataFrame:
    """Download one page per request (`symbol`, `bar_interval`, `start_ms`, `end_ms`).

    Null bounds are open-ended. At most `max_connections` requests run concurrently. Network errors,
    rate limits and server errors are retried after each backoff delay in `pauses` (seconds). Every
    action on the result resends the requests, so land it once and read from the landing directory.
    """

    def fetch_with_retries(request: dict) -> dict:
        params = zip(_QUERY_PARAMS, (*request.values(), PAGE_SIZE), strict=True)
        url = (
            f"{endpoint}?{urlencode([pair for pair in params if pair[1] is not None])}"
        )
        status, body = get(url)
        for delay_seconds in pauses:
            if not _is_retryable(status):
                break
            time.sleep(delay_seconds)
            status, body = get(url)
        now = datetime.now(UTC).replace(tzinfo=None)
        return {"fetched_at": now, "http_status": status, "body": body}

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_schema = pa.unify_schemas([batch.schema, _RESPONSE_SCHEMA])
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | fetch_with_retries(request)], arrow_schema
                )

    partitioned_requests = requests.select(*_REQUEST_COLUMNS).repartition(
        max_connections
    )
    schema = f"{partitioned_requests.schema.toDDL()}, fetched_at timestamp_ntz, http_status int, body string"
    page_id = F.xxhash64(*_REQUEST_COLUMNS, "fetched_at").alias("page_id")
    return partitioned_requests.mapInArrow(download_partition, schema).select(
        page_id, "*"
    )


def _is_retryable(status: int | None) -> bool:
    """Return whether the status indicates a transient failure."""
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
