"""Send HTTP requests to web services from Spark executors."""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from string import Formatter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead import scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
DEFAULT_RETRIES = 5

# Retryable HTTP statuses. None represents a timeout or connection error.
TRANSIENT_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})

# Approximate number of requests per connection in each batch of fetch_in_batches.
REQUESTS_PER_TASK = 10_000

_REQUESTS_PER_BATCH = 256
_RESPONSE_DDL = "attempt int, fetched_at timestamp, http_status int, body string"
_RESPONSE_SCHEMA = pa.schema(
    [
        ("attempt", pa.int32()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)

HttpResponse = tuple[int | None, str | None]


def http_get(url: str, timeout_seconds: float = 30.0) -> HttpResponse:
    """Send a GET request and return ``(status, body)``, or ``(None, None)`` on a network error."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status or HTTP_OK, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class WebClient:
    """HTTP client with bounded concurrency and exponential backoff.

    Attributes:
        connections: Maximum number of concurrent requests across the cluster.
        retries: Maximum number of retries for a transient failure.
        backoff_seconds: Delay before the first retry. It doubles with each subsequent retry.
        get: Sends one request. Override it to add authentication or use another HTTP client.
    """

    connections: int = 8
    retries: int = DEFAULT_RETRIES
    backoff_seconds: float = 1.0
    get: Callable[[str], HttpResponse] = http_get

    def attempts(self, url: str) -> Iterator[dict]:
        """Request ``url``, retrying transient failures up to the limit, and yield each attempt."""
        for attempt in range(1, self.retries + 2):
            if attempt > 1:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
            status, body = self.get(url)
            now = datetime.now(timezone.utc)
            yield {
                "attempt": attempt,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            if status not in TRANSIENT_STATUSES:
                return

    def answers(self, requests: DataFrame, in_order: Sequence[str] = ()) -> DataFrame:
        """Return the lazy DataFrame behind ``fetch``. Every action on it resends the requests."""

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            aborted = False
            for batch in batches:
                for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                    chunk = batch.slice(start, _REQUESTS_PER_BATCH)
                    attempts = []
                    for position, url in enumerate(chunk["url"].to_pylist()):
                        if not aborted:
                            attempts += [
                                (position, attempt) for attempt in self.attempts(url)
                            ]
                            aborted = (
                                bool(in_order)
                                and attempts[-1][1]["http_status"] != HTTP_OK
                            )
                    if attempts:
                        yield _with_responses(chunk, attempts)

        partitioned_df = requests.repartition(self.connections, "url")
        schema = f"{requests.schema.toDDL()}, {_RESPONSE_DDL}"
        return partitioned_df.sortWithinPartitions(*in_order, "url").mapInArrow(
            send_requests, schema
        )


def build_url(template: str) -> Column:
    """Replace each ``{column}`` in a URL template with that column's URL-encoded value."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            encoded = F.url_encode(F.col(column).cast("string"))
            parts.append(F.replace(encoded, F.lit("+"), F.lit("%20")))
    return F.concat(*parts)


def fetch(
    requests: DataFrame, client: WebClient, *, in_order: Sequence[str] = ()
) -> DataFrame:
    """Request each row's ``url`` and return one row per attempt.

    Rows have the request columns plus ``attempt``, ``fetched_at``, ``http_status`` and ``body``.
    Responses are materialized immediately because resending could return different results.

    Args:
        requests: One row per request, with a ``url`` column.
        client: The connection and retry settings.
        in_order: Sort columns, for when later requests are useless unless earlier ones succeed.
            If set, a connection stops sending after its first permanent failure.
    """
    return scratch.materialize(client.answers(requests, in_order))


def fetch_in_batches(requests: DataFrame, client: WebClient) -> Iterator[DataFrame]:
    """Run ``fetch`` in bounded batches to limit how many requests are resent after a crash.

    The requests are staged once, partitioned by batch. There is always at least one batch.
    """
    spark = requests.sparkSession
    num_batches = requests.count() // (client.connections * REQUESTS_PER_TASK) + 1
    batched_df = requests.withColumn(
        "wave", F.pmod(F.xxhash64("url"), F.lit(num_batches))
    )
    with scratch.temporary_folder(spark, "requests") as folder:
        batched_df.hint("rebalance", "wave").write.parquet(
            f"{folder}/waves", partitionBy="wave"
        )
        staged_df = spark.read.schema(batched_df.schema).parquet(f"{folder}/waves")
        for batch_id in range(num_batches):
            yield fetch(
                staged_df.filter(F.col("wave") == batch_id).drop("wave"), client
            )


def _with_responses(
    requests: pa.RecordBatch, attempts: list[tuple[int, dict]]
) -> pa.RecordBatch:
    sent_requests = requests.take([position for position, _ in attempts])
    responses = pa.RecordBatch.from_pylist(
        [attempt for _, attempt in attempts], _RESPONSE_SCHEMA
    )
    names = sent_requests.schema.names + responses.schema.names
    return pa.RecordBatch.from_arrays(sent_requests.columns + responses.columns, names)
