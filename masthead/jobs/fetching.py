"""Call the web services and log their raw responses, including failures."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead import scratch
from masthead.errors import CrawlFailedError
from masthead.jobs import api_catalog
from masthead.operators import merge
from masthead.operators.frames import union_all
from masthead.plans import api_pages, metadata
from masthead.scratch import materialize
from masthead.sources.web import WebClient, fetch, fetch_in_batches, build_url
from masthead.store import TableStore

# Query string for one API catalog page of 100 records, limited to the fields that are stored.
PAGE_QUERY = "attrs=id,issn_l,issns&page={page_no}&per-page=100"

# A listing's batches start small and grow with the number of pages parsed successfully. This limits
# the load on a failing service and guards against an implausibly large reported page count.
INITIAL_BATCH_PAGES = 32
BATCH_GROWTH_FACTOR = 3
MAX_BATCH_PAGES = 10_000


@dataclass(frozen=True)
class ProviderConfig:
    """Endpoints and client settings for the journal metadata providers.

    Attributes:
        urls: A URL template containing ``{issn_l}`` for each provider to query.
        client: The connection and retry settings.
    """

    urls: Mapping[str, str]
    client: WebClient = WebClient()

    def __post_init__(self) -> None:
        if not self.urls or not set(self.urls) <= set(metadata.PAYLOAD_COLUMNS):
            raise ValueError(
                f"give a URL for one or more of {', '.join(metadata.PAYLOAD_COLUMNS)}"
            )


def fetch_metadata(
    store: TableStore,
    providers: ProviderConfig,
    run_id: str | None = None,
    *,
    journals: DataFrame | None = None,
    missing_only: bool = False,
) -> DataFrame:
    """Fetch journal metadata and append every attempt to ``metadata_responses``, batch by batch.

    Args:
        store: The table store.
        providers: The providers to query.
        run_id: The run identifier. Reusing it skips requests that already have a logged response.
        journals: The journals to fetch metadata for. Defaults to the stored journals.
        missing_only: Request only payloads that are not stored yet.

    Returns:
        The responses appended by this call, each with its ``attempt`` number.
    """
    run_id = run_id or uuid.uuid4().hex
    journals = store.read("journals") if journals is None else journals

    def build_requests(provider: str) -> DataFrame:
        should_fetch = (
            F.isnull(metadata.PAYLOAD_COLUMNS[provider])
            if missing_only
            else F.lit(True)
        )
        url = build_url(providers.urls[provider]).alias("url")
        return journals.filter(should_fetch).select(
            "issn_l", F.lit(provider).alias("provider"), url
        )

    requests = union_all(map(build_requests, providers.urls))
    pending_requests = merge.anti_join(
        requests, read_run_responses(store, run_id), metadata.RESPONSE_KEY
    )

    def append_responses(responses: DataFrame) -> DataFrame:
        first_id = (
            store.read("metadata_responses").agg(F.max("response_id")).first()[0] or 0
        ) + 1
        with_ids = responses.withColumn(
            "response_id", F.monotonically_increasing_id() + first_id
        )
        with store.change() as txn:
            txn.set_mark(
                f"fetch {run_id}", store.mark(f"fetch {run_id}") or str(first_id)
            )
            return txn.append("metadata_responses", with_ids.drop("url"))

    with scratch.scope(store.spark):
        return union_all(
            map(append_responses, fetch_in_batches(pending_requests, providers.client))
        )


def read_run_responses(store: TableStore, run_id: str) -> DataFrame:
    """Return the responses logged since the given ``fetch_metadata`` run started."""
    first_id = F.lit(store.mark(f"fetch {run_id}")).cast("bigint")
    return store.read("metadata_responses").filter(F.col("response_id") >= first_id)


def crawl_catalog(
    store: TableStore,
    listings: DataFrame,
    url: str,
    crawl_date: date,
    client: WebClient,
) -> DataFrame:
    """Paginate through API catalog listings, append all requests to ``api_pages`` and return them.

    Each page reports the total page count, and subsequent pages are fetched in parallel batches.

    Args:
        store: The table store.
        listings: One row per ``listing_id``.
        url: The listing URL template, which may contain ``{listing_id}``.
        crawl_date: The date to record for the crawl. An earlier crawl of that date is overwritten.
        client: The connection and retry settings.

    Raises:
        CrawlFailedError: A page failed permanently or could not be parsed. No more batches are sent,
            ``api_pages`` is unchanged, and the requests made are written to ``failed_crawl_pages``.
    """
    page_url = build_url(f"{url}{'&' if '?' in url else '?'}{PAGE_QUERY}")
    pending_pages = listings.select(
        F.lit(crawl_date).alias("crawl_date"),
        F.col("listing_id").cast("bigint"),
        F.lit(1).alias("page_no"),
    )
    responses, parsed_pages = [], []
    while not responses or not pending_pages.isEmpty():
        batch = fetch(
            pending_pages.withColumn("url", page_url), client, in_order=["page_no"]
        )
        responses.append(batch.drop("url", "fetched_at"))
        parsed_pages.append(
            materialize(api_pages.parse_pages(batch, client.retries).drop("results"))
        )
        next_pages = materialize(_plan_next_pages(union_all(parsed_pages)))
        failure = (
            next_pages.filter("is_next AND was_asked").orderBy("listing_id").first()
        )
        if failure:
            store.publish("failed_crawl_pages", union_all(responses))
            raise CrawlFailedError(
                f"page {failure.page_no} of listing {failure.listing_id} has failed"
            )
        pending_pages = next_pages.filter(F.isnull("was_asked")).select(
            *pending_pages.columns
        )

    stored_pages = store.read("api_pages")
    is_same_date = F.col("crawl_date") == crawl_date
    with store.change() as txn:
        if not listings.isEmpty() and not stored_pages.filter(is_same_date).isEmpty():
            txn.replace("api_pages", stored_pages.filter(~is_same_date))
        return txn.append("api_pages", union_all(responses))


def crawl_and_sync(
    store: TableStore,
    listings: DataFrame,
    url: str,
    crawl_date: date,
    client: WebClient,
    floor: int = api_catalog.RECORDS_FLOOR,
) -> DataFrame:
    """Run ``crawl_catalog``, then run ``api_catalog.sync`` on the responses from that crawl.

    Raises:
        LoadRefused: The crawl failed or has too few records. The map and journals are unchanged.
    """
    pages = crawl_catalog(store, listings, url, crawl_date, client)
    return api_catalog.sync(
        store, api_catalog.retrieve(store, pages, client.retries), floor
    )


def _plan_next_pages(pages: DataFrame) -> DataFrame:
    """Return each incomplete listing's next page batch, with ``is_next`` and ``was_asked`` flags."""
    page_key = [*api_pages.LISTING_KEY, "page_no"]
    incomplete = api_pages.get_listing_progress(pages).filter(~F.col("complete"))
    last_read_pages = incomplete.withColumn("page_no", F.col("pages_read")).join(
        pages, page_key, "left"
    )
    num_read = F.col("pages_read")
    batch_size = F.least(
        F.greatest(num_read * BATCH_GROWTH_FACTOR, F.lit(INITIAL_BATCH_PAGES)),
        F.lit(MAX_BATCH_PAGES),
    )
    page_numbers = F.sequence(
        (num_read + 1).cast("int"),
        F.least("stated_pages", num_read + batch_size).cast("int"),
    )
    batch = last_read_pages.withColumn("page_no", F.explode(page_numbers))
    requested_pages = pages.select(*page_key, F.lit(True).alias("was_asked"))
    is_next = (F.col("page_no") == num_read + 1).alias("is_next")
    return batch.select(*page_key, is_next).join(requested_pages, page_key, "left")
