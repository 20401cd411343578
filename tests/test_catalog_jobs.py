"""Tests for crawling and syncing external catalogs, with hand-computed expected results."""

import json
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from masthead import LoadRefused
from masthead.errors import CrawlFailedError
from masthead.jobs import api_catalog, fetching
from masthead.sources.web import WebClient
from tests.builders import day, make_page_body, make_catalog_record
from tests.support import make_dataframe, collect_rows

CLAIMS = [
    (10, "L1", ["a", "b"]),
    (9, "L2", ["b", "c"]),
    (1, "L0", ["c"]),
    (4, "L4", []),
    (5, None, None),
]
JOURNALS = [("L0", ["c"], "T0"), ("L1", ["x"], "T1")]
SYNCED_JOURNALS = [("L0", ["c"], "T0"), ("L1", ["a"], "T1"), ("L2", ["b", "c"], None)]


@pytest.fixture
def store(store_with):
    catalog = [
        (catalog_id, issn_l, json.dumps(issns)) for catalog_id, issn_l, issns in CLAIMS
    ]
    return store_with(
        journals=JOURNALS,
        db_catalog=[*catalog, (6, "L6", '["z"]', 10)],
        api_pages=[
            (
                1,
                day(1),
                1,
                1,
                200,
                make_page_body(1, [make_catalog_record(*claim) for claim in CLAIMS]),
            )
        ],
        db_catalog_map=[("old", "L1", 1)],
        api_catalog_map=[("old", "L1", "1")],
    )


def test_api_sync_compares_ids_as_strings(store):
    api_catalog.sync(
        store, api_catalog.retrieve(store, store.read("api_pages")), floor=5
    )
    expected = [("a", "L1", "10"), ("b", "L2", "9"), ("c", "L2", "9")]
    assert collect_rows(store.read("api_catalog_map")) == expected
    assert (
        collect_rows(store.read("journals"), "issn_l", "issns", "title")
        == SYNCED_JOURNALS
    )


def test_rejects_crawl_with_missing_page(spark, store):
    pages = [(1, day(1), page_no, 1, 200, make_page_body(3, [])) for page_no in (1, 3)]
    with pytest.raises(LoadRefused, match="page 2 of listing 1"):
        api_catalog.retrieve(store, make_dataframe(spark, "api_pages", pages))
    assert not store.reopened().manifest.tables


def test_crawl_handles_growing_page_count(spark, store):
    bodies = {
        page_no: make_page_body(total_pages, [make_catalog_record(page_no, "L1", [])])
        for page_no, total_pages in {1: 3, 2: 3, 3: 4, 4: 4, 5: 5}.items()
    }

    def get(url):
        query = parse_qs(urlsplit(url).query)
        assert query["attrs"] == ["id,issn_l,issns"]
        return 200, bodies[int(query["page"][0])]

    listings_df = make_dataframe(spark, "listing_id int", [(1,)])
    # This crawl has the same date as the stored crawl, so it must also overwrite it.
    url = "https://catalog.example/journals"
    client = WebClient(connections=2, get=get)
    fetching.crawl_catalog(store, listings_df, url, day(1), client)
    records_df = api_catalog.retrieve(store, store.read("api_pages"))
    assert collect_rows(records_df, "catalog_id") == [("1",), ("2",), ("3",), ("4",)]
    assert store.read("api_pages").count() == 4


def make_stub_client(responses, default_response=(503, None)):
    """Build a client that returns stubbed responses by page number, or ``default_response``."""

    def get(url):
        return responses.get(
            int(parse_qs(urlsplit(url).query)["page"][0]), default_response
        )

    return WebClient(connections=2, backoff_seconds=0, get=get)


def crawl_and_sync(store, client, floor=1):
    listings_df = make_dataframe(store.spark, "listing_id int", [(1,)])
    url = "https://catalog.example"
    return fetching.crawl_and_sync(store, listings_df, url, day(1), client, floor)


def test_outage_aborts_crawl_and_preserves_last_successful_crawl(store):
    with pytest.raises(CrawlFailedError, match="page 2 of listing 1"):
        crawl_and_sync(
            store,
            make_stub_client(
                {1: (200, make_page_body(900, [make_catalog_record(1, "L9", ["z"])]))}
            ),
        )
    assert set(store.reopened().manifest.tables) == {"failed_crawl_pages"}
    assert store.read("failed_crawl_pages").count() == 1 + 2 * 6
    assert api_catalog.retrieve(store, store.read("api_pages")).count() == len(CLAIMS)


def test_ignores_failures_past_last_page_when_catalog_shrinks(store):
    bodies = {
        1: make_page_body(9, [make_catalog_record(1, "L1", ["y"])]),
        2: make_page_body(2, [make_catalog_record(2, "L9", ["z"])]),
    }
    client = make_stub_client(
        {page_no: (200, body) for page_no, body in bodies.items()}, (404, None)
    )
    with pytest.raises(LoadRefused, match="2 records"):
        crawl_and_sync(store, client, floor=3)
    assert collect_rows(store.read("api_catalog_map")) == [("old", "L1", "1")]
    crawl_and_sync(store, client, floor=2)
    assert collect_rows(store.read("api_catalog_map")) == [
        ("y", "L1", "1"),
        ("z", "L9", "2"),
    ]


def test_staging_preserves_earlier_crawls_and_exports_one_unmodified_document(
    spark, store
):
    api_catalog.stage_documents(store, store.read("api_pages"))
    records = [
        make_catalog_record(n, "L\n", ["i"]) | {"score": 0.5} for n in range(1, 1002)
    ]
    new_pages = [
        (1, day(2), record["id"], 1, 200, make_page_body(1001, [record]))
        for record in records
    ]
    both_crawls_df = store.read("api_pages").union(
        make_dataframe(spark, "api_pages", new_pages)
    )
    api_catalog.stage_documents(store, both_crawls_df)

    counts_df = store.read("api_catalog_staging").groupBy("crawl_date").count()
    assert collect_rows(counts_df) == [(day(1), 5), (day(2), 1001)]
    export_dir = store.folder(api_catalog.DOCUMENTS_EXPORT)
    (part_file,) = Path(urlsplit(export_dir).path).rglob("part-*")
    assert json.loads(part_file.read_text()) == {"journals": records}
    per_line_df = api_catalog.read_documents(spark, export_dir, record_per_line=True)
    assert collect_rows(api_catalog.read_documents(spark, export_dir)) == collect_rows(
        per_line_df
    )
