"""End-to-end refresh tests: crash recovery, rejected feeds and job order."""

import pytest

from masthead import ConcurrentChange
from masthead.jobs import fetching, refresh
from masthead.jobs.drills import SimulatedCrash, stopping_after
from masthead.queries import QUERIES
from masthead.sources import web
from masthead.sqlspec import load_sql
from tests.awkward_tables import API_PAGES, EDGE_CASE_TABLES, DB_CATALOG, REGISTRY_LINES
from tests.builders import (
    timestamp_at,
    make_crossref_payload,
    day,
    make_page_body,
    make_catalog_record,
    make_snapshot,
)
from tests.support import assert_same_rows, collect_rows, run_sql

STORED_JOURNALS = [("L1", ["old"], "Old")]
REFRESHED_JOURNALS = [("L1", ["a"], None), ("L2", ["b", "c"], "New")]


@pytest.fixture
def store(store_with):
    return store_with(
        registry_lines=make_snapshot(1, "a\tL1", "b\tL2", "c\tL2"),
        journals=STORED_JOURNALS,
        doi_issns=[("10.1/x", "b", "L2", timestamp_at(0), timestamp_at(1))],
        metadata_responses=[
            (
                1,
                "L2",
                "crossref",
                timestamp_at(0),
                200,
                make_crossref_payload(title="New"),
            )
        ],
        db_catalog=[(1, "L1", '["from-db"]')],
        api_pages=[
            (
                1,
                day(1),
                1,
                1,
                200,
                make_page_body(1, [make_catalog_record(1, "L3", ["from-api"])]),
            )
        ],
    )


def run(store, floor=0):
    return refresh.refresh_journals(
        store, store.read("registry_lines"), "nightly", floor
    )


def read_published_journals(store):
    return collect_rows(store.reopened().read("journals"), "issn_l", "issns", "title")


def test_refresh_resumes_after_crash_in_each_stage(store):
    for table in ("issn_map_mirror", "staged_lists", "staged_responses", "journals"):
        with stopping_after(store, table) as crashing_store:
            run(crashing_store)
            pytest.fail(f"the run did not write {table}")
        assert read_published_journals(store) == STORED_JOURNALS
        assert store.reopened().read("issn_map").isEmpty()

    written_tables = []
    store.after_write = written_tables.append
    run(store)
    assert written_tables == ["journals", "payload_issues", "applied_responses"]
    assert read_published_journals(store) == REFRESHED_JOURNALS

    version = store.manifest.version
    run(store.reopened())
    assert store.reopened().manifest.version == version


def test_refresh_reports_rejected_snapshot_and_continues(store):
    assert "floor is 5" in run(store, floor=5).refusal
    assert store.read("issn_map").isEmpty()
    assert read_published_journals(store) == [
        ("L1", ["old"], None),
        ("L2", ["b"], "New"),
    ]


def test_resumed_run_does_not_overwrite_newer_commit(store):
    with stopping_after(store, "staged_lists") as crashing_store:
        run(crashing_store)
    store.compact("journals")
    with pytest.raises(ConcurrentChange, match="journals"):
        run(store)


def test_new_journal_is_fetched_in_same_run_without_duplicate_requests(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(web, "REQUESTS_PER_TASK", 1)
    request_log = tmp_path / "asked"
    body = make_crossref_payload(title="Fetched")
    request_counts = []

    def fake_get(url):
        with request_log.open("a") as log:
            print(url, file=log)
        return (200, body) if url == "c/L2" else (404, None)

    def crash_once_between_batches(requests, client):
        if request_log.exists() and not request_counts:
            request_counts.append(len(request_log.read_text().split()))
            raise SimulatedCrash
        return original_fetch(requests, client)

    original_fetch = web.fetch
    monkeypatch.setattr(web, "fetch", crash_once_between_batches)
    urls = {"crossref": "c/{issn_l}", "issn": "r/{issn_l}"}
    sources = {
        "used": refresh.pairs_from_view,
        "providers": fetching.ProviderConfig(urls, web.WebClient(1, get=fake_get)),
    }
    lines_df = store.read("registry_lines")
    with pytest.raises(SimulatedCrash):
        refresh.refresh_journals(store, lines_df, "nightly", 0, **sources)
    assert 0 < request_counts[0] < 4
    assert read_published_journals(store) == STORED_JOURNALS

    refresh.refresh_journals(store, lines_df, "nightly", 0, **sources)
    assert sorted(request_log.read_text().split()) == ["c/L1", "c/L2", "r/L1", "r/L2"]
    assert read_published_journals(store) == [
        ("L1", ["a"], None),
        ("L2", ["b", "c"], "Fetched"),
    ]
    assert store.read("metadata_responses").count() == 5


def test_refresh_rejects_invalid_run_id_and_job_order(store):
    lines_df = store.read("registry_lines")
    with pytest.raises(ValueError, match="run id"):
        refresh.refresh_journals(store, lines_df, "../elsewhere")
    with pytest.raises(ValueError, match="order"):
        refresh.refresh_all(store, lines_df, "nightly", order=["db", "db"])


def test_last_job_to_write_issn_list_takes_precedence(store):
    min_counts = refresh.Floors(registry_lines=0, db_claims=0, api_records=2)
    lineage_df, outcomes = refresh.refresh_all(
        store,
        store.read("registry_lines"),
        "nightly",
        ["db", "api", "refresh"],
        min_counts,
    )
    assert collect_rows(lineage_df, "issn_l", "issns", "list_from") == [
        ("L1", ["a"], "refresh"),
        ("L2", ["b", "c"], "refresh"),
    ]
    rejected_by_job = {outcome.job: bool(outcome.refusal) for outcome in outcomes}
    assert rejected_by_job == {"db": False, "api": True, "refresh": False}


@pytest.mark.parametrize(
    "name",
    [
        "refresh_issn_map",
        "replay_registry_snapshots",
        "refresh_from_all_sources",
        "recover_catalog_publish",
        "sync_api_catalog",
        "retrieve_api_catalog",
        "replace_api_catalog_map",
        "find_key_violations",
        "preview_feed_upsert",
    ],
)
def test_queries_match_sql_when_every_feed_is_rejected(spark, tables, name):
    invalid_feeds = {
        "registry_lines": [
            line for line in REGISTRY_LINES if line[2] in (day(2), day(4))
        ],
        "api_pages": [page for page in API_PAGES if page[1] == day(1)],
        "db_catalog": [(1, "L1", '["only"]'), *DB_CATALOG[5:]],
    }
    location = tables(**EDGE_CASE_TABLES | invalid_feeds)
    assert_same_rows(
        QUERIES[name](spark, location).toArrow(), run_sql(load_sql(name), location)
    )
