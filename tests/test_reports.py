"""Tests for reports on small inputs with hand-computed expected results."""

import pytest

from masthead.queries import QUERIES
from tests.builders import (
    timestamp_at,
    make_crossref_payload,
    day,
    make_page_body,
    make_snapshot,
)
from tests.support import collect_rows


@pytest.fixture
def report(spark, tables):
    return lambda name, *columns, **table_rows: collect_rows(
        QUERIES[name](spark, tables(**table_rows)), *columns
    )


def test_doi_in_two_journals_counts_once_per_publisher(report):
    assert report(
        "publisher_portfolios",
        journals=[("L1", None, None, "P"), ("L2", None, None, "P"), ("L4",), ("L3",)],
        issn_map=[("a", "L1"), ("b", "L2"), ("c", "L2"), ("z", "L9")],
        doi_issns=[
            ("d1", "a"),
            ("d1", "b"),
            ("d2", "b"),
            ("d2", "c"),
            ("d3", "z", "L1"),
        ],
    ) == [("P", 2, 3, 2, "L2", 2), (None, 2, 0, 0, "L3", 0)]


def test_detects_renames_splits_reshuffles_and_merges(report):
    transitions = {
        "a": "AB",
        "b": "AB",
        "c": "CC",
        "d": "CD",
        "e": "EF",
        "f": "FF",
        "g": "CF",
    }
    assert report(
        "detect_splits_and_merges",
        issn_map=[(issn, old) for issn, (old, _) in transitions.items()],
        registry_lines=make_snapshot(
            1, *(f"{issn}\t{new}" for issn, (_, new) in transitions.items())
        ),
    ) == [
        ("A", "B", 2, "rename"),
        ("C", "D", 1, "split"),
        ("C", "F", 1, "reshuffle"),
        ("E", "F", 1, "merge"),
    ]


def test_issn_reconciliation_classifies_source_agreement(report):
    assert report(
        "reconcile_issn_sources",
        issn_map=[(issn, "L1") for issn in "abcde"],
        manual_map=[("a", None)],
        db_catalog_map=[("c", "L1"), ("d", "L2"), ("e", "L2")],
        api_catalog_map=[("b", None), ("d", "L2")],
    ) == [
        ("a", None, None, None, "none", None),
        ("b", "L1", None, None, "single", "L1"),
        ("c", "L1", "L1", None, "agree", "L1"),
        ("d", "L1", "L2", "L2", "majority", "L2"),
        ("e", "L1", "L2", None, "conflict", None),
    ]


def test_member_lists_are_compared_with_issn_map_as_sets(report):
    assert report(
        "stale_member_lists",
        journals=[
            ("L1", ["a", None, "a"]),
            ("L2", ["x", "b"]),
            ("L3", ["y", "y"]),
            ("L4", None),
        ],
        issn_map=[("a", "L1"), ("b", "L2"), ("c", "L2"), ("z", "L9")],
    ) == [("L2", ["c"], ["x"], False), ("L3", [], ["y"], True)]


def test_fetch_worklist_excludes_stored_and_fetched_metadata(report):
    assert report(
        "metadata_fetch_worklist",
        *("issn_l", "provider", "doi_count", "attempts", "last_status"),
        journals=[("L1", None, None, None, "stored")],
        doi_issns=[("d1", "a", "L2"), ("d1", "b", "L2"), ("d2", "c", None)],
        metadata_responses=[
            *[(1, "L1", "issn", timestamp_at(1), 200, "[]")] * 2,
            (2, "L1", "issn", timestamp_at(1), 503, "{}"),
            (3, "L1", "issn", timestamp_at(0), 404, None),
            (4, "L2", "issn", timestamp_at(0), 200, "{}"),
        ],
    ) == [("L1", "issn", 0, 3, 503), ("L2", "crossref", 1, 0, None)]


def test_crawl_audit_stops_at_last_page_or_first_invalid_page(report):
    assert report(
        "audit_api_crawls",
        api_pages=[
            (1, day(1), 1, 1, None, None),
            (1, day(1), 1, 2, 200, make_page_body(3, [1, 2])),
            (1, day(1), 2, 1, 200, make_page_body(2, [3])),
            (1, day(1), 3, 1, 200, make_page_body(3, [4])),
            (2, day(1), 1, 1, 200, make_page_body(2, None)),
            (2, day(1), 2, 7, 200, make_page_body(2, [5])),
        ],
    ) == [(day(1), 1, 4, 1, 2, 3, True, True), (day(1), 2, 2, 0, 1, 0, False, False)]


def test_doi_journal_is_resolved_from_latest_deposit_only(report):
    assert report(
        "resolve_doi_journals",
        doi_issns=[
            *(
                ("d1", "c", None, timestamp_at(0)),
                ("d1", "a", None, timestamp_at(1)),
                ("d1", "b", None, timestamp_at(1)),
            ),
            *(("d2", "a"), ("d2", "c")),
            *(("d3", "a", None, None), ("d3", "unknown", "L1", timestamp_at(0))),
        ],
        issn_map=[("a", "L1"), ("b", "L1"), ("c", "L2")],
        journals=[("L1", None, "Tides", "P")],
    ) == [
        ("d1", "L1", 1, "Tides", "P"),
        ("d2", "L2", 2, None, None),
        ("d3", None, 0, None, None),
    ]


def test_manual_name_audit_classifies_override_effects(report):
    assert report(
        "audit_manual_names",
        journals=[
            (key, None, "old", "old", make_crossref_payload(title='"T"'))
            for key in ("L1", "L2")
        ],
        manual_props=[("L1", "T", "P"), ("L2", "A"), ("L2", "M"), ("L9", None, "P")],
    ) == [
        ("L1", "publisher", "P", None, "fills"),
        ("L1", "title", "T", "T", "redundant"),
        ("L2", "title", "M", "T", "overrides"),
        ("L9", "publisher", "P", None, "no_journal"),
    ]


def test_refresh_preview_omits_unchanged_journals(report):
    assert report(
        "preview_refresh_changes",
        *("issn_l", "outcome", "old_issns", "issns"),
        registry_lines=make_snapshot(1, "a\tsame", "b\tsame", "c\tgrown", "d\tnew"),
        doi_issns=[("d1", "d", "new")],
        journals=[
            ("same", ["b", "a"], "T", None, make_crossref_payload(title="T")),
            ("grown", []),
            (
                "test",
                ["t"],
                None,
                None,
                make_crossref_payload(publisher="Crossref Test"),
            ),
        ],
    ) == [
        ("grown", "changed", [], ["c"]),
        ("new", "added", None, ["d"]),
        ("test", "removed", ["t"], None),
    ]
