"""Test journal membership, payload, title and export jobs against hand-computed results."""

import pytest

from masthead import LoadRefused
from masthead.jobs import dois, exports, fetching, journals
from masthead.sources.web import WebClient
from tests.builders import timestamp_at, make_crossref_payload, make_registry_payload
from tests.support import make_dataframe, collect_rows


def test_update_members_upserts_used_journals_with_mapped_issns(spark, store_with):
    store = store_with(
        journals=[("L2", ["old"], "T", "P", "{}", "[]"), ("L5", ["a"])],
        issn_map=[("a", "L1"), ("b", "L1"), ("c", "L2"), ("d", "L3"), ("g", None)],
    )
    used_pairs = [("a", "L1"), ("e", "L4"), (None, "L4"), ("e", "L4"), ("f", None)]
    journals.update_members(
        store, make_dataframe(spark, journals.USED_PAIR_SCHEMA, used_pairs)
    )
    assert collect_rows(store.read("journals")) == [
        ("L1", ["a", "b"], None, None, None, None),
        ("L2", ["c"], "T", "P", "{}", "[]"),
        ("L4", ["e", "e", None], None, None, None, None),
        ("L5", ["a"], None, None, None, None),
    ]


# Each case is (Crossref message, registry nodes for the journal, expected title).
TITLE_CASES = {
    "crossref beats the registry": ({"title": ' "C" '}, [{"mainTitle": "R"}], "C"),
    "a blank still wins": ({"title": "  "}, [{"mainTitle": "R"}], ""),
    "crossref null falls through": ({"title": None}, [{"mainTitle": "R"}], "R"),
    "first element, not least": ({}, [{"mainTitle": ["Z", "A"]}], "Z"),
    "an empty array falls to the name": ({}, [{"mainTitle": [], "name": ["N"]}], "N"),
    "any main title beats every name": ({}, [{"name": "A"}, {"mainTitle": "Z"}], "Z"),
    "the least main title": ({}, [{"mainTitle": "a"}, {"mainTitle": "Z"}], "Z"),
    "registry null becomes a word": ({}, [{"mainTitle": None, "name": "N"}], "null"),
    "a scalar keeps its escapes": ({}, [{"mainTitle": "a\tb/é"}], "a\\tb/é"),
    "an element is decoded": ({}, [{"mainTitle": ["a\tb"]}], "ab"),
    "a scalar that ends in a quote": ({}, [{"mainTitle": 'Say "hi"'}], 'Say \\"hi\\'),
    "high control characters": ({}, [{"mainTitle": "\x98The \x9cTide"}], "The Tide"),
    "controls shield quotes": ({"title": '\t"C"\t'}, [], '"C"'),
    "no second trim": ({"title": '" C "'}, [], " C "),
    "the registry keeps spaces": ({}, [{"mainTitle": " R "}], " R "),
    "a string like an array": ({}, [{"mainTitle": "[1]"}], "[1]"),
    "a number": ({"title": 1701}, [], "1701"),
    "no source erases the title": ({}, [], None),
}


def test_titles_follow_source_precedence_and_cleaning_rules(store_with):
    rows = [
        (
            case,
            None,
            "old",
            "old",
            make_crossref_payload(**message),
            make_registry_payload(case, *nodes),
        )
        for case, (message, nodes, _) in TITLE_CASES.items()
    ]
    curated_row = ("curated", None, "old", "old", make_crossref_payload(title="C"))
    store = store_with(
        journals=[*rows, curated_row], manual_props=[("curated", ' "M" ')]
    )
    expected = {case: title for case, (_, _, title) in TITLE_CASES.items()} | {
        "curated": ' "M" '
    }
    assert (
        dict(collect_rows(journals.resolve_titles(store), "issn_l", "title"))
        == expected
    )


def test_purges_test_journals_by_resolved_publisher(store_with):
    publishers = {
        "gone": "A CROSSREF Testing Unit",
        "rescued": "Crossref Test",
        "condemned": "Harbor Press",
        "hyphen": "crossref-test",
        "none": None,
    }
    store = store_with(
        journals=[
            (
                issn_l,
                ["a"],
                None,
                "crossref test",
                make_crossref_payload(publisher=publisher),
            )
            for issn_l, publisher in publishers.items()
        ],
        manual_props=[
            ("rescued", None, "Harbor Press"),
            ("condemned", None, "crossref test"),
        ],
    )
    journals.resolve_titles(store)
    assert collect_rows(
        store.read("journals"), "issn_l", "issns", "api_raw_crossref"
    ) == [
        (issn_l, ["a"], make_crossref_payload(publisher=publishers[issn_l]))
        for issn_l in ("hyphen", "none", "rescued")
    ]


def test_reports_malformed_payloads(store_with):
    # The malformed payloads are synthetic.
    payloads = {
        "L1": ("{", '{"@graph": {}}'),
        "L2": (None, "{} {}"),
        "L3": ("[]", "{}"),
    }
    payloads["purged"] = make_crossref_payload(publisher="Crossref Test"), "{"
    store = store_with(
        journals=[(key, None, None, None, *pair) for key, pair in payloads.items()]
    )
    journals.resolve_titles(store)
    assert collect_rows(store.read("payload_issues")) == [
        ("L1", "graph_is_no_array"),
        ("L1", "invalid_crossref_json"),
        ("L2", "invalid_registry_json"),
        ("purged", "invalid_registry_json"),
    ]
    assert collect_rows(store.read("journals", "issn_l")) == [("L1",), ("L2",), ("L3",)]


def test_retire_superseded_creates_redirects_and_updates_them_after_remapping(
    spark, store_with
):
    store = store_with(
        journals=[(issn_l, None, None, None, "{}") for issn_l in "ABCDEF"],
        issn_map=[("A", "B"), ("B", "C"), ("D", "nowhere"), ("E", "C")],
        manual_map=[("E", None)],
    )
    for _ in range(2):
        journals.retire_superseded(store)
        assert collect_rows(store.read("journal_redirects")) == [("A", "B")]
    store.publish(
        "manual_map", make_dataframe(spark, "manual_map", [("A", "C"), ("E", None)])
    )
    journals.retire_superseded(store)
    assert collect_rows(store.read("journal_redirects")) == [("A", "C"), ("B", "C")]
    remaining = collect_rows(store.read("journals", "issn_l", "api_raw_crossref"))
    assert remaining == [(issn_l, "{}") for issn_l in "CDEF"]


def test_stores_fetched_metadata_as_journal_payloads(store_with, tmp_path):
    new_payload = make_crossref_payload(title="Fresh")
    stored_payload = make_crossref_payload(title="Stored")
    for issn_l in ("L1", "L2"):
        (tmp_path / f"{issn_l}.json").write_text(new_payload)
    store = store_with(
        journals=[("L1",), ("L2", None, None, None, stored_payload), ("L3",)],
        metadata_responses=[
            (41, "L1", "crossref", timestamp_at(0), 200, stored_payload)
        ],
    )
    urls = {"crossref": f"{tmp_path.as_uri()}/{{issn_l}}.json"}
    fetching.fetch_metadata(
        store, fetching.ProviderConfig(urls, WebClient(2, 1, 0)), missing_only=True
    )
    journals.store_responses(store)

    payloads = dict(collect_rows(store.read("journals"), "issn_l", "api_raw_crossref"))
    assert payloads == {"L1": new_payload, "L2": stored_payload, "L3": None}
    ids = [row.response_id for row in store.read("metadata_responses").collect()]
    assert len(set(ids)) == len(ids) == 4
    assert min(ids) == 41


def test_seen_issns_is_append_only(spark, store_with):
    store = store_with(seen_issns=[("a",), ("b",)])
    feed_df = make_dataframe(spark, "seen_issns", [("b",), ("c",)])
    assert collect_rows(dois.accumulate_seen(store, feed_df)) == [("c",)]
    assert dois.accumulate_seen(store, feed_df).isEmpty()
    with pytest.raises(LoadRefused):
        dois.accumulate_seen(
            store, make_dataframe(spark, "seen_issns", [("d",), ("d",)])
        )
    assert collect_rows(store.reopened().read("seen_issns")) == [("a",), ("b",), ("c",)]


def test_blank_line_in_issn_csv_is_read_as_null_and_rejected(
    spark, store_with, tmp_path
):
    (tmp_path / "issns.csv").write_text('issn\na\n\n""\n')
    feed_df = dois.read_seen_feed(spark, str(tmp_path / "issns.csv"))
    assert collect_rows(feed_df) == [("",), ("a",), (None,)]
    with pytest.raises(LoadRefused):
        dois.accumulate_seen(store_with(), feed_df)


def test_relink_dois_is_idempotent(store_with):
    store = store_with(
        doi_issns=[("10.1/a", "a", "old", timestamp_at(0), timestamp_at(1))],
        issn_map=[("a", None)],
    )
    assert collect_rows(dois.relink_dois(store), "issn_l", "changed") == [(None, True)]
    assert collect_rows(dois.relink_dois(store), "issn_l", "changed") == [(None, False)]


def test_export_replaces_previous_export(spark, store_with):
    store = store_with(journals=[("L1", ["a"]), ("L2", [])])
    exports.export_journals(store)
    store.publish("journals", make_dataframe(spark, "journals", [("L3", [None])]))
    exports.export_journals(store)
    exported_df = exports.read_journals_export(
        spark, store.folder(exports.JOURNALS_EXPORT)
    )
    assert collect_rows(exported_df, "issn_l", "issns") == [("L3", [None])]
