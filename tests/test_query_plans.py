"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from masthead import TableStore
from masthead.operators import merge
from masthead.plans import dois, issn_map, metadata, registry, titles
from masthead.reports import payloads
from tests.support import make_dataframe, get_physical_plan


@pytest.fixture
def store(spark, sample, no_broadcast):
    return TableStore(spark, sample)


def steps(plan, name):
    """Count the occurrences of an operator in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def count_json_parses(plan):
    """Count the JSON documents a plan parses. Each uses one fast-path parse and two fallbacks."""
    return plan.count("from_json(") / 3


def test_title_resolution_uses_one_scan_and_one_parse_per_payload(store):
    resolved_df = titles.resolve_names(
        store.read("journals"), store.read("manual_props")
    )
    plan = get_physical_plan(
        merge.delete_where(resolved_df, titles.is_test_publisher(resolved_df.publisher))
    )
    assert plan.count("journals.parquet") == 1
    assert count_json_parses(plan) == 2
    assert steps(plan, "Exchange") == 2
    assert "Python" not in plan


def test_apply_listings_shares_one_shuffle_between_map_and_feed(store):
    listings_df = registry.listings(store.read("registry_lines"))
    merged_df = issn_map.apply_listings(
        store.read("issn_map"), listings_df, store.read("manual_map")
    )
    assert steps(get_physical_plan(merged_df), "Exchange") == 2


def test_report_parses_only_required_payload_once(spark, sample):
    plan = get_physical_plan(payloads.extract_registry_titles(spark, sample))
    assert "api_raw_crossref" not in plan
    assert count_json_parses(plan) == 1
    assert steps(plan, "Exchange") == 0


def test_get_latest_responses_uses_partial_aggregation(store):
    plan = get_physical_plan(
        metadata.get_latest_responses(store.read("metadata_responses"))
    )
    assert "partial_max" in plan
    assert steps(plan, "Window") == 0


def test_map_above_broadcast_threshold_uses_salted_join(store):
    plan = get_physical_plan(
        dois.with_mapped_issn_l(store.read("doi_issns"), store.read("issn_map"))
    )
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(issn#\d+, _salt", plan)


def test_key_lookup_prunes_partitions(spark, sample):
    store = TableStore.for_trial(spark, sample)
    store.partition("journals")
    pruned_df = store.reopened().read_near(
        "journals", make_dataframe(spark, "issn_l string", [("L1",)])
    )
    (scanned_path,) = re.findall(
        r"InMemoryFileIndex \[(.*)\]", get_physical_plan(pruned_df)
    )
    assert re.fullmatch(r"[^,]*/part=\d+", scanned_path)
    assert 0 < pruned_df.count() < store.read("journals").count() / 4
