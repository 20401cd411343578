"""All reports and dry runs by name. Each takes ``(spark, location)`` and never writes there."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from masthead.jobs import (
    api_catalog,
    dois,
    drills,
    exports,
    issn_map,
    journals,
    refresh,
    staging,
    statistics,
)
from masthead.learning import claim_trust, publishers, title_links
from masthead.reports import (
    doi_usage,
    estimates,
    feeds,
    identifiers,
    links,
    names,
    payloads,
    snapshot_changes,
)
from masthead.streaming import deposits, map_upserts, members, seen_issns, titles

Query = Callable[[SparkSession, str], DataFrame]

DRY_RUNS: tuple[Query, ...] = (
    refresh.full_journal_refresh,
    refresh.preview_refresh_changes,
    refresh.refresh_from_all_sources,
    issn_map.refresh_issn_map,
    issn_map.replay_registry_snapshots,
    issn_map.issn_map_history,
    journals.update_journal_members,
    journals.store_metadata_responses,
    journals.resolve_journal_titles,
    journals.retire_superseded_journals,
    api_catalog.retrieve_api_catalog,
    api_catalog.stage_api_documents,
    api_catalog.replace_api_catalog_map,
    api_catalog.sync_api_catalog,
    dois.accumulate_seen_issns,
    dois.relink_doi_issns,
    dois.resolve_doi_journals,
    staging.parse_registry_lines,
    staging.quarantine_bad_json,
    exports.export_journals_csv,
    exports.export_used_issns,
    statistics.catalog_map_statistics,
    statistics.approx_dois_per_journal,
    drills.resume_full_refresh,
    drills.recover_catalog_publish,
    seen_issns.stream_seen_issns,
    map_upserts.stream_issn_map_upserts,
    map_upserts.keep_map_mirror_current,
    members.stream_journal_members,
    titles.stream_journal_titles,
    deposits.stream_daily_deposits,
    title_links.learn_catalog_title_links,
    claim_trust.learn_claim_trust,
    publishers.learn_missing_publishers,
)

REPORTS: tuple[Query, ...] = (
    feeds.check_feed_floors,
    feeds.validate_registry_snapshots,
    feeds.find_key_violations,
    feeds.audit_api_crawls,
    snapshot_changes.preview_feed_upsert,
    snapshot_changes.audit_manual_overrides,
    snapshot_changes.detect_splits_and_merges,
    identifiers.invert_issn_map,
    identifiers.reconcile_issn_sources,
    identifiers.catalog_claim_conflicts,
    identifiers.issns_in_many_journals,
    identifiers.stale_member_lists,
    identifiers.audit_issn_syntax,
    payloads.extract_crossref_info,
    payloads.extract_registry_titles,
    payloads.explode_registry_nodes,
    payloads.profile_payload_fields,
    payloads.metadata_fetch_worklist,
    names.clean_stored_names,
    names.trace_title_sources,
    names.audit_manual_names,
    names.list_purged_journals,
    names.publisher_history,
    names.duplicate_journal_titles,
    names.near_duplicate_titles,
    doi_usage.unmapped_doi_issns,
    doi_usage.journals_sharing_dois,
    doi_usage.publisher_portfolios,
    links.resolve_catalog_redirects,
    links.resolve_issn_l_chains,
    links.cluster_journal_identities,
    estimates.approx_source_overlap,
    estimates.approx_heavy_issns,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in (*DRY_RUNS, *REPORTS)}
