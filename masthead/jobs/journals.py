"""Standalone steps that maintain the journals table.

``masthead.jobs.refresh`` runs the membership, payload and title steps in sequence, and writes the
table only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.jobs.outcome import report_issues
from masthead.operators import merge
from masthead.operators.grouping import collect_sorted
from masthead.operators.skew import join_lookup
from masthead.plans import issn_map, members, metadata, titles
from masthead.scratch import materialize
from masthead.sources.csv_files import handed_over, read_leading_fields
from masthead.store import Transaction, TableStore

USED_PAIR_SCHEMA = "issn string, issn_l string"


def update_members(store: TableStore, used: DataFrame | None = None) -> DataFrame:
    """Create a journal for each ISSN-L in use, and update all ISSN lists from the map.

    ``used`` contains the (ISSN, ISSN-L) pairs in use, as loaded by ``read_used_pairs``. If omitted,
    the pairs are exported from ``doi_issns``.
    """
    if used is None:
        with handed_over(
            members.get_used_issn_pairs(store.read("doi_issns")), USED_PAIR_SCHEMA
        ) as used_pairs:
            return update_members(store, used_pairs)
    updated = members.upsert_members(
        store.read("journals"), used, store.read("issn_map")
    )
    return store.publish("journals", updated)


def read_used_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Load the pairs in use from the first two columns of a CSV, such as the ``used_issns`` export."""
    return read_leading_fields(spark, path, USED_PAIR_SCHEMA)


def store_responses(store: TableStore) -> DataFrame:
    """Store each journal's latest usable response from each provider as its payload.

    Payloads that the titles stream set from a newer response are not overwritten.
    """
    latest_responses = materialize(
        select_current_responses(store, store.read("metadata_responses"))
    )
    with store.change() as txn:
        written = txn.replace(
            "journals", metadata.set_payloads(store.read("journals"), latest_responses)
        )
        record_applied_responses(txn, latest_responses, written)
    return written


def select_current_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Return the latest usable response per journal and provider, excluding stale responses."""
    latest_responses = metadata.get_latest_responses(responses)
    return metadata.drop_stale_responses(
        latest_responses, store.read("applied_responses")
    )


def record_applied_responses(
    txn: Transaction, responses: DataFrame, journals: DataFrame
) -> None:
    """Record each payload's source response so that an older response cannot overwrite it later."""
    applied = txn.store.read("applied_responses")
    updated = merge.upsert(
        applied, responses.select(*applied.columns), metadata.RESPONSE_KEY
    )
    txn.replace("applied_responses", updated.join(journals, "issn_l", "left_semi"))


def resolve_titles(store: TableStore) -> DataFrame:
    """Set all titles and publishers from their sources, then delete test publishers' journals."""
    with store.change() as txn:
        return write_titled_journals(txn, store.read("journals"))


def write_titled_journals(txn: Transaction, journals: DataFrame) -> DataFrame:
    """Resolve titles and publishers and delete test publishers' journals within ``txn``.

    Unparseable payloads are written to ``payload_issues``, including those of deleted journals.
    """
    resolved = titles.resolve_names(journals, txn.store.read("manual_props"))
    is_test_publisher = titles.is_test_publisher(F.col("publisher"))
    retained_journals, all_journals = txn.replace_without(
        "journals", resolved, is_test_publisher
    )
    issues = all_journals.select(
        "issn_l", F.explode("payload_problems").alias("problem")
    )
    report_issues(txn, "payload_issues", issues)
    return retained_journals


def retire_superseded(store: TableStore) -> None:
    """Delete journals superseded by another ISSN-L, and record them in ``journal_redirects``.

    Existing redirects are preserved. If a redirect's target is retired, it is updated to point to
    that target's successor.
    """
    journals = store.read("journals")
    existing_redirects = store.read("journal_redirects")
    mappings = issn_map.with_overrides(store.read("issn_map"), store.read("manual_map"))
    superseded = materialize(members.find_successors(journals, mappings))
    with_successors = join_lookup(
        existing_redirects, superseded.toDF("issn_l", "successor"), ["issn_l"]
    )
    updated_redirects = with_successors.select(
        "former_issn_l", F.coalesce("successor", "issn_l").alias("issn_l")
    )
    journal_keys = journals.select(F.col("issn_l").alias("former_issn_l"))
    redirects = merge.anti_join(
        updated_redirects, journal_keys, ["former_issn_l"]
    ).union(superseded)
    with store.change() as txn:
        active_journals = merge.anti_join(
            journals, superseded.toDF("issn_l", "successor"), ["issn_l"]
        )
        txn.replace("journals", active_journals)
        txn.replace("journal_redirects", redirects)


def update_journal_members(spark: SparkSession, location: str) -> DataFrame:
    """Update journal membership and return the journals with the source of each ISSN list.

    ``list_from`` is map, used or stored, and ``created`` flags the new journals.
    """
    updated = update_members(TableStore.for_trial(spark, location))
    return members.build_master_list(updated, "list_from", "created")


def store_metadata_responses(spark: SparkSession, location: str) -> DataFrame:
    """Store the latest responses and return each journal's payloads with their response IDs."""
    updated = store_responses(TableStore.for_trial(spark, location))
    payload_columns = metadata.PAYLOAD_COLUMNS
    response_id_columns = metadata.RESPONSE_ID_COLUMNS
    return updated.select(
        "issn_l", *payload_columns.values(), *response_id_columns.values()
    )


def resolve_journal_titles(spark: SparkSession, location: str) -> DataFrame:
    """Return the title and publisher of every journal retained after title resolution."""
    resolved = resolve_titles(TableStore.for_trial(spark, location))
    return resolved.select("issn_l", "title", "publisher")


def retire_superseded_journals(spark: SparkSession, location: str) -> DataFrame:
    """Retire superseded journals and return the remaining journals with their former ISSN-Ls."""
    store = TableStore.for_trial(spark, location)
    retire_superseded(store)
    former_issn_ls = collect_sorted("former_issn_l").alias("former_issn_ls")
    predecessors = store.read("journal_redirects").groupBy("issn_l").agg(former_issn_ls)
    joined = store.read("journals").join(predecessors, "issn_l", "left")
    filled = joined.withColumn(
        "former_issn_ls", F.coalesce("former_issn_ls", F.array())
    )
    return members.build_master_list(filled, "former_issn_ls")
