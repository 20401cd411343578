"""Update journal payloads, titles and publishers as metadata responses arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead.operators import merge
from masthead.operators.skew import prefilter_by_keys
from masthead.plans import metadata, titles
from masthead.scratch import materialize
from masthead.store import Transaction, TableStore
from masthead.streaming import runner


def stream(store: TableStore, inbox: str) -> DataStreamWriter:
    """Update journals with newer metadata from incoming ``metadata_responses`` rows.

    ``applied_responses`` tracks the source response of each payload, whichever job stored it, so
    stale and duplicate responses are ignored. Test journals are not deleted, since a later
    response may reclassify them.
    """
    store.partition("journals", "applied_responses")
    responses = runner.read_inbox_stream(store, inbox, "metadata_responses")
    return runner.commit_batches(responses, store, "titles", _update_journals)


def _update_journals(txn: Transaction, responses: DataFrame) -> None:
    store, key = txn.store, ["issn_l"]
    incoming = materialize(metadata.get_latest_responses(responses))
    applied = prefilter_by_keys(
        store.read_near("applied_responses", incoming), incoming, key
    )
    journals = prefilter_by_keys(store.read_near("journals", incoming), incoming, key)
    newer_responses = merge.filter_new_or_higher_ranked(
        incoming, applied, metadata.RESPONSE_KEY, metadata.RESPONSE_ORDER
    )
    updates = materialize(merge.semi_join(newer_responses, journals, key))
    if txn.upsert("applied_responses", updates):
        updated_journals = metadata.set_payloads(
            merge.semi_join(journals, updates, key), updates
        )
        resolved_journals = titles.resolve_names(
            updated_journals,
            prefilter_by_keys(store.read("manual_props"), updates, key),
        )
        txn.upsert("journals", materialize(resolved_journals))


def stream_journal_titles(spark: SparkSession, location: str) -> DataFrame:
    """Replay all responses and return the title and publisher of each journal they applied to."""
    store = TableStore.for_trial(spark, location)
    runner.replay(
        store.read("metadata_responses"), F.col("response_id"), partial(stream, store)
    )
    final_store = store.reopened()
    journals = final_store.read("journals", "issn_l", "title", "publisher")
    updated_journals = merge.semi_join(
        journals, final_store.read("applied_responses"), ["issn_l"]
    )
    return updated_journals.withColumn(
        "is_test", titles.is_test_publisher(F.col("publisher"))
    )
