"""Create a journal as soon as a DOI references its ISSN-L."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead.operators import merge
from masthead.operators.frames import union_all
from masthead.operators.grouping import collect_sorted
from masthead.operators.skew import join_lookup, prefilter_by_keys
from masthead.plans import members
from masthead.scratch import materialize
from masthead.store import Transaction, TableStore
from masthead.streaming import runner


def stream(store: TableStore, inbox: str) -> DataStreamWriter:
    """Insert journals for new ISSN-Ls in incoming DOI rows, leaving other journals unchanged.

    A new journal's ISSN list comes from the map or, if unmapped, accumulates from its DOI rows.
    ``created_journals`` tracks the journals created by this stream and their earliest load times.
    """
    store.partition("journals", "created_journals")
    doi_issns = runner.read_inbox_stream(store, inbox, "doi_issns").filter(
        F.isnotnull("issn_l")
    )
    uses = doi_issns.select(
        "issn_l", "issn", F.col("loaded_at").alias("first_loaded_at")
    )
    return runner.commit_batches(uses, store, "members", _create_journals)


def _create_journals(txn: Transaction, uses: DataFrame) -> None:
    store, key = txn.store, ["issn_l"]
    incoming = materialize(
        uses.groupBy("issn_l").agg(F.min("first_loaded_at").alias("earliest"))
    )
    journals, stream_created = (
        store.read_near(name, incoming) for name in ("journals", "created_journals")
    )
    preexisting = merge.anti_join(
        prefilter_by_keys(journals, incoming, key), stream_created, key
    )
    # A journal whose ISSN list came from the map is updated only by a row with an earlier load time.
    has_earliest_load_time = F.col("first_loaded_at") <= F.col("earliest")
    is_unchanged = (F.col("list_from") == members.MAP) & has_earliest_load_time
    unchanged = stream_created.join(incoming, key).filter(is_unchanged)
    affected_keys = materialize(
        merge.anti_join(
            merge.anti_join(incoming, preexisting, key), unchanged, key
        ).select(*key)
    )
    if affected_keys.isEmpty():
        return

    previously_created = merge.semi_join(stream_created, affected_keys, key)
    previous_uses = previously_created.withColumn("issn", F.explode("issns"))
    lists_from_dois = (
        union_all([join_lookup(uses, affected_keys, key, "left_semi"), previous_uses])
        .groupBy("issn_l", "issn")
        .agg(F.min("first_loaded_at").alias("first_loaded_at"))
        .groupBy("issn_l")
        .agg(
            collect_sorted("issn").alias("issns"),
            F.lit(members.USED).alias("list_from"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
    )
    mappings = join_lookup(
        store.read("issn_map", "issn", "issn_l"), affected_keys, key, "left_semi"
    )
    lists_from_map = members.build_member_lists(mappings).withColumn(
        "list_from", F.lit(members.MAP)
    )
    member_lists = materialize(
        merge.update_matched(lists_from_dois, lists_from_map, key)
    )
    txn.upsert("created_journals", member_lists)

    updates = member_lists.select("issn_l", "issns")
    affected_partitions = store.read_near("journals", member_lists)
    txn.replace_partitions(
        "journals", merge.upsert_columns(affected_partitions, updates, key)
    )


def stream_journal_members(spark: SparkSession, location: str) -> DataFrame:
    """Replay all DOI rows and return the journals created by the stream."""
    store = TableStore.for_trial(spark, location)
    runner.replay(
        store.read("doi_issns"), F.unix_seconds("loaded_at"), partial(stream, store)
    )
    return store.reopened().read("created_journals")
