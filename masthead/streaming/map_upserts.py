"""Upsert registry lines into the ISSN map as they arrive, in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead.jobs.issn_map import (
    MIRROR,
    apply_overrides,
    expose_mirror,
    replay,
    write_mirror,
)
from masthead.operators import guards, merge
from masthead.operators.frames import union_all
from masthead.operators.grouping import top_row_per_key
from masthead.operators.skew import prefilter_by_keys
from masthead.plans import registry
from masthead.scratch import materialize
from masthead.store import Transaction, TableStore
from masthead.streaming import runner


def stream(store: TableStore, inbox: str) -> DataStreamWriter:
    """Upsert incoming ``registry_lines`` rows into ``issn_map``. Manual overrides take precedence.

    There is no snapshot-level validation. The latest listing of each ISSN is kept, with ties
    broken by the greatest ISSN-L, so a late file never overwrites newer data. Invalid lines go to
    ``registry_stream_quarantine``. Overrides for ISSNs absent from the stream are handled by
    ``apply_overrides``. Each batch updates the map's export and mirror in the same transaction.
    """
    store.partition("issn_map", "registry_stream_quarantine")
    lines = runner.read_inbox_stream(store, inbox, "registry_lines")
    return runner.commit_batches(lines, store, "issn_map", _upsert_lines, expose_mirror)


def _upsert_lines(txn: Transaction, lines: DataFrame) -> None:
    store = txn.store
    is_invalid = F.col("status").isin(registry.MALFORMED, registry.NULL_KEY)
    invalid_lines = registry.parse_lines(lines).filter(is_invalid)
    runner.append_if_nonempty(txn, "registry_stream_quarantine", invalid_lines)

    key = ["issn"]
    order_by = ["last_feed_date", "issn_l"]
    listings = registry.listings(lines).withColumnRenamed("feed_date", "last_feed_date")
    incoming = materialize(top_row_per_key(listings, key, order_by))
    existing = prefilter_by_keys(store.read_near("issn_map", incoming), incoming, key)
    updates = merge.filter_new_or_higher_ranked(incoming, existing, key, order_by)
    overrides = prefilter_by_keys(store.read("manual_map"), incoming, key)
    if txn.upsert(
        "issn_map", materialize(merge.update_matched(updates, overrides, key))
    ):
        write_mirror(txn, after_upsert=True)


def stream_issn_map_upserts(spark: SparkSession, location: str) -> DataFrame:
    """Replay all registry lines and return the map with each ISSN's latest listing date."""
    store = TableStore.for_trial(spark, location)
    apply_overrides(store)
    runner.replay(
        store.read("registry_lines"), F.unix_date("feed_date"), partial(stream, store)
    )
    return store.reopened().read("issn_map")


def keep_map_mirror_current(spark: SparkSession, location: str) -> DataFrame:
    """Run the overrides, replay and stream jobs and return a snapshot of the mirror after each."""
    store = TableStore.for_trial(spark, location)
    lines = store.read("registry_lines")
    min_count = guards.min_count_from_stored(store.read("issn_map"))
    jobs = {
        "overrides": partial(apply_overrides, store),
        "replay": partial(replay, store, lines, min_count),
        "stream": partial(
            runner.replay, lines, F.unix_date("feed_date"), partial(stream, store)
        ),
    }
    snapshots = []
    for name, job in jobs.items():
        job()
        snapshots.append(
            store.reopened().read(MIRROR).select(F.lit(name).alias("after_job"), "*")
        )
    return union_all(snapshots)
