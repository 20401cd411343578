"""Log each ISSN the first time it appears on a DOI."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead.operators import merge
from masthead.operators.skew import prefilter_by_keys
from masthead.scratch import materialize
from masthead.store import Transaction, TableStore
from masthead.streaming import runner


def stream(store: TableStore, inbox: str) -> DataStreamWriter:
    """Append unseen ISSNs from incoming DOI rows to ``seen_issns`` and ``new_issn_log``."""
    issns = (
        runner.read_inbox_stream(store, inbox, "doi_issns")
        .select("issn")
        .filter(F.isnotnull("issn"))
    )
    return runner.commit_batches(issns, store, "seen_issns", _append_new_issns)


def _append_new_issns(txn: Transaction, issns: DataFrame) -> None:
    incoming = materialize(issns.distinct())
    seen = prefilter_by_keys(txn.store.read("seen_issns"), incoming, ["issn"])
    unseen = materialize(merge.anti_join(incoming, seen, ["issn"]))
    for table in ("seen_issns", "new_issn_log"):
        runner.append_if_nonempty(txn, table, unseen)


def stream_seen_issns(spark: SparkSession, location: str) -> DataFrame:
    """Replay all DOI rows and return the log of new ISSNs."""
    store = TableStore.for_trial(spark, location)
    runner.replay(
        store.read("doi_issns"), F.unix_seconds("loaded_at"), partial(stream, store)
    )
    return store.reopened().read("new_issn_log")
