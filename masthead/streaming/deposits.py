"""Count DOI deposits per journal and day as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead.functions.dates import utc_date
from masthead.operators import merge
from masthead.operators.skew import prefilter_by_keys
from masthead.plans.dois import with_mapped_issn_l
from masthead.scratch import materialize
from masthead.store import Transaction, TableStore
from masthead.streaming import runner

ALLOWED_DELAY_HOURS = 168

_MICROSECONDS_PER_HOUR = 3_600_000_000
_JOURNAL_DAY_KEY = ["issn_l", "deposit_date"]


def stream(
    store: TableStore, inbox: str, allowed_delay_hours: int = ALLOWED_DELAY_HOURS
) -> DataStreamWriter:
    """Incrementally update ``daily_deposits``, routing late and undated rows to ``late_deposits``.

    A row is late if it was loaded more than the allowed delay after its deposit. Lateness is
    evaluated per row because one bad timestamp could advance a watermark and drop valid rows.
    Each batch is deduplicated against ``counted_deposits``, reading only the affected days.
    A deposit is counted under the ISSN-L it maps to on arrival and is never reassigned.
    """
    store.partition("counted_deposits", "daily_deposits", "late_deposits")
    process_batch = partial(_count_deposits, allowed_delay_hours=allowed_delay_hours)
    rows = runner.read_inbox_stream(store, inbox, "doi_issns")
    return runner.commit_batches(rows, store, "deposits", process_batch)


def _count_deposits(
    txn: Transaction, rows: DataFrame, allowed_delay_hours: int
) -> None:
    store = txn.store
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("deposited_at")
    is_on_time = delay_micros <= allowed_delay_hours * _MICROSECONDS_PER_HOUR
    runner.append_if_nonempty(
        txn, "late_deposits", merge.delete_where(rows, is_on_time)
    )

    on_time = rows.filter(is_on_time).withColumn(
        "deposit_date", utc_date(F.col("deposited_at"))
    )
    incoming = materialize(on_time.drop("loaded_at"))
    if incoming.isEmpty():
        return
    mappings = prefilter_by_keys(
        store.read_near("issn_map", incoming), incoming, ["issn"]
    )
    existing = store.read_near("counted_deposits", incoming)
    deposits = (
        with_mapped_issn_l(incoming, mappings)
        .select(*existing.columns)
        .union(existing)
        .distinct()
    )
    rewritten_deposits = txn.replace_partitions("counted_deposits", deposits)
    daily_counts = rewritten_deposits.groupBy(*_JOURNAL_DAY_KEY).agg(
        F.count("*").alias("deposits")
    )
    txn.replace_partitions("daily_deposits", daily_counts)


def stream_daily_deposits(spark: SparkSession, location: str) -> DataFrame:
    """Replay all DOI rows and return on-time deposit counts per journal and UTC day."""
    store = TableStore.for_trial(spark, location)
    runner.replay(
        store.read("doi_issns"), F.unix_seconds("loaded_at"), partial(stream, store)
    )
    return store.reopened().read("daily_deposits")
