"""Recovery drills: inject a crash at a job's most critical point on a scratch branch, then rerun it.

The drills use real tables and the real file system to show that recovery needs no manual repair.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.errors import LoadRefused
from masthead.jobs import db_catalog, refresh
from masthead.jobs.outcome import report_outcome
from masthead.operators import guards
from masthead.operators.frames import union_all
from masthead.plans import members
from masthead.store import TableStore


class SimulatedCrash(Exception):
    """Raised to abort a job immediately, as a crash would."""


@contextmanager
def stopping_after(store: TableStore, table: str) -> Iterator[TableStore]:
    """Yield a view of ``store`` that simulates a crash once ``table``'s files are written."""

    def crash_after_write(written_table: str) -> None:
        if written_table == table:
            raise SimulatedCrash(table)

    crashing_store = store.reopened()
    crashing_store.after_write = crash_after_write
    with suppress(SimulatedCrash):
        yield crashing_store


def resume_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Crash a refresh in its metadata stage, resume it, and return the master list."""
    store = TableStore.for_trial(spark, location)
    run_refresh = partial(
        refresh.refresh_journals,
        lines=store.read("registry_lines"),
        run_id=refresh.new_run_id(),
        floor=guards.min_count_from_stored(store.read("issn_map")),
    )
    with stopping_after(store, "staged_responses") as crashing_store:
        run_refresh(crashing_store)
    run_refresh(store)
    return members.build_master_list(TableStore(spark, store.root).read("journals"))


def recover_catalog_publish(spark: SparkSession, location: str) -> DataFrame:
    """Return table counts before a sync, after a crash between its two writes, and after a retry.

    Each phase has one row per table with its row, ISSN-L and ISSN counts. The first two phases
    must match; otherwise the publish is not atomic and readers could see only one table updated.
    """
    store = TableStore.for_trial(spark, location)
    min_count = guards.min_count_from_stored(store.read(db_catalog.MAP))

    def run_sync(target_store: TableStore) -> None:
        try:
            db_catalog.sync(
                target_store, db_catalog.stored_live_journals(target_store), min_count
            )
        except LoadRefused as exc:
            report_outcome("recover_catalog_publish", exc)

    def capture_counts(phase: str) -> DataFrame:
        reader_store = TableStore(spark, store.root)
        return _get_table_sizes(reader_store).select(F.lit(phase).alias("moment"), "*")

    phase_counts = [capture_counts("before")]
    with stopping_after(store, db_catalog.MAP) as crashing_store:
        run_sync(crashing_store)
    phase_counts.append(capture_counts("after_stop"))
    run_sync(store)
    phase_counts.append(capture_counts("after_retry"))
    return union_all(phase_counts)


def _get_table_sizes(store: TableStore) -> DataFrame:
    exploded_issns = F.posexplode_outer("issns").alias("position", "issn")
    issns_by_table = {
        db_catalog.MAP: store.read(db_catalog.MAP).withColumn("position", F.lit(0)),
        "journals": store.read("journals")
        .select("issn_l", exploded_issns)
        .fillna({"position": 0}),
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count_if(F.col("position") == 0).alias("row_count"),
            F.count_distinct("issn_l").alias("issn_l_count"),
            F.count_distinct("issn").alias("issn_count"),
        )
        for name, df in issns_by_table.items()
    )
