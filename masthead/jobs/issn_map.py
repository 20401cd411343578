"""Keep the ISSN to ISSN-L map up to date from registry snapshots.

Every job that modifies the map also regenerates its CSV export, and the mirror table loaded from
that export, in the same transaction.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead import partitions
from masthead.errors import LoadRefused
from masthead.jobs.outcome import report_outcome
from masthead.operators import guards, merge
from masthead.operators.frames import filter_to_latest
from masthead.plans import issn_map, registry
from masthead.schemas import TABLES
from masthead.sources.csv_files import read_csv, write_csv
from masthead.store import Transaction, TableStore

# Minimum line count of a full snapshot, including headers.
MIN_REGISTRY_LINES = 2_000_000

EXPORT, MIRROR = "issn_map_csv", "issn_map_mirror"


def refresh(
    store: TableStore, lines: DataFrame, floor: int = MIN_REGISTRY_LINES
) -> DataFrame:
    """Load the latest snapshot in ``lines``, apply the overrides, and mirror the new map.

    ``lines`` is the ``registry_lines`` table, or lines read by ``masthead.sources.registry_files``
    from tab-separated files or ZIP archives. The snapshot is rejected if it has fewer lines than
    ``floor``, a malformed line, or a null or duplicate ISSN.
    """
    with store.change() as txn:
        refreshed_map = write_refreshed_map(txn, lines, floor)
    expose_mirror(store)
    return refreshed_map


def write_refreshed_map(txn: Transaction, lines: DataFrame, floor: int) -> DataFrame:
    """Refresh the map within ``txn``. The snapshot is validated before anything is written."""
    snapshot = filter_to_latest(lines, "feed_date")
    _validate_snapshot(snapshot, floor)
    return _write_map(txn, snapshot)


def write_mirror(txn: Transaction, *, after_upsert: bool = False) -> None:
    """Export the map, including writes made in ``txn``, and load that export into the mirror.

    If the map is partitioned, the export and mirror use the same partitioning. Once the layouts
    match, only the partitions rewritten by an upsert are processed.
    """
    spark = txn.store.spark
    buckets = txn.buckets("issn_map")
    is_incremental = after_upsert and buckets == txn.buckets(EXPORT) == txn.buckets(
        MIRROR
    )
    mappings = txn.read("issn_map", new_only=is_incremental).select("issn", "issn_l")
    read_export = partial(read_csv, spark, columns=TABLES[MIRROR].columns)
    if not buckets:
        txn.replace(
            MIRROR, read_export(txn.export(EXPORT, partial(write_csv, mappings)))
        )
        return
    partitioned = mappings.withColumn(
        partitions.PARTITION_COLUMN, partitions.partition_id_expr("issn_map", buckets)
    )
    write_export = partial(
        write_csv, partitioned, partition_by=partitions.PARTITION_COLUMN
    )
    reloaded = read_export(
        txn.export_partitions(EXPORT, write_export, buckets, keep_others=is_incremental)
    )
    if is_incremental:
        txn.replace_partitions(MIRROR, reloaded)
    else:
        txn.lay_out(MIRROR, reloaded, buckets)


def expose_mirror(store: TableStore) -> None:
    """Register the mirror's published files, if any, in the Spark catalog."""
    if store.has(EXPORT):
        store.expose(MIRROR)


def replay(
    store: TableStore,
    lines: DataFrame,
    floor: int = MIN_REGISTRY_LINES,
    snapshots_per_change: int = 7,
) -> None:
    """Backfill every snapshot not yet recorded in ``registry_snapshot_log``.

    Snapshots are processed in date order, in batches. Validation results are logged in the same
    transaction that applies the accepted snapshots, so a restart neither repeats nor skips any.
    """
    logged_dates = store.read("registry_snapshot_log", "feed_date")
    unlogged_dates = (
        lines.select("feed_date")
        .distinct()
        .join(logged_dates, "feed_date", "left_anti")
    )
    pending_dates = sorted(row.feed_date for row in unlogged_dates.collect())
    for start in range(0, len(pending_dates), snapshots_per_change):
        batch_dates = pending_dates[start : start + snapshots_per_change]
        snapshots = lines.filter(F.col("feed_date").isin(batch_dates))
        with store.change() as txn:
            validation_results = registry.validate_snapshots(snapshots, floor)
            accepted_dates = registry.get_accepted_dates(
                txn.append("registry_snapshot_log", validation_results)
            )
            if accepted_dates:
                _write_map(
                    txn, snapshots.filter(F.col("feed_date").isin(accepted_dates))
                )
    expose_mirror(store)


def apply_overrides(store: TableStore) -> None:
    """Upsert the manual overrides into the map without waiting for a snapshot."""
    updated_map = merge.upsert_columns(
        store.read("issn_map"), store.read("manual_map"), ["issn"]
    )
    with store.change() as txn:
        txn.replace("issn_map", updated_map)
        write_mirror(txn)
    expose_mirror(store)


def write_history(
    store: TableStore, lines: DataFrame, floor: int = MIN_REGISTRY_LINES
) -> DataFrame:
    """Publish ``issn_map_history``: each mapping's validity periods across accepted snapshots."""
    accepted_dates = registry.get_accepted_dates(
        registry.validate_snapshots(lines, floor)
    )
    return store.publish(
        "issn_map_history", registry.compute_link_periods(lines, accepted_dates)
    )


def _validate_snapshot(snapshot: DataFrame, floor: int) -> None:
    result = registry.validate_snapshots(snapshot, floor).first()
    if result is None:
        raise LoadRefused("there is no registry snapshot")
    label = f"the snapshot of {result.feed_date}"
    guards.require_min_count(result.line_count, floor, f"lines in {label}")
    if result.verdict != registry.ACCEPTED:
        raise LoadRefused(
            f"{label} has {result.malformed_lines} malformed lines,"
            f" {result.null_keys} null ISSNs and {result.repeated_keys} repeated ISSNs"
        )


def _write_map(txn: Transaction, snapshots: DataFrame) -> DataFrame:
    stored_map = txn.store.read("issn_map")
    manual_map = txn.store.read("manual_map")
    updated_map = issn_map.apply_listings(
        stored_map, registry.listings(snapshots), manual_map
    )
    written_map = txn.replace("issn_map", updated_map)
    write_mirror(txn)
    return written_map


def try_refresh(store: TableStore, lines: DataFrame) -> DataFrame:
    """Run ``refresh`` with a trial's minimum line count, returning the stored map on rejection."""
    stored_map = store.read("issn_map")
    try:
        refreshed_map = refresh(store, lines, guards.min_count_from_stored(stored_map))
    except LoadRefused as exc:
        report_outcome("refresh_issn_map", exc)
        refreshed_map = stored_map.withColumn("origin", F.lit(issn_map.STORED))
    return refreshed_map.select("issn", "issn_l", "origin")


def refresh_issn_map(spark: SparkSession, location: str) -> DataFrame:
    """Apply the latest snapshot and the overrides, and return the map with each mapping's origin.

    ``origin`` is manual, feed or stored. If the snapshot is rejected, every origin is stored.
    """
    store = TableStore.for_trial(spark, location)
    return try_refresh(store, store.read("registry_lines"))


def replay_registry_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Replay all pending snapshots and return the map with the last date each ISSN was listed."""
    store = TableStore.for_trial(spark, location)
    replay(
        store,
        store.read("registry_lines"),
        guards.min_count_from_stored(store.read("issn_map")),
    )
    return store.read("issn_map")


def issn_map_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the validity periods of each ISSN to ISSN-L mapping in the registry."""
    store = TableStore.for_trial(spark, location)
    floor = guards.min_count_from_stored(store.read("issn_map"))
    return write_history(store, store.read("registry_lines"), floor)
