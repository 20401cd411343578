"""The end-to-end refresh pipeline, from registry snapshot to published master list."""

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.errors import LoadRefused
from masthead.jobs import api_catalog, db_catalog, exports, fetching, issn_map, journals
from masthead.jobs.outcome import JobOutcome, report_outcome
from masthead.operators import guards, merge
from masthead.operators.frames import empty_dataframe, union_all
from masthead.operators.grouping import top_row_per_key
from masthead.plans import members, metadata
from masthead.sources.csv_files import handed_over
from masthead.store import Transaction, TableStore

REFRESH = "refresh"
API_SYNC = "api"
DB_SYNC = "db"
DEFAULT_ORDER = (REFRESH, API_SYNC, DB_SYNC)

_INPUT_TABLES = (
    "issn_map",
    "manual_map",
    "doi_issns",
    "journals",
    "metadata_responses",
    "manual_props",
)
_PUBLISHED_OUTPUTS = (
    *("issn_map", issn_map.EXPORT, issn_map.MIRROR, exports.USED_ISSNS_EXPORT),
    *("metadata_responses", "applied_responses", "journals", "payload_issues"),
)
_FINISHED = "finished"
_REFUSAL = "snapshot refusal"

# Loads the ``issn`` and ``issn_l`` pairs in use from a run's tables after its map is refreshed.
UsedPairsLoader = Callable[[TableStore], DataFrame]


@dataclass(frozen=True)
class Floors:
    """Minimum record counts for the three feeds."""

    registry_lines: int = issn_map.MIN_REGISTRY_LINES
    db_claims: int = db_catalog.CLAIMS_FLOOR
    api_records: int = api_catalog.RECORDS_FLOOR

    @classmethod
    def relative_to(cls, store: TableStore) -> "Floors":
        """Derive each feed's minimum as half the size of the map it last populated."""
        return cls(
            registry_lines=guards.min_count_from_stored(store.read("issn_map")),
            db_claims=guards.min_count_from_stored(store.read(db_catalog.MAP)),
            api_records=guards.min_count_from_stored(store.read(api_catalog.MAP)),
        )


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def pairs_from_view(run: TableStore) -> DataFrame:
    """Export the ISSNs on DOIs with their ISSN-Ls from the mirror, and read the export back.

    This ensures a journal is created as soon as the registry maps one of its ISSNs, even if the
    ISSN-Ls on the DOI rows are stale. Falls back to the stored map if the snapshot was rejected.
    """
    map_table = "issn_map" if run.mark(_REFUSAL) else issn_map.MIRROR
    return journals.read_used_pairs(run.spark, exports.export_used(run, map_table))


def refresh_journals(
    store: TableStore,
    lines: DataFrame,
    run_id: str,
    floor: int = issn_map.MIN_REGISTRY_LINES,
    *,
    used: UsedPairsLoader | None = None,
    providers: fetching.ProviderConfig | None = None,
) -> JobOutcome:
    """Refresh the map, membership, payloads and titles in order, and publish the result.

    Stages run on a store branch specific to ``run_id`` and checkpoint their completion there.
    Rerunning with the same ID skips completed stages, and is a no-op once the run has finished.
    Readers see the old tables until the new map and journals are published atomically.

    Intermediate stages write only their changes, so the wide journals table is written once.
    A rejected snapshot leaves the map unchanged, and the later stages still run.

    Args:
        store: The table store.
        lines: Registry lines. Only the latest snapshot is loaded.
        run_id: The run identifier.
        floor: The minimum line count for the snapshot.
        used: A loader for the pairs in use, such as ``pairs_from_view``. By default they are
            read as is from ``doi_issns``.
        providers: The providers to query for every journal, including new ones, before resolving
            titles. By default nothing is fetched, and payloads come from previously logged responses.
    """
    store.require(*_INPUT_TABLES)
    run_store = _open_run_branch(store, run_id)
    if store.mark(f"run {run_id}") != _FINISHED:
        stages: dict[str, Callable[[Transaction], None]] = {
            "map": partial(_refresh_map, lines=lines, floor=floor),
            "members": partial(_stage_lists, used=used),
            "metadata": partial(_stage_responses, providers=providers),
            "titles": _write_journals,
        }
        for name, stage in stages.items():
            if run_store.mark(f"stage {name}") != _FINISHED:
                with run_store.change() as txn:
                    stage(txn)
                    txn.set_mark(f"stage {name}", _FINISHED)
        store.adopt(run_store, _PUBLISHED_OUTPUTS, marks={f"run {run_id}": _FINISHED})
    issn_map.expose_mirror(store)
    return report_outcome(REFRESH, run_store.mark(_REFUSAL))


def summarize_run(baseline_store: TableStore, run_id: str) -> DataFrame:
    """Return the master list with per-journal metrics for a run that used ``pairs_from_view``.

    ``created`` flags journals missing from ``baseline_store``. ``used_issns`` counts a journal's
    pairs in use, and ``payloads_fetched`` counts the payloads it received.
    """
    run_store = _open_run_branch(baseline_store, run_id)
    used_pairs = journals.read_used_pairs(
        run_store.spark, run_store.folder(exports.USED_ISSNS_EXPORT)
    )
    metric_sources = {
        "stored": baseline_store.read("journals"),
        "used": used_pairs.filter(F.isnotnull("issn_l")),
        "fetched": run_store.read("staged_responses"),
    }
    tagged = union_all(
        df.select("issn_l", F.lit(1).alias(name)) for name, df in metric_sources.items()
    )
    metrics = tagged.groupBy("issn_l").agg(
        (F.count("stored") == 0).alias("created"),
        F.count("used").alias("used_issns"),
        F.count("fetched").cast("int").alias("payloads_fetched"),
    )
    return members.build_master_list(
        run_store.read("journals").join(metrics, "issn_l"), *metrics.columns[1:]
    )


def _open_run_branch(store: TableStore, run_id: str) -> TableStore:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
        raise ValueError(
            f"a run id has only letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    return store.branch(f"{store.root}/runs/{run_id}")


def _refresh_map(txn: Transaction, lines: DataFrame, floor: int) -> None:
    try:
        issn_map.write_refreshed_map(txn, lines, floor)
    except LoadRefused as exc:
        txn.set_mark(_REFUSAL, str(exc))


def _stage_lists(txn: Transaction, used: UsedPairsLoader | None) -> None:
    run_store = txn.store
    if used:
        source = nullcontext(used(run_store))
    else:
        source = handed_over(
            members.get_used_issn_pairs(run_store.read("doi_issns")),
            journals.USED_PAIR_SCHEMA,
        )
    with source as used_pairs:
        stored_lists = run_store.read("journals", "issn_l", "issns")
        issn_lists = members.upsert_members(
            stored_lists, used_pairs, run_store.read("issn_map")
        )
        txn.replace(
            "staged_lists", issn_lists.filter(F.col("list_from") != members.STORED)
        )


def _stage_responses(
    txn: Transaction, providers: fetching.ProviderConfig | None
) -> None:
    run_store = txn.store
    responses = run_store.read("metadata_responses")
    if providers:
        journal_keys = run_store.read("journals", "issn_l").union(
            run_store.read("staged_lists", "issn_l")
        )
        fetching.fetch_metadata(
            run_store, providers, REFRESH, journals=journal_keys.distinct()
        )
        responses = fetching.read_run_responses(run_store, REFRESH)
    txn.replace(
        "staged_responses", journals.select_current_responses(run_store, responses)
    )


def _write_journals(txn: Transaction) -> None:
    run_store = txn.store
    stored_journals = run_store.read("journals")
    staged_lists = run_store.read("staged_lists", "issn_l", "issns")
    # Unlike a full outer join, inserting and then updating preserves partitioning for later joins.
    all_journals = merge.insert_if_absent(stored_journals, staged_lists, ["issn_l"])
    with_issns = merge.update_matched(all_journals, staged_lists, ["issn_l"])
    responses = run_store.read("staged_responses")
    with_titles = journals.write_titled_journals(
        txn, metadata.set_payloads(with_issns, responses)
    )
    journals.record_applied_responses(txn, responses, with_titles)


def refresh_all(
    store: TableStore,
    lines: DataFrame,
    run_id: str,
    order: Sequence[str] = DEFAULT_ORDER,
    floors: Floors = Floors(),
) -> tuple[DataFrame, list[JobOutcome]]:
    """Run the full refresh and the catalog syncs in ``order``, continuing if a feed is rejected.

    Each job overwrites entire ISSN lists, so the last write wins.

    Returns:
        The final journals and every job's outcome. ``list_from`` names the last job to write each
        ISSN list, and defaults to the refresh if no job wrote it.
    """
    if len(set(order)) != len(order) or not set(order) <= set(DEFAULT_ORDER):
        raise ValueError(f"the order may name each of {', '.join(DEFAULT_ORDER)} once")
    outcomes = []
    list_updates = [
        empty_dataframe(store.spark, "issn_l string, turn int, list_from string")
    ]
    for job_index, job in enumerate(order):
        try:
            outcome, updated_keys = _run_job(job, store, lines, run_id, floors)
        except LoadRefused as exc:
            outcomes.append(report_outcome(job, exc))
            continue
        outcomes.append(outcome)
        list_updates.append(
            updated_keys.withColumns(
                {"turn": F.lit(job_index), "list_from": F.lit(job)}
            )
        )
    latest_updates = top_row_per_key(
        union_all(list_updates), ["issn_l"], ["turn"]
    ).drop("turn")
    with_lineage = store.read("journals").join(latest_updates, "issn_l", "left")
    return with_lineage.fillna({"list_from": REFRESH}), outcomes


def _run_job(
    job: str, store: TableStore, lines: DataFrame, run_id: str, floors: Floors
) -> tuple[JobOutcome, DataFrame]:
    """Run one job and return its outcome and the ISSN-Ls whose ISSN lists it wrote."""
    if job == REFRESH:
        outcome = refresh_journals(store, lines, run_id, floors.registry_lines)
        return outcome, _open_run_branch(store, run_id).read("staged_lists", "issn_l")
    if job == API_SYNC:
        records = api_catalog.retrieve(store, store.read("api_pages"))
        api_catalog.sync(store, records, floors.api_records)
        return report_outcome(job), store.read(api_catalog.MAP, "issn_l")
    db_catalog.sync(store, db_catalog.stored_live_journals(store), floors.db_claims)
    return report_outcome(job), store.read(db_catalog.MAP, "issn_l")


def full_journal_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Return the master list after a full refresh: map, membership, payloads, titles and purge."""
    store = TableStore.for_trial(spark, location)
    floor = guards.min_count_from_stored(store.read("issn_map"))
    refresh_journals(store, store.read("registry_lines"), new_run_id(), floor)
    return members.build_master_list(store.read("journals"))


def preview_refresh_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the journals a full refresh would insert, delete or update, with old and new values."""
    baseline = members.build_master_list(TableStore(spark, location).read("journals"))
    diff = merge.diff_by_key(
        baseline, full_journal_refresh(spark, location), ["issn_l"]
    )
    return diff.filter(F.col("outcome") != merge.SAME)


def refresh_from_all_sources(spark: SparkSession, location: str) -> DataFrame:
    """Run the refresh and both syncs, and return the master list with each ISSN list's source job."""
    store = TableStore.for_trial(spark, location)
    floors = Floors.relative_to(store)
    with_lineage, _ = refresh_all(
        store, store.read("registry_lines"), new_run_id(), floors=floors
    )
    return members.build_master_list(with_lineage, "list_from")
