"""Streams produce the same tables regardless of arrival order, duplicates and restarts."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from masthead import TableStore, scratch
from masthead.jobs import issn_map, journals, refresh
from masthead.jobs.issn_map import apply_overrides
from masthead.schemas import CORE_TABLES
from masthead.sources.csv_files import read_csv
from masthead.sqlspec import expand_sql
from masthead.streaming import (
    deposits,
    map_upserts,
    members,
    runner,
    seen_issns,
    titles,
)
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.builders import timestamp_at, make_crossref_payload, day, make_snapshot
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    collect_rows,
    run_sql,
)


def write_to_inbox(inbox: Path, table: str, rows) -> None:
    inbox.mkdir(exist_ok=True)
    filename = f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(CORE_TABLES[table].columns, rows), inbox / filename)


def process_available_files(module, store: TableStore, inbox: Path) -> TableStore:
    module.stream(store, str(inbox)).trigger(
        availableNow=True
    ).start().awaitTermination()
    return store.reopened()


@pytest.fixture
def scrambled(spark, awkward, tmp_path):
    """Return a function that streams duplicated, shuffled rows, restarting for each batch."""

    def run(module, table, setup=lambda store: None):
        store = TableStore(spark, str(tmp_path / "store"), awkward)
        setup(store)
        rows = EDGE_CASE_TABLES[table] * 2
        random.Random(9).shuffle(rows)
        for batch_index in range(4):
            write_to_inbox(tmp_path / "inbox", table, rows[batch_index::4])
            store = process_available_files(module, store, tmp_path / "inbox")
        return store

    return run


@pytest.fixture
def check(awkward):
    return lambda df, sql: assert_same_rows(
        df.toArrow(), run_sql(expand_sql(sql), awkward)
    )


def test_each_new_issn_is_logged_once(scrambled, check):
    store = scrambled(seen_issns, "doi_issns")
    check(store.read("new_issn_log"), "FROM {{stream_seen_issns}}")
    check(store.read("seen_issns"), "SELECT issn FROM {{accumulate_seen_issns}}")


def test_late_registry_lines_do_not_overwrite_newer_mappings(spark, scrambled, check):
    store = scrambled(map_upserts, "registry_lines", apply_overrides)
    check(store.read("issn_map"), "FROM {{stream_issn_map_upserts}}")
    exported_df = read_csv(
        spark, store.folder(issn_map.EXPORT), "issn string, issn_l string"
    )
    for replica_df in (exported_df, spark.table(issn_map.MIRROR)):
        check(replica_df, "SELECT issn, issn_l FROM {{stream_issn_map_upserts}}")


def test_creates_new_journals_and_preserves_existing_ones(scrambled, check):
    store = scrambled(members, "doi_issns")
    check(store.read("created_journals"), "FROM {{stream_journal_members}}")
    created_sql = "SELECT issn_l, issns FROM {{stream_journal_members}}"
    check(store.read("journals"), f"FROM journals UNION ALL BY NAME {created_sql}")


def test_late_responses_do_not_overwrite_newer_payloads(scrambled, check):
    store = scrambled(titles, "metadata_responses")
    columns = ["issn_l", "api_raw_crossref", "api_raw_issn"]
    expected_sql = f"SELECT {', '.join(columns)} FROM {{{{store_metadata_responses}}}}"
    check(store.read("journals", *columns), expected_sql)


def test_each_deposit_is_counted_once(scrambled, check):
    check(
        scrambled(deposits, "doi_issns").read("daily_deposits"),
        "FROM {{stream_daily_deposits}}",
    )


def test_streams_on_different_tables_can_run_concurrently(
    spark, awkward, tmp_path, check
):
    store, inbox = (
        TableStore(spark, str(tmp_path / "store"), awkward),
        tmp_path / "inbox",
    )
    write_to_inbox(inbox, "doi_issns", EDGE_CASE_TABLES["doi_issns"])
    writers = [
        module.stream(store, str(inbox)) for module in (seen_issns, members, deposits)
    ]
    for query in [writer.trigger(availableNow=True).start() for writer in writers]:
        query.awaitTermination()
    store = store.reopened()
    check(store.read("new_issn_log"), "FROM {{stream_seen_issns}}")
    check(store.read("created_journals"), "FROM {{stream_journal_members}}")
    check(store.read("daily_deposits"), "FROM {{stream_daily_deposits}}")


def make_response(response_id, issn_l, title):
    return (
        response_id,
        issn_l,
        "crossref",
        timestamp_at(response_id),
        200,
        make_crossref_payload(title=title),
    )


def test_two_streams_can_share_the_journals_table(store_with, tmp_path):
    store = store_with(journals=[("L1", ["a"])])
    write_to_inbox(
        tmp_path / "dois",
        "doi_issns",
        [("10.1/b", "b", "L2", timestamp_at(0), timestamp_at(1))],
    )
    write_to_inbox(
        tmp_path / "responses", "metadata_responses", [make_response(1, "L1", "Tides")]
    )
    inboxes = {members: "dois", titles: "responses"}
    writers = [
        module.stream(store, str(tmp_path / inbox)) for module, inbox in inboxes.items()
    ]
    for query in [writer.trigger(availableNow=True).start() for writer in writers]:
        query.awaitTermination()
    stored_rows = collect_rows(
        store.reopened().read("journals", "issn_l", "issns", "title")
    )
    assert stored_rows == [("L1", ["a"], "Tides"), ("L2", ["b"], None)]


@pytest.mark.parametrize(
    "batch_job",
    [
        journals.store_responses,
        lambda store: refresh.refresh_journals(
            store, store.read("registry_lines"), refresh.new_run_id()
        ),
    ],
    ids=["store-responses", "refresh"],
)
def test_stream_and_batch_job_both_keep_latest_response(
    store_with, tmp_path, batch_job
):
    batch_responses = [make_response(5, "L1", "newer"), make_response(6, "L2", "older")]
    store = store_with(journals=[("L1",), ("L2",)], metadata_responses=batch_responses)
    batch_job(store)
    stream_responses = [
        make_response(1, "L1", "older"),
        make_response(9, "L2", "newer"),
    ]
    write_to_inbox(tmp_path / "inbox", "metadata_responses", stream_responses)
    store = process_available_files(titles, store, tmp_path / "inbox")
    expected = [(make_crossref_payload(title="newer"),)] * 2
    assert collect_rows(store.read("journals", "api_raw_crossref")) == expected
    batch_job(store)
    assert collect_rows(store.read("journals", "api_raw_crossref")) == expected


def test_small_batches_rewrite_one_partition_and_clean_up_scratch(
    spark, store_with, tmp_path
):
    store = store_with(issn_map=[(str(n), "old") for n in range(200)])
    inbox = tmp_path / "inbox"
    scratch_folder = Path(urlsplit(scratch.new_folder(spark, "any")).path).parent
    inbox.mkdir()
    query = map_upserts.stream(store, str(inbox)).start()
    partition_sets = []
    initial_scratch_paths = set(scratch_folder.iterdir())
    try:
        for batch_index in range(20):
            write_to_inbox(
                inbox, "registry_lines", make_snapshot(1, f"{batch_index}\tnew")
            )
            # Wait twice: the first call can return early if a poll listed the inbox just
            # before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            table_files = map(
                store.reopened().files, ("issn_map", issn_map.EXPORT, issn_map.MIRROR)
            )
            partition_sets.append(
                {folder for files in table_files for folder in files["folders"]}
            )
    finally:
        query.stop()
    # Each batch rewrites one partition in each of the map, its export and its mirror.
    assert {
        len(after - before) for before, after in zip(partition_sets, partition_sets[1:])
    } == {3}
    assert len(partition_sets[-1]) == len(partition_sets[0]) == 3 * 8
    assert set(scratch_folder.iterdir()) == initial_scratch_paths
    final_store = store.reopened()
    assert (
        len(
            final_store.read_near(
                "issn_map", make_dataframe(spark, "issn string", [("7",)])
            ).inputFiles()
        )
        == 1
    )
    mirror_counts_df = final_store.read(issn_map.MIRROR).groupBy("issn_l").count()
    assert collect_rows(mirror_counts_df) == [("new", 20), ("old", 180)]


def test_misdated_deposit_does_not_rewrite_intervening_partitions(store_with, tmp_path):
    store = store_with()
    inbox = tmp_path / "inbox"
    partition_sets = []
    for hours in ((0, 24, 48), (1, 9000)):
        write_to_inbox(
            inbox,
            "doi_issns",
            [
                ("10.1/a", "a", None, timestamp_at(hour), timestamp_at(50))
                for hour in hours
            ],
        )
        store = process_available_files(deposits, store, inbox)
        partition_sets.append(set(store.files("counted_deposits")["folders"]))
    assert len(partition_sets[0] & partition_sets[1]) == 2
    assert collect_rows(store.read("daily_deposits", "deposits")) == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_replay_delivers_every_row_once_and_in_order(spark, store_with):
    store = store_with()
    batches = []
    start_batch_indices = []
    responses_df = make_dataframe(
        spark, "metadata_responses", [(response_id,) for response_id in (7, 0, 1, 2, 6)]
    )

    def build_stream(inbox):
        start_batch_indices.append(len(batches))
        ids_df = runner.read_inbox_stream(store, inbox, "metadata_responses").select(
            "response_id"
        )
        return runner.commit_batches(
            ids_df,
            store,
            "ids",
            lambda _, batch_df: batches.append(collect_rows(batch_df)),
        )

    runner.replay(responses_df, responses_df.response_id, build_stream)
    assert batches == [[(0,), (1,)], [(2,)], [(6,), (7,)]]
    assert start_batch_indices == [0, 1]


def test_invalid_lines_are_quarantined(store_with, tmp_path):
    write_to_inbox(
        tmp_path / "inbox", "registry_lines", make_snapshot(1, "a\tL1", "oops", "\tL1")
    )
    store = process_available_files(map_upserts, store_with(), tmp_path / "inbox")
    quarantined_rows = collect_rows(
        store.read("registry_stream_quarantine"), "status", "line_text"
    )
    assert quarantined_rows == [("malformed", "oops"), ("null_key", "\tL1")]


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_redelivered_after_crash_is_counted_once(
    store_with, tmp_path, monkeypatch, after_commit
):
    store = store_with()
    inbox = tmp_path / "inbox"
    original_commit = TableStore._commit
    rows = [
        ("10.1/a", "a", None, timestamp_at(0), timestamp_at(1)),
        ("10.1/b", "a", None, None, timestamp_at(1)),
    ]
    write_to_inbox(inbox, "doi_issns", rows)

    def failing_commit(*args, **kwargs):
        if after_commit:
            original_commit(*args, **kwargs)
        raise OSError("machine lost")

    writer = deposits.stream(store, str(inbox)).trigger(availableNow=True)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "_commit", failing_commit)
        writer.start().awaitTermination()
    store = process_available_files(deposits, store, inbox)
    assert collect_rows(store.read("daily_deposits")) == [(None, day(1), 1)]
    assert collect_rows(store.read("late_deposits"), "doi") == [("10.1/b",)]
