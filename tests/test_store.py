"""Tests for atomic multi-table commits, failure handling and concurrent writers."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from masthead import (
    ConcurrentChange,
    LoadRefused,
    MastheadError,
    MissingTable,
    TableStore,
    scratch,
)
from masthead.jobs import maintenance
from masthead.queries import QUERIES
from masthead.schemas import CORE_TABLES
from masthead.sources.files import FileSystem
from tests.builders import day, make_snapshot
from tests.support import make_dataframe, collect_rows


@pytest.fixture
def store(store_with):
    return store_with(seen_issns=[("old",)], manual_map=[("a", "L1")])


def make_seen_issns(spark, *issns):
    return make_dataframe(spark, "seen_issns", [(issn,) for issn in issns])


def test_change_is_not_visible_until_committed(spark, store):
    earlier_reader = store.reopened()
    with store.change() as change:
        change.replace("seen_issns", make_seen_issns(spark, "new"))
        change.append("manual_map", make_dataframe(spark, "manual_map", [("b", None)]))
        assert collect_rows(store.reopened().read("seen_issns")) == [("old",)]
    later_reader = TableStore(spark, store.root)
    assert collect_rows(later_reader.read("seen_issns")) == [("new",)]
    assert collect_rows(later_reader.read("manual_map")) == [("a", "L1"), ("b", None)]
    assert collect_rows(earlier_reader.read("seen_issns")) == [("old",)]


def test_failed_second_write_aborts_transaction(spark, store):
    failing_df = store.read("manual_map").selectExpr(
        "issn", "string(raise_error('lost')) AS issn_l"
    )
    with pytest.raises(Exception, match="lost"), store.change() as change:
        change.replace("seen_issns", make_seen_issns(spark, "new"))
        change.replace("manual_map", failing_df)
    assert collect_rows(store.reopened().read("seen_issns")) == [("old",)]


def test_concurrent_writers_conflict_only_on_same_table(spark, store):
    same_table_writer = store.reopened()
    other_table_writer = store.reopened()
    store.publish("seen_issns", make_seen_issns(spark, "first"))
    other_table_writer.publish("new_issn_log", make_seen_issns(spark, "other"))
    with pytest.raises(ConcurrentChange, match="seen_issns"):
        same_table_writer.publish("seen_issns", make_seen_issns(spark, "second"))
    assert collect_rows(store.reopened().read("seen_issns")) == [("first",)]
    assert collect_rows(store.reopened().read("new_issn_log")) == [("other",)]


def test_concurrent_commits_do_not_lose_updates(store):
    def commit(name):
        with store.reopened().change() as change:
            change.set_mark(name, "done")

    names = [f"writer {number}" for number in range(12)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(commit, names))
    assert store.reopened().manifest.marks == dict.fromkeys(names, "done")


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def upsert(*rows):
        updates_df = make_dataframe(
            spark, "issn_l string, deposit_date date, deposits bigint", rows
        )
        with store.reopened().change() as change:
            change.upsert("daily_deposits", updates_df)
        return set(change.store.files("daily_deposits")["folders"])

    store.partition("daily_deposits")
    folders_before = upsert((None, day(1), 9), ("L1", day(1), 7), ("L1", day(2), 5))
    folders_after = upsert((None, day(1), 6))
    assert (len(folders_after), len(folders_before & folders_after)) == (2, 1)
    assert upsert() == folders_after
    expected = [("L1", day(1), 7), ("L1", day(2), 5), (None, day(1), 6)]
    assert collect_rows(store.reopened().read("daily_deposits")) == expected


def test_partitioned_table_keeps_partitioning_and_is_queryable_by_name(spark, store):
    store.partition("seen_issns")
    store = store.reopened()
    store.publish("seen_issns", make_seen_issns(spark, *"abcdef"))
    maintenance.load_table(
        store, "seen_issns", make_seen_issns(spark, "g"), append=True
    )
    assert (
        len(store.read_near("seen_issns", make_seen_issns(spark, "g")).inputFiles())
        == 1
    )
    store.expose("seen_issns")
    assert collect_rows(spark.table("seen_issns")) == list(zip("abcdefg"))


def test_change_once_retries_on_conflict_and_is_idempotent(spark, store):
    attempts = []

    def append_with_conflict(change):
        attempts.append(change.append("seen_issns", make_seen_issns(spark, "mine")))
        if len(attempts) == 1:
            store.reopened().publish("seen_issns", make_seen_issns(spark, "rival"))

    assert store.change_once("batch", "7", append_with_conflict)
    assert not store.change_once("batch", "7", append_with_conflict)
    assert len(attempts) == 2
    assert collect_rows(store.reopened().read("seen_issns")) == [("mine",), ("rival",)]


def test_trial_run_leaves_spark_catalog_unchanged(spark, store):
    tables_before = spark.catalog.listTables()
    QUERIES["catalog_map_statistics"](spark, store.manifest.inputs).collect()
    assert spark.catalog.listTables() == tables_before


def test_scratch_scope_deletes_intermediate_files_and_retains_result(spark):
    with scratch.scope(spark) as retain:
        intermediate_df = scratch.materialize(spark.range(3))
        retained_df, (file, *_) = retain(intermediate_df), intermediate_df.inputFiles()
    assert retained_df.count() == 3
    assert not FileSystem(spark, file).exists(file)


def test_load_table_appends_to_partitioned_input(spark, tmp_path):
    first_df, second_df = (
        make_dataframe(spark, "registry_lines", make_snapshot(day_no))
        for day_no in (1, 2)
    )
    first_df.write.parquet(
        str(tmp_path / "registry_lines.parquet"), partitionBy="feed_date"
    )
    store = TableStore(spark, str(tmp_path))
    maintenance.load_table(store, "registry_lines", second_df, append=True)
    assert collect_rows(store.read("registry_lines", "feed_date")) == [
        (day(1),),
        (day(2),),
    ]


def test_trial_store_does_not_modify_source_store(spark, store):
    store.publish("seen_issns", make_seen_issns(spark, "published"))
    trial_store = TableStore.for_trial(spark, store.root)
    assert collect_rows(trial_store.read("seen_issns")) == [("published",)]
    trial_store.publish("seen_issns", make_seen_issns(spark, "trial"))
    assert collect_rows(store.reopened().read("seen_issns")) == [("published",)]


def test_superseded_folders_lists_only_replaced_folders_managed_by_store(spark, store):
    assert store.superseded_folders() == []
    with store.change() as change:
        change.append("seen_issns", make_seen_issns(spark, "added"))
        change.replace("new_issn_log", make_seen_issns(spark, "kept"))
    _, appended_folder = store.files("seen_issns")["folders"]
    store.compact("seen_issns")
    assert store.superseded_folders() == [appended_folder]


def test_publish_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="lack the columns"):
        store.publish("seen_issns", spark.range(1).toDF("issn"))


def test_new_store_has_no_tables_until_initialized(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(MissingTable, match="journals"):
        store.read("journals")
    assert maintenance.initialize(store) == list(CORE_TABLES)
    assert store.read("journals").isEmpty()
    assert maintenance.initialize(store) == []


def test_load_table_rejects_key_violation(spark, store):
    with pytest.raises(LoadRefused):
        maintenance.load_table(
            store, "seen_issns", make_seen_issns(spark, "old"), append=True
        )
    maintenance.load_table(
        store, "manual_map", make_seen_issns(spark, "b"), append=True
    )
    assert collect_rows(store.reopened().read("seen_issns")) == [("old",)]
    assert collect_rows(store.read("manual_map")) == [("a", "L1"), ("b", None)]


def test_temporary_folder_is_deleted_on_failure(spark):
    with pytest.raises(KeyError), scratch.temporary_folder(spark, "test") as folder:
        assert FileSystem(spark, folder).exists(folder)
        raise KeyError
    assert not FileSystem(spark, folder).exists(folder)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    unconfigured_spark = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(MastheadError, match="spark.checkpoint.dir"):
        scratch.new_folder(unconfigured_spark, "rows")
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_folder(configured_spark, "rows").startswith(
        "hdfs:///shared/masthead-app/rows-"
    )
