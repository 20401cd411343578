"""Test loading registry snapshots into the ISSN map against hand-computed results."""

import pytest

from masthead import LoadRefused
from masthead.jobs import issn_map, staging
from masthead.jobs.drills import stopping_after
from masthead.sources.csv_files import read_csv
from tests.builders import day, make_snapshot
from tests.support import make_dataframe, collect_rows


def test_refresh_prefers_manual_overrides_then_feed_then_stored_map(spark, store_with):
    store = store_with(
        issn_map=[(issn, "L1") for issn in "abdef"],
        manual_map=[("d", "L3"), ("f", None), ("g", "L3")],
    )
    feed_rows = make_snapshot(1, "b\tL2", "c\tL2", "d\tL2", "e\t", "f\tL2")
    lines_df = make_dataframe(spark, "registry_lines", feed_rows)
    expected = [
        ("a", "L1", "stored"),
        ("b", "L2", "feed"),
        ("c", "L2", "feed"),
        ("d", "L3", "manual"),
        ("e", None, "feed"),
        ("f", None, "manual"),
        ("g", "L3", "manual"),
    ]
    for _ in range(2):
        refreshed_df = issn_map.refresh(store, lines_df, floor=len(feed_rows))
        assert collect_rows(refreshed_df, "issn", "issn_l", "origin") == expected

    expected_mappings = [row[:2] for row in expected]
    assert collect_rows(spark.table(issn_map.MIRROR)) == expected_mappings
    assert (
        collect_rows(
            read_csv(spark, store.folder(issn_map.EXPORT), "a string, b string")
        )
        == expected_mappings
    )


def test_older_snapshot_does_not_overwrite_newer_mappings(spark, store_with):
    store = store_with()
    issn_map.refresh(
        store, make_dataframe(spark, "registry_lines", make_snapshot(2, "a\tnew")), 0
    )
    issn_map.refresh(
        store,
        make_dataframe(spark, "registry_lines", make_snapshot(1, "a\told", "b\told")),
        0,
    )
    assert collect_rows(spark.table(issn_map.MIRROR)) == [("a", "new"), ("b", "old")]


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        (["a\tL1"], "2 lines .* floor is 3"),
        (["a\tL1", "b\tL1\tL2"], "1 malformed"),
        (["a\tL1", "\tL1"], "1 null"),
        (["a\tL1", '"a"\tL1'], "1 repeated"),
    ],
)
def test_invalid_snapshot_is_rejected_before_any_write(
    spark, store_with, tmp_path, lines, reason
):
    with pytest.raises(LoadRefused, match=reason):
        issn_map.refresh(
            store_with(),
            make_dataframe(spark, "registry_lines", make_snapshot(1, *lines)),
            3,
        )
    assert not (tmp_path / "store").exists()


def test_replay_resumes_after_last_committed_snapshot(spark, store_with):
    store = store_with(issn_map=[("a", "L0")], manual_map=[("m", "M")])
    initial_rows = make_snapshot(1, "a\tL1", "b\tL1") + make_snapshot(
        2, "a\tbad", "oops"
    )
    issn_map.replay(
        store,
        make_dataframe(spark, "registry_lines", initial_rows),
        0,
        snapshots_per_change=1,
    )

    # If the day 1 snapshot were reprocessed, its new ISSN "x" would appear in the map.
    lines_df = make_dataframe(
        spark,
        "registry_lines",
        make_snapshot(1, "x\tL1") + make_snapshot(3, "a\t", "m\tL3"),
    )
    with stopping_after(store, "issn_map") as failing_store:
        issn_map.replay(failing_store, lines_df, 0)
    assert store.reopened().read("registry_snapshot_log").count() == 2
    issn_map.replay(store, lines_df, 0)

    expected = [("a", None, day(3)), ("b", "L1", day(1)), ("m", "M", day(3))]
    assert collect_rows(store.read("issn_map")) == expected
    log_rows = collect_rows(store.read("registry_snapshot_log"), "feed_date", "verdict")
    assert log_rows == [
        (day(1), "accepted"),
        (day(2), "malformed"),
        (day(3), "accepted"),
    ]


def test_overrides_and_replays_refresh_export_and_mirror(spark, store_with):
    store = store_with(
        issn_map=[("a", "L1"), ("b", "L1")], manual_map=[("b", None), ("c", "")]
    )

    def read_export_and_mirror():
        exported_df = read_csv(
            spark, store.reopened().folder(issn_map.EXPORT), "a string, b string"
        )
        return collect_rows(exported_df), collect_rows(spark.table(issn_map.MIRROR))

    issn_map.apply_overrides(store)
    overridden_rows = [("a", "L1"), ("b", None), ("c", "")]
    lines_df = make_dataframe(spark, "registry_lines", make_snapshot(1, "a\tL2"))
    with stopping_after(store, issn_map.EXPORT) as failing_store:
        issn_map.replay(failing_store, lines_df, 0)
    assert read_export_and_mirror() == (overridden_rows, overridden_rows)
    issn_map.replay(store, lines_df, 0)
    assert read_export_and_mirror() == ([("a", "L2"), *overridden_rows[1:]],) * 2


def test_invalid_lines_are_quarantined_with_raw_text(spark, store_with):
    store = store_with()
    lines = make_snapshot(
        1, "a\tL1", "b\tL1", '"b"\tL2', "\tL1", "oops"
    ) + make_snapshot(2, "b\t")
    staging.stage_lines(store, make_dataframe(spark, "registry_lines", lines))
    staged_rows = collect_rows(
        store.read("registry_staging"), "issn", "issn_l", "feed_date"
    )
    assert staged_rows == [("a", "L1", day(1)), ("b", None, day(2))]
    assert set(
        collect_rows(store.read("registry_quarantine"), "line_text", "status")
    ) == {
        ("b\tL1", "repeated_key"),
        ('"b"\tL2', "repeated_key"),
        ("\tL1", "null_key"),
        ("oops", "malformed"),
    }
