"""End-to-end CLI tests, from an empty directory to a published master list."""

import json
import zipfile

import pytest

from masthead import TableStore, cli
from tests.builders import timestamp_at, make_crossref_payload, make_catalog_record
from tests.support import collect_rows


@pytest.fixture
def masthead(spark, tmp_path, capsys):
    """Provide a CLI runner that uses one store per test and returns the exit code and stdout."""

    def run(*arguments):
        exit_code = cli.main(["--store", str(tmp_path / "store"), *map(str, arguments)])
        return exit_code, capsys.readouterr().out

    return run


def test_builds_master_list_from_source_files(spark, masthead, tables, tmp_path):
    input_dir = tables(
        doi_issns=[("10.1/x", "a", None, timestamp_at(0), timestamp_at(1))],
        manual_map=[("c", "L1")],
    )
    with zipfile.ZipFile(tmp_path / "delivery.zip", "w") as archive:
        archive.writestr("20250301.ISSN-to-ISSN-L.txt", "ISSN\tISSN-L\na\tL1\nb\tL1\n")
    (tmp_path / "L1.json").write_text(
        make_crossref_payload(title="Tides", publisher="Harbor Press")
    )
    feed_args = ["--feed", tmp_path / "delivery.zip", "--min-lines", 3]
    provider = f"crossref={tmp_path.as_uri()}/{{issn_l}}.json"

    for arguments in (
        ["init"],
        ["load", "doi_issns", f"{input_dir}/doi_issns.parquet"],
        ["load", "manual_map", f"{input_dir}/manual_map.parquet"],
        [
            "refresh",
            "--run-id",
            "first",
            *feed_args,
            "--used-by-map",
            "--fetch",
            provider,
        ],
        ["show", "journals", "--output", tmp_path / "shown"],
    ):
        assert masthead(*arguments)[0] == 0
    output_df = spark.read.parquet(str(tmp_path / "shown"))
    expected = [(["a", "b", "c"], "Tides", "Harbor Press")]
    assert collect_rows(output_df, "issns", "title", "publisher") == expected


def test_loads_feeds_from_plain_files(spark, masthead, tables, tmp_path):
    (tmp_path / "latest.ISSN-to-ISSN-L.txt").write_text("ISSN\tISSN-L\na\tL1\nb\tL1\n")
    (tmp_path / "used.csv").write_text("issn,issn_l\r\na,L1\r\n")
    (tmp_path / "seen.csv").write_text("issn\r\na\r\n")
    document = {"journals": [make_catalog_record(7, "L2", ["c"])]}
    (tmp_path / "catalog.json").write_text(json.dumps(document, indent=1))
    feed_args = [
        "--feed",
        tmp_path,
        "--feed-format",
        "tsv",
        "--feed-date",
        "2025-03-01",
    ]
    for arguments in (
        ["--inputs", tables(), "refresh-map", *feed_args, "--min-lines", 3],
        ["update-members", "--used", tmp_path / "used.csv"],
        ["accumulate-seen", "--issns", tmp_path / "seen.csv"],
        [
            "sync-api-catalog",
            "--documents",
            tmp_path / "catalog.json",
            "--min-records",
            1,
        ],
    ):
        assert masthead(*arguments)[0] == 0
    store = TableStore(spark, str(tmp_path / "store"))
    assert collect_rows(store.read("journals", "issn_l", "issns")) == [
        ("L1", ["a", "b"]),
        ("L2", ["c"]),
    ]
    assert collect_rows(store.read("seen_issns")) == [("a",)]


def test_update_members_accepts_used_issns_export(spark, masthead, tables, tmp_path):
    dois = [
        ("10.1/x", issn, "stale", timestamp_at(0), timestamp_at(1)) for issn in "ab"
    ]
    masthead(
        "--inputs", tables(doi_issns=dois, issn_map=[("a", "L1")]), "export-used-issns"
    )
    _, export_path = masthead("locate", "used_issns_csv")
    assert masthead("update-members", "--used", export_path.strip())[0] == 0
    journals_df = TableStore(spark, str(tmp_path / "store")).read(
        "journals", "issn_l", "issns"
    )
    assert collect_rows(journals_df) == [("L1", ["a"])]


@pytest.mark.parametrize("command", ["crawl-api-catalog", "crawl-and-sync"])
def test_failed_crawl_returns_refused_exit_code(masthead, awkward, command):
    exit_code, stdout = masthead(
        "--inputs", awkward, command, "file:///nowhere", "--retries", 0
    )
    assert exit_code == cli.EXIT_REFUSED
    assert json.loads(stdout)["refusal"] == "page 1 of listing 1 has failed"


def test_locates_current_export_and_lists_superseded_exports(masthead, awkward):
    masthead("--inputs", awkward, "export-journals")
    _, first_export_path = masthead("locate", "journals_csv")
    masthead("export-journals")
    assert masthead("locate", "journals_csv")[1] != first_export_path
    assert masthead("list-superseded") == (0, first_export_path)


def test_analyzed_tables_can_be_queried_by_name(spark, masthead, awkward):
    assert (
        masthead("--inputs", awkward, "--name-prefix", "my_", "analyze", "seen_issns")[
            0
        ]
        == 0
    )
    assert spark.table("my_seen_issns").count() == 3


def test_rejected_load_returns_refused_exit_code(masthead, awkward):
    exit_code, stdout = masthead("--inputs", awkward, "refresh-map")
    assert exit_code == cli.EXIT_REFUSED
    assert "the floor is 2,000,000" in json.loads(stdout)["refusal"]


def test_missing_table_fails_without_traceback(masthead):
    assert masthead("resolve-titles") == (cli.EXIT_FAILED, "")


def test_show_report_does_not_create_store(masthead, awkward, tmp_path):
    exit_code, stdout = masthead("--inputs", awkward, "show", "check_feed_floors")
    assert (exit_code, "db_catalog" in stdout) == (0, True)
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (
            "refresh-all --run-id x --order db api --min-claims 1 --min-records 1",
            "journals",
        ),
        ("replay-snapshots --min-lines 5", "registry_snapshot_log"),
        ("apply-overrides", "issn_map"),
        ("write-map-history --min-lines 5", "issn_map_history"),
        ("stage-lines", "registry_staging"),
        ("store-responses", "journals"),
        ("resolve-titles", "payload_issues"),
        ("sync-db-catalog --min-claims 1", "db_catalog_issues"),
        ("replace-db-map", "db_catalog_map"),
        ("stage-db-claims", "db_catalog_staging"),
        ("retire-superseded", "journal_redirects"),
        ("fetch-metadata issn=file:///nowhere --retries 0", "metadata_responses"),
        ("retrieve-api-catalog", "api_records_json"),
        ("sync-api-catalog --min-records 1", "api_catalog_issues"),
        ("replace-api-map", "api_catalog_map"),
        ("stage-api-documents", "api_catalog_staging"),
        ("accumulate-seen", "seen_issns"),
        ("relink-dois", "doi_issns"),
        ("assign-journals", "doi_journals"),
        ("export-journals", "journals_csv"),
        ("export-used-issns", "used_issns_csv"),
        ("quarantine-json", "json_quarantine"),
        ("sketch-dois", "doi_sketches"),
        ("compact seen_issns", "seen_issns"),
        ("stream seen-issns {inputs}/doi_*.parquet", "new_issn_log"),
        ("learn publishers {folder}/proposed", "publisher_model"),
    ],
)
def test_each_job_publishes_its_table(
    spark, masthead, awkward, tmp_path, arguments, written
):
    cli_args = arguments.format(inputs=awkward, folder=tmp_path).split()
    exit_code, stdout = masthead("--inputs", awkward, *cli_args)
    assert exit_code == 0
    assert json.loads(stdout.splitlines()[-1])["refusal"] is None
    assert written in TableStore(spark, str(tmp_path / "store")).manifest.tables
