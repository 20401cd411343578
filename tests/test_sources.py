"""Tests for file, archive, database and HTTP I/O. No server is started."""

import itertools
import uuid
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from masthead import LoadRefused
from masthead.jobs import staging
from masthead.operators.frames import union_all
from masthead.sources import named_tables, registry_files, web
from masthead.sources.csv_files import read_csv, write_csv
from masthead.sources.web import WebClient, fetch, build_url
from tests.builders import day
from tests.support import make_dataframe, collect_rows, session_settings

TRICKY_TEXTS = [
    *(
        "",
        " ",
        " x ",
        "a,b",
        'x"y',
        '"',
        '""',
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\r",
        "\n",
        "\t",
    ),
    *(
        "a\\",
        '\\"',
        "\\N",
        "#c",
        "\x00",
        "\ufeffz",
        "\u2028",
        "\x85",
        "a",
        "null",
        "\U00020bb7",
    ),
]
MAPPING_FILE_NAME = "20250301.ISSN-to-ISSN-L.txt"


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("columns", ["a string", "a string, b string"])
def test_csv_round_trip_is_lossless(spark, tmp_path, columns, header):
    pairs = itertools.product([None, *TRICKY_TEXTS], repeat=2)
    df = make_dataframe(spark, columns, pairs if "b" in columns else zip(TRICKY_TEXTS))
    write_csv(df.repartition(40, "a"), str(tmp_path / "csv"), header=header)
    assert collect_rows(
        read_csv(spark, str(tmp_path / "csv"), columns, header=header)
    ) == collect_rows(df)


def test_write_csv_uses_standard_dialect(spark, tmp_path):
    df = make_dataframe(
        spark, "a string, b string, c string, d string", [(None, "", 'x"\\', " y ")]
    )
    write_csv(df.coalesce(1), str(tmp_path / "csv"))
    (output_file,) = (tmp_path / "csv").glob("*.csv")
    assert output_file.read_text() == 'a,b,c,d\n,"","x""\\", y \n'


def test_read_csv_maps_columns_by_position_and_fails_on_malformed_row(spark, tmp_path):
    file = tmp_path / "feed.csv"
    file.write_text("b,a\n1,2\n")
    assert collect_rows(read_csv(spark, str(file), "a string, b string"), "a") == [
        ("1",)
    ]
    file.write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(file), "a string, b string").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in (
        MAPPING_FILE_NAME,
        "20250302.ISSN-to-ISSN-L.txt",
        "20250301.ISSN-L-to-ISSN.txt",
    ):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, 3001))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = registry_files.read_files(spark, str(tmp_path))
    expected = [
        (day(day_no), line_no, str(line_no))
        for day_no in (1, 2)
        for line_no in range(1, 3001)
    ]
    assert collect_rows(lines_df, "feed_date", "line_no", "line_text") == sorted(
        expected, key=repr
    )


def write_archive(path: Path, members: dict[str, str | bytes]) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def test_read_archives_reads_only_mapping_file(spark, tmp_path):
    lines = ["é\u2028\x85", "", *map(str, range(45_000))]
    write_archive(
        tmp_path / "a.zip",
        {MAPPING_FILE_NAME: "\r\n".join(lines), "other.txt": "x\ty\n"},
    )
    lines_df = registry_files.read_archives(spark, str(tmp_path)).orderBy("line_no")
    expected = [(line_no, day(1), text) for line_no, text in enumerate(lines, start=1)]
    assert [tuple(row) for row in lines_df.drop("file_name").collect()] == expected


@pytest.mark.parametrize(
    ("members", "reason"),
    [
        ({"other.txt": "x"}, "0 members match"),
        ({MAPPING_FILE_NAME: "x", f"copy/{MAPPING_FILE_NAME}": "x"}, "2 members match"),
        ({MAPPING_FILE_NAME: b"\xff"}, "unreadable archive"),
        ({"latest.ISSN-to-ISSN-L.txt": "x"}, "does not start with a date"),
    ],
)
def test_invalid_archive_is_rejected(spark, tmp_path, members, reason):
    write_archive(tmp_path / "good.zip", {MAPPING_FILE_NAME: "x"})
    write_archive(tmp_path / "bad.zip", members)
    with pytest.raises(LoadRefused, match=f"bad.zip.*{reason}"):
        registry_files.read_archives(spark, str(tmp_path))


def test_truncated_archive_is_rejected(spark, tmp_path):
    path = tmp_path / "a.zip"
    write_archive(path, {MAPPING_FILE_NAME: "x"})
    path.write_bytes(path.read_bytes()[:40])
    with pytest.raises(LoadRefused, match="unreadable archive"):
        registry_files.read_archives(spark, str(tmp_path))


def test_malformed_archive_lines_are_quarantined(store_with, tmp_path):
    write_archive(
        tmp_path / "a.zip", {MAPPING_FILE_NAME: "ISSN\tISSN-L\na\tL1\noops\n\tL2\n"}
    )
    store = store_with()
    parsed_df = staging.unpack_archives(store, str(tmp_path / "a.zip"))
    assert collect_rows(parsed_df) == [(day(1), "a", "L1"), (day(1), None, "L2")]
    quarantined = collect_rows(
        store.read("registry_quarantine"), "line_no", "line_text", "status"
    )
    assert quarantined == [(3, "oops", "malformed")]


def test_newest_only_skips_older_files(spark, tmp_path):
    for name in ("20250301", "20250302-a", "20250302-b"):
        (tmp_path / f"{name}.ISSN-to-ISSN-L.txt").write_text(f"{name}\n")
    lines_df = registry_files.read_files(spark, str(tmp_path), newest_only=True)
    copied_df = (
        spark.read.schema("line_text string").parquet(*lines_df.inputFiles()).dropna()
    )
    assert (
        collect_rows(lines_df, "line_text")
        == collect_rows(copied_df)
        == [("20250302-a",), ("20250302-b",)]
    )


def test_newest_only_skips_older_archives(spark, tmp_path):
    # Opening the first archive or extracting the second would raise LoadRefused.
    (tmp_path / "20250228.zip").write_text("no archive")
    write_archive(tmp_path / "older.zip", {MAPPING_FILE_NAME: b"\xff"})
    for name in ("20250302", "with a space"):
        write_archive(tmp_path / f"{name}.zip", {"20250302.ISSN-to-ISSN-L.txt": name})
    lines_df = registry_files.read_archives(spark, str(tmp_path), newest_only=True)
    assert collect_rows(lines_df, "line_text") == [("20250302",), ("with a space",)]


CATALOG = [
    *((journal_id, "L1", "[]", None, "name") for journal_id in range(1, 200)),
    (-(2**62), None, None, None, None),
    (2**62, "", "é" * 40_000, None, ""),
    (500, "L2", "[]", 1, "merged"),
]


def test_scratch_table_is_dropped_on_failure(spark):
    tables_before = spark.catalog.listTables()
    with pytest.raises(KeyError), named_tables.scratch_table(spark.range(3)) as table:
        assert table.count() == 3
        assert len(spark.catalog.listTables()) == len(tables_before) + 1
        raise KeyError
    assert spark.catalog.listTables() == tables_before


def test_build_url_percent_encodes_values(spark):
    df = make_dataframe(spark, "key string, page int", [("a b/é+?", 2)])
    urls_df = df.select(build_url("https://service.example/{key}?page={page}"))
    assert collect_rows(urls_df) == [
        ("https://service.example/a%20b%2F%C3%A9%2B%3F?page=2",)
    ]


@pytest.mark.parametrize(
    ("statuses", "tries"), [([None, 429, 200, 200], 3), ([404, 200], 1), ([503] * 9, 6)]
)
def test_only_transient_failures_are_retried(statuses, tries):
    status_iter = iter(statuses)
    client = WebClient(backoff_seconds=0, get=lambda url: (next(status_iter), None))
    assert [attempt["http_status"] for attempt in client.attempts("url")] == statuses[
        :tries
    ]


def test_fetch_in_batches_sends_each_request_once(spark, monkeypatch):
    monkeypatch.setattr(web, "REQUESTS_PER_TASK", 200)
    requests_df = spark.range(1000).select(F.col("id").cast("string").alias("url"))
    batches = list(
        web.fetch_in_batches(
            requests_df, WebClient(connections=2, get=lambda url: (200, url))
        )
    )
    assert len(batches) == 3
    assert collect_rows(union_all(batches), "url", "body") == collect_rows(
        requests_df, "url", "url"
    )


def test_fetch_records_every_attempt(spark, tmp_path):
    (tmp_path / "here.json").write_text('{"é": 1}', encoding="utf-8")
    urls = [(name, (tmp_path / f"{name}.json").as_uri()) for name in ("here", "gone")]
    responses_df = fetch(
        make_dataframe(spark, "name string, url string", urls), WebClient(2, 1, 0)
    )
    assert collect_rows(responses_df, "name", "attempt", "http_status", "body") == [
        ("gone", 1, None, None),
        ("gone", 2, None, None),
        ("here", 1, 200, '{"é": 1}'),
    ]
