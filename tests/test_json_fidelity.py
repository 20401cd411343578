"""Test that JSON values are preserved verbatim and large or deeply nested payloads are handled."""

import pytest

from masthead.queries import QUERIES
from tests.builders import day
from tests.support import collect_rows, write_tables

DEEPLY_NESTED_JSON = "[" * 1500 + "]" * 1500
VALUES = [
    *("1.50", "100.0", "1e3", "1e999", "-0", "9" * 1100, "true"),
    *(
        "[1.5]",
        '{"b":1,"a":2}',
        '[{"b":"\\"\\\\😀","a":[1.0]}]',
        f'{{"a":{DEEPLY_NESTED_JSON}}}',
    ),
]


def make_registry_node(issn_l, fields):
    return f'{{"@id":"resource/ISSN/{issn_l}",{fields}}}'


def make_journal_row(issn_l, message=None, own_node=None):
    crossref_payload = message and f'{{"message": {{{message}}}}}'
    return (
        issn_l,
        None,
        "old",
        None,
        crossref_payload,
        own_node and f'{{"@graph": [{make_registry_node(issn_l, own_node)}]}}',
    )


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    """Provide a query runner over tables with each test value in every JSON field read as text."""
    records = [
        f'{{"id": {v}, "issn_l": "{n}", "issns": [{v}]}}' for n, v in enumerate(VALUES)
    ]
    page = f'{{"pagination": {{"pages": 1}}, "results": [{", ".join(records)}]}}'
    tables = {
        "api_pages": [(1, day(1), 1, 1, 200, page)],
        "journals": [],
        "db_catalog": [],
    }
    for n, value in enumerate(VALUES):
        tables["db_catalog"].append((n, str(n), f"[{value}]"))
        tables["journals"] += [
            make_journal_row(
                f"c{n}", message=f'"title": {value}, "\\u0070ublisher": {value}'
            ),
            make_journal_row(f"r{n}", own_node=f'"mainTitle":[{value}]'),
        ]
    location = write_tables(tmp_path_factory.mktemp("spelling"), tables)
    return lambda name, *columns: dict(
        collect_rows(QUERIES[name](spark, location), *columns)
    )


def assign_keys(prefix="", values=VALUES):
    return {f"{prefix}{n}": value for n, value in enumerate(values)}


@pytest.mark.parametrize("field", ["title", "publisher"])
def test_crossref_fields(query, field):
    assert (
        assign_keys("c").items()
        <= query("extract_crossref_info", "issn_l", field).items()
    )


def test_registry_titles(query):
    assert query("extract_registry_titles", "issn_l", "title") == assign_keys("r")


def test_resolved_titles(query):
    assert query("resolve_journal_titles", "issn_l", "title") == assign_keys(
        "c"
    ) | assign_keys("r")


def test_registry_nodes(query):
    expected = {
        key: make_registry_node(key, f'"mainTitle":[{value}]')
        for key, value in assign_keys("r").items()
    }
    assert query("explode_registry_nodes", "issn_l", "node_json") == expected


@pytest.mark.parametrize("name", ["stage_api_documents"])
def test_staged_issns(query, name):
    assert query(name, "issn_l", "issn") == assign_keys()


def test_api_records(query):
    assert query("retrieve_api_catalog", "catalog_id", "issns") == {
        v: [v] for v in VALUES
    }


def test_registry_scalars_are_preserved_verbatim(spark, tables):
    values = ["1.50", "1e999", '{"b":1,"a":2}']
    rows = [
        make_journal_row(key, own_node=f'"name": {value}')
        for key, value in assign_keys("", values).items()
    ]
    titles_df = QUERIES["extract_registry_titles"](spark, tables(journals=rows))
    assert dict(collect_rows(titles_df, "issn_l", "title")) == assign_keys("", values)


def test_extracts_titles_from_payloads_exceeding_parser_limits(spark, tables):
    oversized_values = [
        '"' + "x" * 21_000_000 + '"',
        '{"a":' * 20_000 + "1" + "}" * 20_000,
        "1" * 1100,
    ]
    rows = [
        make_journal_row(str(n), f'"title": "T", "x": {value}')
        for n, value in enumerate(oversized_values)
    ]
    location = tables(journals=rows)
    assert (
        collect_rows(QUERIES["resolve_journal_titles"](spark, location), "title")
        == [("T",)] * 3
    )
    assert QUERIES["quarantine_bad_json"](spark, location).isEmpty()


def test_valid_but_unparseable_json_fails_job_instead_of_nulling_title(spark, tables):
    location = tables(
        journals=[make_journal_row("L1", f'"title": "T", "{"k" * 60_000}": 1')]
    )
    with pytest.raises(Exception, match="valid JSON cannot be read"):
        QUERIES["resolve_journal_titles"](spark, location)
