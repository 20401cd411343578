"""Test that approximate results match exact results within their stated error bounds."""

import itertools

import pytest
import regex

from masthead.jobs import statistics
from masthead.reports import estimates, names
from tests.support import collect_rows, collect_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def location(request, data_folder):
    """Return a dataset path. Only the large dataset pushes the sketches out of exact mode."""
    if request.param == "large":
        return str(data_folder / "sf0.1")
    return request.getfixturevalue(request.param)


def test_dois_per_journal(spark, location):
    exact = collect_sql_rows(
        """
        SELECT issn_l, period, count(DISTINCT doi)
        FROM doi_issns, unnest(['all', coalesce(year(deposited_at)::VARCHAR, 'unknown')]) p (period)
        WHERE issn_l IS NOT NULL
        GROUP BY ALL
        """,
        location,
    )
    estimated = collect_rows(statistics.approx_dois_per_journal(spark, location))
    assert estimated == [
        (*key, pytest.approx(count, rel=0.03, abs=1)) for *key, count in exact
    ]


def test_source_overlap(spark, location):
    issns_by_source = {
        source: set(
            collect_sql_rows(
                f"SELECT DISTINCT issn FROM {source} WHERE issn NOTNULL", location
            )
        )
        for source in sorted(estimates.ISSN_SOURCES)
    }
    expected = []
    for (name_a, a), (name_b, b) in itertools.combinations(issns_by_source.items(), 2):
        sizes = [pytest.approx(len(issns), rel=0.02) for issns in (a, b, a | b)]
        expected.append(
            (name_a, name_b, *sizes, pytest.approx(len(a & b), abs=0.02 * len(a | b)))
        )
    assert collect_rows(estimates.approx_source_overlap(spark, location)) == expected


def test_heavy_hitter_issns(spark, location):
    exact = collect_sql_rows(
        """
        SELECT issn, count(*) AS n, (SELECT count(issn) FROM doi_issns) AS total
        FROM doi_issns
        WHERE issn IS NOT NULL
        GROUP BY issn
        HAVING n * 1000 > (SELECT count(issn) FROM doi_issns)
        """,
        location,
    )
    assert collect_rows(estimates.approx_heavy_issns(spark, location)) == exact


def test_catalog_map_statistics(spark, location):
    column_stats = collect_rows(statistics.catalog_map_statistics(spark, location))
    assert len({row[:2] for row in column_stats}) == len(column_stats) == 6
    for (
        table,
        column,
        row_count,
        null_count,
        distinct_count,
        min_value,
        max_value,
    ) in column_stats:
        numeric_expr = column if column == "journal_id" else "NULL"
        assert collect_sql_rows(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}),"
            f" min({numeric_expr}), max({numeric_expr}) FROM {table}",
            location,
        ) == [
            (
                row_count,
                null_count,
                pytest.approx(distinct_count, rel=0.15, abs=1),
                min_value,
                max_value,
            )
        ]


@pytest.mark.parametrize("tables_name", ["sample", "awkward", "empty"])
def test_near_duplicates_against_brute_force_jaccard(spark, request, tables_name):
    location = request.getfixturevalue(tables_name)
    title_keys = {
        regex.sub(r"[^\p{L}\p{M}\p{N}]+", " ", title.lower().replace("ς", "σ")).strip(
            " "
        )
        for (title,) in collect_sql_rows(
            "SELECT title FROM journals WHERE title NOTNULL", location
        )
    }
    ngrams = {
        key: {key[n : n + 4] for n in range(len(key) - 3)}
        for key in title_keys
        if len(key) >= 4
    }
    scored_pairs = (
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a, b in itertools.combinations(sorted(ngrams), 2)
    )
    expected_pairs = {pair for pair in scored_pairs if pair[2] >= 0.8}
    actual_pairs = collect_rows(names.near_duplicate_titles(spark, location))
    assert len(actual_pairs) == len(expected_pairs.intersection(actual_pairs))
    assert len(actual_pairs) >= 0.95 * len(expected_pairs)
