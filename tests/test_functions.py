"""Test column expressions against plain Python equivalents. Corrupted inputs are synthetic."""

import itertools
import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from masthead.functions import delimited, issn, json_values, text
from masthead.functions.dates import utc_date
from tests.builders import timestamp_at
from tests.support import make_dataframe


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value, preserving input order."""
    df = make_dataframe(spark, f"position int, value {data_type}", enumerate(values))
    results = df.select("position", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def is_standard_json(candidate):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(candidate, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def make_corrupted_documents():
    """Yield every prefix of a JSON document, then copies with trailing tokens or random edits."""
    document = '{"a": [1, -2.50e3, "x\\n\\u00e9", null], "b": {"c": true}, "d": 0.5}'
    tokens = [*"{}[]\",:\\ \t\n'0-.e", "", "NaN", "/**/", "null", "\x00", "\ufeff"]
    rng = random.Random(1)
    yield from (document[:end] for end in range(len(document) + 1))
    yield from (document + token for token in tokens)
    for _ in range(3000):
        offset = rng.randrange(len(document))
        yield document[:offset] + rng.choice(tokens) + document[
            offset + rng.randrange(2) :
        ]


@pytest.mark.parametrize("as_written", [(), ("^",)], ids=["quick path", "careful path"])
def test_parse_accepts_exactly_standard_json(spark, as_written):
    candidates = [
        *make_corrupted_documents(),
        "null",
        "1 2",
        "1,2",
        "1]",
        "[1]]",
        "[1],[2]",
        '"a" "b"',
    ]
    candidates += [
        '1, "a": 2',
        '1, "reached": true}',
        '{},"0é"',
        '{},"0é"]',
        '{},"-"',
        "1.50",
    ]
    accepted = evaluate(
        spark, lambda v: json_values.parse(v, as_written).isNotNull(), candidates
    )
    assert dict(zip(candidates, accepted)) == {
        c: is_standard_json(c) for c in candidates
    }


def test_duplicate_json_keys_use_last_value(spark):
    documents = ['{"a": {"b": 1}, "a": {"b": 2, "b": 3}}', '{"a": {"b": 1}, "a": null}']

    def extract_nested_field(value):
        return json_values.text_at(json_values.parse(value), "a", "b")

    assert evaluate(spark, extract_nested_field, documents) == ["3", None]


def test_parse_can_preserve_number_formatting(spark):
    numbers = ["1.50", "1e3", "-0", "0", "100.0", "-7", "9" * 45, "0.1E-2"]
    document = f'[{", ".join(numbers)}, "x\\" 1.50, y"]'

    def extract_elements(value):
        parsed = json_values.parse(value, json_values.WHOLE_VALUE_PATTERNS)
        return F.transform(
            json_values.elements_at(parsed), lambda x: json_values.text_at(x)
        )

    assert evaluate(spark, extract_elements, [document]) == [[*numbers, 'x" 1.50, y']]


@pytest.mark.parametrize("as_written", [(), ("^",)], ids=["quick path", "careful path"])
def test_json_types(spark, as_written):
    expected = {
        '{"v": {"a(": 1}}': "object",
        '{"v": []}': "array",
        '{"v": "[1]"}': "string",
        '{"v": 1}': "number",
        '{"v": 1.5}': "number",
        '{"v": 1e3}': "number",
        '{"v": false}': "boolean",
        '{"v": null}': "null",
        "{}": None,
    }

    def get_json_type(value):
        document = json_values.parse(value, as_written, object_levels=1)
        return json_values.type_of(json_values.value_at(document, "v"))

    assert evaluate(spark, get_json_type, expected) == list(expected.values())


def test_delimited_parser_matches_grammar_for_all_short_lines(spark):
    lines = [
        "".join(c)
        for size in range(7)
        for c in itertools.product('a"\t\n', repeat=size)
    ]
    field_pattern = r'("(?:[^"]|"")*"|[^"\t]*)'

    def parse_with_python(line):
        match = re.fullmatch(f"{field_pattern}\t{field_pattern}", line)
        if not match:
            return None
        return [
            f[1:-1].replace('""', '"') if '"' in f else f or None
            for f in match.groups()
        ]

    def parse_with_spark(line):
        fields = F.array(delimited.first_field(line), delimited.second_field(line))
        return F.when(delimited.is_pair(line), fields)

    assert evaluate(spark, parse_with_spark, lines) == [
        parse_with_python(line) for line in lines
    ]


def test_very_long_values_do_not_overflow_the_regex_engine(spark):
    assert evaluate(spark, delimited.is_pair, ['"' + 'a""' * 100_000 + '"\tb']) == [
        True
    ]
    document = json.dumps(['"' * 50_000, *range(50_000), 0.5], separators=(",", ":"))

    def round_trip_json(value):
        return json_values.to_json_text(
            json_values.parse(value, json_values.WHOLE_VALUE_PATTERNS)
        )

    assert evaluate(spark, round_trip_json, [document]) == [document]


def test_strip_controls_removes_only_c0_del_and_c1_characters(spark):
    characters = [chr(code_point) for code_point in range(0x300)]
    text.register_sql_functions(spark)
    expected = "".join(
        c for c in characters if not (c <= "\x1f" or "\x7f" <= c <= "\x9f")
    )
    for strip_fn in (text.strip_controls, lambda _: F.expr("strip_controls(value)")):
        assert evaluate(spark, strip_fn, ["".join(characters)]) == [expected]


def test_title_key_normalization(spark):
    expected = {
        ' "The  TIDE," (Online) ': "the tide online",
        "ΟΔΟΣ οδος": "οδοσ οδοσ",
        "Gro\u0308ße_2²": "gro\u0308ße 2²",
        "...": "",
    }
    assert evaluate(spark, text.title_key, expected) == list(expected.values())


def test_ngrams_count_code_points(spark):
    ngrams = evaluate(
        spark, lambda value: text.grams(value, 2), ["a\U00020bb7ba\U00020bb7", "a"]
    )
    assert ngrams == [["a\U00020bb7", "\U00020bb7b", "ba"], []]


def test_strips_precomposed_and_combining_accents(spark):
    assert (
        evaluate(spark, text.strip_accents, ["études", "e\u0301tudes"])
        == ["etudes"] * 2
    )


def test_each_issn_has_one_valid_check_character(spark):
    rng, expected = random.Random(2), {}
    for length in (7, 8, 9) * 20:
        digits = "".join(rng.choices("0123456789", k=length))
        weighted_sum = sum(
            weight * int(digit)
            for weight, digit in enumerate(reversed(digits), start=2)
        )
        for value, check_char in enumerate("0123456789X"):
            expected[f"{digits[:-3]}-{digits[-3:]}{check_char}"] = (
                weighted_sum + value
            ) % 11 == 0
    assert evaluate(spark, issn.is_valid_issn, expected) == list(expected.values())


def test_converts_timestamps_to_utc_dates(spark):
    timestamps = [
        timestamp_at(-0.001),
        timestamp_at(0),
        timestamp_at(23.999),
        timestamp_at(0).replace(year=1969, hour=23),
    ]
    expected = [date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 1), date(1969, 3, 1)]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == expected
