"""Tests for quality rules against a Python reference and on synthetic prose and junk text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from masthead.llm import quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import get_physical_plan, collect_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "\r\n",
        "#1 ",
        "12 ",
        "É😀<",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    text_at_repeat_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_repeat_threshold,
        "w " * 30_000,
        generate_text(rng, 50_000),
    ]
    rows = [(n, text, rng.choice(["aa", None])) for n, text in enumerate(texts)]
    rows += [rows[0], (None, "no id", None)]
    quality_df = quality.evaluate_quality(documents(spark, rows))
    expected = sorted(
        ((row[0], *reference_base_metrics(row[1])) for row in rows), key=repr
    )
    assert collect_rows(quality_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert "Python" not in get_physical_plan(quality_df)


def test_drops_junk_and_keeps_prose_in_noisy_corpus(spark):
    rng = random.Random(2)

    def generate_rare_words():
        return [word for word in generate_text(rng, 400).split() if len(word) > 4]

    clean = [
        (generate_text(rng, 20 + 9 * n, lang), lang)
        for n in range(40)
        for lang in ("aa", "bb")
    ]
    clean += [
        (generate_text(rng, 300, "bb"), None),
        (generate_text(rng, 300, "cc"), "cc"),
        (f"{generate_text(rng, 25)} 4111111111111111", "aa"),
    ]
    junk = [
        (generate_text(rng, 200).upper(), "aa"),
        (" ".join(generate_rare_words()), "aa"),
        (" ".join(f"{word}###" for word in generate_rare_words()), "unheard of"),
        (" ".join(str(rng.random()) for _ in range(100)), None),
        *[(" | ".join(generate_rare_words()), "aa")] * 60,
    ]
    docs_df = documents(spark, [(n, *row) for n, row in enumerate(clean + junk)])
    filtered_df = quality.drop_low_quality(docs_df)
    assert collect_rows(filtered_df) == collect_rows(
        docs_df.filter(F.col("doc_id") < len(clean))
    )


def test_results_match_with_and_without_language_label(spark):
    rng = random.Random(3)

    # Synthetic languages: each has its own one-letter word suffix, and all share the word "in".
    def generate_language_text(suffix, length):
        tokens = generate_text(rng, length).split()
        return " ".join(word if word == "in" else word + suffix for word in tokens)

    suffixes = "abcdefghijklmnopqrst"
    labeled = [
        (generate_language_text(suffix, 400 - 10 * rank), suffix)
        for rank, suffix in enumerate(suffixes)
        for _ in range(12)
    ]
    keywords = [
        word for word in generate_language_text("t", 400).split() if len(word) > 5
    ]
    cases = [*labeled[::12], (" ".join(["thet", *keywords]), "t")]
    rows = [(None, *row) for row in labeled]
    rows += [
        (n, text, label)
        for n, (text, lang) in enumerate(cases)
        for label in (lang, None)
    ]
    rows += [(n, text, None) for n, (text, _) in enumerate(cases)]
    quality_df = quality.evaluate_quality(documents(spark, rows)).filter(
        "doc_id IS NOT NULL"
    )
    result_counts = Counter(
        collect_rows(quality_df, "doc_id", "kept", "char_distance", "word_distance")
    )
    assert {n for n, kept, *_ in result_counts if not kept} == {len(suffixes)}
    assert list(result_counts.values()) == [3] * len(cases)
    assert all(word_distance is not None for *_, word_distance in result_counts)


def test_unknown_language_falls_back_to_corpus_character_distribution(
    spark, no_broadcast
):
    rng = random.Random(4)
    clean = [(generate_text(rng, 300), "aa") for _ in range(40)]
    clean += [(generate_text(rng, 300, "cc"), None)]
    # Enough synthetic junk to form its own reference distribution.
    junk = [(" ".join(str(rng.random()) for _ in range(100)), None) for _ in range(12)]
    docs_df = documents(spark, [(n, *row) for n, row in enumerate(clean + junk)])
    quality_df = quality.evaluate_quality(docs_df).select(
        "doc_id", "kept", F.isnull("word_distance")
    )
    expected = [
        (n, n < len(clean), lang is None) for n, (_, lang) in enumerate(clean + junk)
    ]
    assert collect_rows(quality_df) == sorted(expected, key=repr)


def test_duplicate_keyword_lists_do_not_skew_common_words(spark):
    rng = random.Random(5)

    # Synthetic junk with typical characters, so only the word check distinguishes it from prose.
    def generate_keyword_list():
        return " ".join(
            word[:6] for word in generate_text(rng, 400).split() if len(word) > 4
        )

    clean = [generate_text(rng, 200) for _ in range(30)]
    rows = [
        (n, text, "aa")
        for n, text in enumerate(
            [*clean, generate_keyword_list(), generate_keyword_list()]
        )
    ]
    baseline_df = quality.evaluate_quality(documents(spark, rows))
    skewed_df = quality.evaluate_quality(
        documents(spark, rows + rows[-1:] * 700)
    ).distinct()
    assert collect_rows(skewed_df.filter("NOT kept"), "doc_id") == [(30,), (31,)]
    assert collect_rows(skewed_df) == collect_rows(baseline_df)


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ([1, 2, 0], [2, 4, 0], 0),
        ([3, 0], [0, 1], 1),
        ([1, 0], [1, 1], math.sqrt(1.5 - 0.75 * math.log2(3))),
        ([0, 0], [1, 1], None),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, first, second, distance):
    result_df = spark.range(1).select(
        quality.jensen_shannon_distance(F.lit(first), F.lit(second))
    )
    assert result_df.first()[0] == pytest.approx(distance)


def test_quality_filter_agrees_with_sample_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    quality_df = (
        quality.evaluate_corpus_quality(spark, sample)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    pass_rates = dict(
        quality_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.1
