"""Tests for language identification on held-out texts and the underlying n-gram hashing."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from masthead.llm import language
from masthead.llm.arrays import hash_char_ngrams, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import collect_rows


def test_split_words_matches_regex_tokenizer():
    texts = [*EDGE_CASE_TEXTS, " a  b\tc\n", "", "b a"]
    vocabulary, codes, offsets = split_words(pa.array(texts))
    actual = [
        vocabulary.take(doc_codes).to_pylist()
        for doc_codes in np.split(codes, offsets[1:-1])
    ]
    assert actual == list(map(words, texts))


def test_hashes_are_equal_iff_ngrams_are_equal():
    input_words = ["Abab", "", "12", "ab-ba", "É\u0301t", "a", "babab😀"]
    expected = [
        [
            padded[start : start + order]
            for start in range(len(padded))
            for order in (2, 3, 5)
            if re.fullmatch(
                " ?[^ ]+ ?" if order < 5 else " [^ ]+ ?", padded[start : start + order]
            )
            and start + order <= len(padded)
        ]
        for padded in (
            re.sub("[-12😀]", " ", f" {word.lower()} ") for word in input_words
        )
    ]
    hashes, offsets = hash_char_ngrams(pa.array(input_words), (2, 3), (5,))
    assert np.diff(offsets).tolist() == list(map(len, expected))
    ngrams = sum(expected, [])
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_identifies_more_than_eight_languages(spark):
    rng = random.Random(1)

    def make_text(shift, num_words):
        return re.sub(
            "[a-z]",
            lambda match: chr(ord(match[0]) + 0x4E00 + shift),
            generate_text(rng, num_words),
        )

    training = [(n, make_text(n % 11, 300), f"l{n % 11}") for n in range(55)]
    training += [(0, None, "l0"), (0, "123", "digits"), (0, "unlabelled", None)]
    filters = language.fit_languages(documents(spark, training))
    assert sorted(filters.languages) == sorted(f"l{n}" for n in range(11))

    rows = [(n, make_text(n, 20), "wrong") for n in range(11)] + [
        (3, make_text(0, 2000) + make_text(3, 9000))
    ]
    rows += [
        (None, non_alpha_text)
        for non_alpha_text in (None, "", " \n", "12 + 3 😀", "\u0301")
    ]
    predictions = language.identify_languages(documents(spark, rows), filters).collect()
    assert len(predictions) == len(rows)
    for doc_id, predicted, score in predictions:
        assert predicted == ("und" if doc_id is None else f"l{doc_id}")
        assert score == 0 if doc_id is None else 0.5 < score <= 1


def test_filters_shrink_to_fit_size_limit_without_dropping_languages(spark):
    def make_text(lang_index):
        return "".join(chr(0x4E00 + 12 * lang_index + offset) for offset in range(12))

    training = documents(spark, [(n, make_text(n), f"l{n}") for n in range(300)])
    filters = language.fit_languages(
        training, language.FilterSettings(max_model_bytes=200_000)
    )
    assert filters.slices.nbytes <= 200_000
    predictions = language.identify_languages(training, filters)
    assert dict(collect_rows(predictions, "doc_id", "lang_pred")) == {
        n: f"l{n}" for n in range(300)
    }
    with pytest.raises(ValueError, match="300 languages"):
        language.FilterSettings(max_model_bytes=20_000).sized_for(300)


def test_saturated_filter_false_positives_do_not_cause_misclassification(spark):
    rng = random.Random(2)
    high_entropy_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξοπ", k=6)) for _ in range(400)
    )
    training = documents(
        spark, [(1, high_entropy_text, "full"), (2, generate_text(rng, 12), "sparse")]
    )
    filters = language.fit_languages(training, language.FilterSettings(bits=4096))
    assert filters.false_positive_rates[0] > 0.8
    (predicted,), (score,) = filters.identify(pa.array([generate_text(rng, 3000)]))
    assert (predicted, score < 0.8) == ("sparse", True)


def test_empty_training_set_predicts_undetermined(spark):
    filters = language.fit_languages(documents(spark, []))
    predictions = language.identify_languages(documents(spark, [(1, "a")]), filters)
    assert collect_rows(predictions) == [(1, "und", 0)]


def test_held_out_accuracy_on_sample_data(spark, sample):
    ground_truth = spark.read.parquet(f"{sample}/documents.parquet")
    held_out = (
        language.identify_document_languages(spark, sample)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    accuracy = held_out.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
    assert accuracy == pytest.approx(1, abs=0.02)
