"""Tests for suffix arrays and substring deduplication against brute-force references."""

import itertools
import random
import re

import pytest

from masthead.llm import repeats
from masthead.llm.suffix_array import build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_suffix_array_matches_sorted_suffixes():
    rng = random.Random(1)
    texts = [
        bytes(text)
        for size in range(10)
        for text in itertools.product(b"ab", repeat=size)
    ]
    for alphabet in (b"\x00\xff", b"aaab", b"abc", bytes(range(256))):
        texts += [bytes(rng.choices(alphabet, k=50)) * (1 + n % 4) for n in range(50)]
    for text in texts:
        assert build_suffix_array(text) == sorted(
            range(len(text)), key=lambda start: text[start:]
        )


def test_suffix_array_scales_to_long_single_byte_run():
    assert build_suffix_array(b"a" * 200_000) == list(reversed(range(200_000)))


def reference_remove_repeats(texts, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


def make_overlapping_texts():
    """Build a corpus with excerpts near the length threshold, a shared line, and periodic and long texts."""
    rng = random.Random(2)
    source = generate_text(rng, 300, "bb")
    shared_line = generate_text(rng, 11)
    long_text = generate_text(rng, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 300,
        "é" * 51,
        long_text,
        f"x {long_text} {long_text[65_400:65_700]}",
        source * 2,
    ]
    for _ in range(150):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(85, 130)]
        texts.append(
            generate_text(rng, rng.randrange(9)).join([excerpt, shared_line, "end"])
        )
    texts += [source[:99], source[:100], source[:50], source[50:150]] * 3
    for pattern in ("-", "=+", "word ", shared_line[:30]) * 4:
        texts.append("|".join(pattern * rng.randrange(200) for _ in range(4)))
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-3))


@pytest.mark.parametrize(("length", "bucket_limit"), [(100, 1000), (100, 3), (20, 10)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, length, bucket_limit):
    monkeypatch.setattr(repeats, "MAX_BUCKET_SEGMENTS", bucket_limit)
    texts = make_overlapping_texts()
    docs_df = documents(spark, [*texts.items(), (7, texts[7]), (None, texts[8])])
    actual = sorted(repeats.remove_repeats(docs_df, length).collect())
    assert list(map(tuple, actual)) == reference_remove_repeats(texts, length)


def test_millions_of_duplicate_windows_merge_into_one_span(spark):
    result_df = repeats.remove_repeats(
        documents(spark, [(1, "<" + "ab" * 5_000_000 + ">")])
    )
    assert tuple(result_df.first()) == (1, 10_000_002, [(3, 10_000_001)], b"<ab>")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    actual = repeats.remove_repeats(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == reference_remove_repeats(dict(rows), 100)
