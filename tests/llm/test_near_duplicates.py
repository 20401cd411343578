"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from masthead.llm import near_duplicates
from masthead.llm.signatures import (
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, get_physical_plan, collect_rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def are_similar(a, b, percent=80):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_clusters(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for a, b in itertools.combinations(sets, 2):
        if b not in clusters[a] and are_similar(sets[a], sets[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        ((doc_id, len(sets[doc_id]), min(clusters[doc_id])) for doc_id in sets),
        key=repr,
    )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice("xyz")
    return " ".join(tokens)


def make_near_duplicate_texts():
    """Build near-threshold clusters, a long chain, boilerplate, and short and edge-case texts."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a  B\n",
        "É b",
        "é b",
        "a b c d e",
        "a b c d",
    ]
    for length, num_copies in ((30, 10), (90, 120), (200, 40), (20_000, 2)):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(num_copies)
        ]
    chain_words = generate_text(rng, 600).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 9)]
    texts += [" ".join(map(str, range(length))) for length in (8, 9, 44, 54, 67)]
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(20))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


def make_edited_copies():
    """Build single-edit copies of a synthetic text, plus copies combining 13 or 14 of those edits."""
    rng = random.Random(3)
    original = dict(enumerate(generate_text(rng, 200).split()))
    edits = [(position, f"edit{position}") for position in range(25, 175)]
    edit_lists = [[edit] for edit in edits] + [
        rng.sample(edits, 14) for _ in range(130)
    ]
    edit_lists += [edit_list[1:] for edit_list in edit_lists[-20:]]
    return dict(
        enumerate(
            " ".join((original | dict(edit_list)).values()) for edit_list in edit_lists
        )
    )


def count_sets_in_tiles(spark, monkeypatch):
    """Return an accumulator that counts the sets verified in tiles, including repeats."""
    set_count = spark.sparkContext.accumulator(0)
    original_connect_tile = near_duplicates._connect_tile

    def connect_tile_spy(left, right, similarity):
        set_count.add(len(left) + len(right))
        return original_connect_tile(left, right, similarity)

    monkeypatch.setattr(near_duplicates, "_connect_tile", connect_tile_spy)
    return set_count


@pytest.mark.parametrize("width", [1, 5])
def test_tokens_are_equal_iff_shingles_are_equal(width):
    # Synthetic words that differ by one character at any position, or only in length.
    words = [
        f"{'a' * n}{char}{'a' * (70 - n)}"
        for n in range(71)
        for char in "bB\0\x08\x0eÉ\xa0"
    ]
    words += [letter * length for letter in "a\0" for length in range(1, 80)]
    long_text = generate_text(random.Random(5), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *words,
        long_text,
        *words[::9],
        long_text.upper(),
        "",
        None,
    ]
    texts += [separator.join(words) for separator in (*" \t\n\v\f\r", " \r\n")]

    def build_posting_lists(sets):
        postings = {}
        for row, items in enumerate(sets):
            for item in items:
                postings.setdefault(item, []).append(row)
        return sorted(postings.values())

    actual = build_shingle_sets(pa.array(["left out", *texts])[1:], width)
    assert all((tokens[:-1] < tokens[1:]).all() for tokens in actual)
    unigram_sets = [set((text or "").encode().lower().split()) for text in texts]
    assert build_posting_lists(actual) == build_posting_lists(
        unigram_sets if width == 1 else map(shingles, texts)
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (8, 20), (4, 10, 20)])
def test_similar_sets_share_a_leading_signature_of_the_smaller_set(
    percent, class_limits
):
    rng = random.Random(2)
    similarity = SimilarityConfig(5, percent, class_limits)
    num_similar_pairs = 0
    for size in (1, 2, 4, 5, 8, 9, 16, 18, 33, 70):
        pool = [rng.getrandbits(63) for _ in range(size + size // 3)]
        sets = [set(rng.sample(pool, rng.randint(size, len(pool)))) for _ in range(24)]
        sets += [sets[0], sets[1] | {rng.getrandbits(63)}]
        doc_freq, indexed = Counter(itertools.chain(*sets)), []
        for tokens in sorted(sets, key=len):
            shared_tokens = np.array(
                [(token, doc_freq[token]) for token in tokens if doc_freq[token] > 1]
            )
            signatures, is_leading = compute_signatures(
                *shared_tokens.T, len(tokens), similarity
            )
            indexed.append((tokens, set(signatures), set(signatures[is_leading])))
        for (small, _, leading_signatures), (
            large,
            signatures,
            _,
        ) in itertools.combinations(indexed, 2):
            if are_similar(small, large, percent):
                num_similar_pairs += 1
                assert leading_signatures & signatures
    assert num_similar_pairs > 100


def test_groups_match_brute_force_with_small_buckets_and_tiles(
    spark, no_broadcast, monkeypatch
):
    for name, value in {
        "POSTINGS_PER_BUCKET": 5000,
        "HOT_USES": 50,
        "TILE_SETS": 16,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    texts = make_near_duplicate_texts()
    docs = documents(spark, texts.items())
    similarity = SimilarityConfig(class_limits=(3, 30))
    actual = near_duplicates.find_near_duplicate_groups(docs, similarity)
    assert collect_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts)


def test_groups_match_brute_force_when_duplicates_exceed_max_known_copies(
    spark, monkeypatch
):
    for name, value in {"MAX_KNOWN_COPIES": 20, "HOT_USES": 8}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    texts = dict(enumerate([*make_near_duplicate_texts().values()] * 2, start=-100))
    actual = near_duplicates.find_near_duplicate_groups(
        documents(spark, texts.items()).repartition(7)
    )
    assert collect_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts)


def test_large_group_is_not_rescanned_for_each_heavily_edited_copy(spark, monkeypatch):
    texts = make_edited_copies()
    set_count = count_sets_in_tiles(spark, monkeypatch)
    actual = near_duplicates.find_near_duplicate_groups(documents(spark, texts.items()))
    assert collect_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts)
    assert set_count.value <= 3 * len(texts)


@pytest.mark.parametrize("few_sets", [1, 1000])
def test_tiled_and_pairwise_verification_each_match_brute_force(
    spark, monkeypatch, few_sets
):
    for name, value in {"FEW_SETS": few_sets, "TILE_SETS": 16}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    texts = dict(
        enumerate(
            [*make_near_duplicate_texts().values(), *make_edited_copies().values()]
        )
    )
    actual = near_duplicates.find_near_duplicate_groups(documents(spark, texts.items()))
    assert collect_rows(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts)


def test_bitmap_prefilter_keeps_similar_and_drops_dissimilar_pairs_at_any_width(spark):
    rng = random.Random(4)
    pool = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    sizes = (1, 4, 5, 32, 33, 40, 64, 80, 81, 128, 160, 250, 260)
    sets = [set(pool[start : start + size]) for size in sizes for start in (0, 3, 100)]
    rows = [(n, len(tokens), list(tokens)) for n, tokens in enumerate(sets)]
    sets_df = make_dataframe(spark, "doc_id long, size long, tokens array<long>", rows)
    pairs = list(itertools.combinations(range(len(sets)), 2))
    candidates = make_dataframe(spark, "a long, b long", pairs)
    retained_pairs = set(
        collect_rows(
            near_duplicates._prefilter_pairs(candidates, sets_df, SimilarityConfig())
        )
    )
    assert retained_pairs >= {(a, b) for a, b in pairs if are_similar(sets[a], sets[b])}
    assert all(are_similar(sets[a], sets[b], 60) for a, b in retained_pairs)


def test_deduplication_keeps_one_row_per_group(spark):
    texts = make_near_duplicate_texts()
    expected_ids = {min_doc_id for _, _, min_doc_id in brute_force_clusters(texts)}
    docs = documents(spark, [*texts.items(), (-5, texts[-5]), (None, "no id")])
    expected = documents(spark, [(doc_id, texts[doc_id]) for doc_id in expected_ids])
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert (deduplicated.columns, collect_rows(deduplicated)) == (
        docs.columns,
        collect_rows(expected),
    )


def test_documents_with_unique_ids_are_filtered_without_shuffle(spark):
    rows = [(1, "a b"), (2, "A  b"), (3, None), (4, None), (None, "x"), (None, "y")]
    deduplicated = near_duplicates.drop_near_duplicates(documents(spark, rows))
    assert "hashpartitioning" not in get_physical_plan(deduplicated)
    assert collect_rows(deduplicated, "doc_id", "text") == [
        (1, "a b"),
        (3, None),
        (4, None),
    ]
