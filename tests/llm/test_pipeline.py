"""End-to-end tests for the corpus pipeline. The texts and email address are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from masthead.llm import near_duplicates
from masthead.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_near_duplicates import (
    count_sets_in_tiles,
    make_edited_copies,
    brute_force_clusters,
)
from tests.support import make_arrow_table


def test_each_stage_produces_expected_documents(spark):
    rng = random.Random(1)
    good_texts = {n: generate_text(rng, 200) for n in range(40)}
    good_texts[1] += " write to quill@harbor.example"
    bad_texts = [
        *EDGE_CASE_TEXTS,
        good_texts[2].upper(),
        good_texts[3],
        f"{good_texts[4]} again",
    ]
    rows = [(n, text, "aa", "a" if n < 5 else None) for n, text in good_texts.items()]
    rows += [
        *enumerate(bad_texts, start=100),
        rows[7],
        (None, generate_text(rng, 50), "aa"),
    ]

    docs_df = input_df = documents(spark, rows)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = (
        Counter(r.doc_id for r in output) for output in results
    )

    assert filtered == Counter([*good_texts, 7, None, 107, 108])
    assert deduplicated == redacted == Counter(good_texts.keys())
    expected = good_texts | {
        1: good_texts[1].replace("quill@harbor.example", "[email]")
    }
    assert all(
        (r.text, r.n_chars) == (expected[r.doc_id], len(r.text)) for r in results[3]
    )
    assert [mixed[n] for n in range(5)] == [3] * 5
    assert abs(mixed.total() - len(good_texts)) <= 1
    assert packed == mixed


def test_deduplication_work_is_bounded_for_edited_copies(spark, monkeypatch):
    texts = make_edited_copies()
    set_count = count_sets_in_tiles(spark, monkeypatch)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, texts.items()), "unused"
    )
    expected_ids = {min_doc_id for _, _, min_doc_id in brute_force_clusters(texts)}
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        expected_ids
    )
    assert set_count.value <= 3 * len(texts)


def test_near_duplicates_do_not_materialize_one_row_per_shingle(spark, monkeypatch):
    rng, row_counts = random.Random(2), []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_duplicates, "materialize", materialize_and_count)
    texts = [generate_text(rng, 1000) for _ in range(10)]
    docs_df = documents(
        spark, enumerate([*texts, *(f"{text} again" for text in texts)])
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "unused")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(10))
    assert max(row_counts) < 20 * 1000 / 4


def test_similarity_search_skips_exact_duplicates_across_partitions(spark, monkeypatch):
    rng = random.Random(3)
    searched_ids = []
    original_links = near_duplicates._links

    def spy_on_links(sets, similarity):
        searched_ids.extend(row.doc_id for row in sets.collect())
        return original_links(sets, similarity)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    texts = [generate_text(rng, 200) for _ in range(10)]
    duplicates = enumerate([*texts, f"{texts[0]} again"], start=10)
    docs_df = documents(spark, enumerate(texts)).union(documents(spark, duplicates))
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "unused")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(10))
    assert sorted(searched_ids) == [0, 20]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns[:2] == ["doc_id", "piece"]
    assert packed_df.isEmpty()
