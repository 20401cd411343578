"""Tests that incremental token totals match a full recount, including after replays and failures."""

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tokenizers import Tokenizer

from masthead import LoadRefused, TableStore
from masthead.llm.token_counts import TokenLedger, count_tokens
from masthead.llm.tokenizing import Vocabulary
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_arrow_table, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def reference_token_totals(rows, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    totals = defaultdict(int)
    for _, text, lang, source in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        totals[source, lang] += np.array([1, len((text or "").encode()), len(tokens)])
    return [(*key, vocabulary.version, *sums.tolist()) for key, sums in totals.items()]


def test_totals_match_recount_after_inserts_updates_and_deletes(
    spark, ledger, vocabulary
):
    def compute_counts(batch_rows, vocab=vocabulary):
        return count_tokens(documents(spark, batch_rows), vocab)

    rng = random.Random(1)
    cased_definition = json.loads(vocabulary.definition) | {"normalizer": None}
    cased_vocab = Vocabulary("cased", json.dumps(cased_definition))
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, n).title() for n in range(40))]
    rows = [
        (n, text, ["aa", None][n % 2], ["x", "y", None][n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [rows[-1], (None, "no id", "aa", "x")]
    deleted = [(100, "the only one of its source", "aa", "z")]
    updated = [
        (doc_id, f"{text} more", "bb", source) for doc_id, text, _, source in rows[:10]
    ]

    assert ledger.commit("empty", inserted=compute_counts([]))
    assert ledger.totals().isEmpty()
    assert ledger.commit("load", inserted=compute_counts(rows + deleted))
    assert ledger.commit(
        "edit",
        deleted=compute_counts(deleted),
        revised=(compute_counts(rows[:10]), compute_counts(updated)),
    )
    assert not ledger.commit("load", inserted=compute_counts(rows + deleted))
    assert ledger.commit(
        "recount",
        revised=(compute_counts(rows[10:20]), compute_counts(rows[10:20], cased_vocab)),
    )
    expected = reference_token_totals(
        updated + rows[20:], vocabulary
    ) + reference_token_totals(rows[10:20], cased_vocab)
    assert collect_rows(ledger.totals()) == sorted(expected, key=repr)


def test_failed_or_invalid_batch_leaves_totals_unchanged(
    spark, ledger, vocabulary, monkeypatch
):
    def fail_commit(*args, **kwargs):
        raise OSError("machine lost")

    rows = [(1, "two words", "aa", "x")]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    with pytest.raises(LoadRefused, match="would leave"):
        ledger.commit("first", deleted=counts_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "_commit", fail_commit)
        ledger.commit("first", inserted=counts_df)
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", inserted=counts_df)
    assert collect_rows(ledger.totals()) == reference_token_totals(rows, vocabulary)


def test_stream_counts_batch_exactly_once_after_post_commit_failure(
    spark, ledger, vocabulary, tmp_path, monkeypatch
):
    def write_batch(subdir, name, rows):
        (tmp_path / subdir).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(DOCUMENT_SCHEMA, rows),
            tmp_path / subdir / f"{name}.parquet",
        )

    def stream_token_counts(subdir):
        docs_df = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(
            str(tmp_path / subdir)
        )
        return count_tokens(docs_df, vocabulary)

    def process_available_files():
        writer = ledger.follow(
            "crawl",
            inserted=stream_token_counts("new"),
            deleted=stream_token_counts("gone"),
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def commit_then_fail(*args, commit=TableStore._commit, **kwargs):
        commit(*args, **kwargs)
        raise OSError("machine lost")

    rows = [
        (n, text, "aa", ["x", None][n % 2]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_batch("new", "first", rows[:4])
    write_batch("gone", "first", [])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(TableStore, "_commit", commit_then_fail)
        process_available_files()
    assert collect_rows(ledger.totals()) == sorted(
        reference_token_totals(rows[:4], vocabulary), key=repr
    )

    write_batch("new", "second", rows[4:])
    write_batch("gone", "second", rows[3:4])
    process_available_files()
    assert collect_rows(ledger.totals()) == sorted(
        reference_token_totals(rows[:3] + rows[4:], vocabulary), key=repr
    )
