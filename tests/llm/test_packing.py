"""Tests for tokenization, chunking and packing against the tokenizer and a reference best-fit packer."""

import json
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from masthead.llm import packing, tokenizing
from masthead.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_best_fit(lengths, capacity):
    """Return the sorted remaining capacities of the sequences after best-fit packing."""
    remaining = []
    for length in lengths:
        space = min((space for space in remaining if space >= length), default=capacity)
        if space < capacity:
            remaining.remove(space)
        remaining.append(space - length)
    return sorted(remaining)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    monkeypatch.setattr(tokenizing, "WORDS_PER_CALL", 7)
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    fragments = [
        *"    \n\t\x0b\x1c\x00\x85\u00a0\u0301~'1.Σİ😀",
        "'s",
        "it",
        "The",
        "<|endoftext|>",
    ]
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for batch_size in (0, 1, 150, 150, 150):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=20)) for _ in range(batch_size)),
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_simple_word_fast_path_matches_tokenizer(vocabulary):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    text = " ".join(
        "".join(rng.choices(letters, k=n % 4)) + rng.choice(["", "", ".", "?", ".."])
        for n in range(40_000)
    )
    ids, _ = Encoder(vocabulary).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_vocabulary_version_changes_with_definition(vocabulary):
    modified_definition = json.dumps(
        json.loads(vocabulary.definition) | {"normalizer": None}
    )
    assert (
        Vocabulary(vocabulary.name, modified_definition).version != vocabulary.version
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_matches_reference_best_fit(capacity):
    rng = random.Random(capacity)
    remaining = defaultdict(lambda: capacity)
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    for length, (sequence_id, offset) in zip(
        lengths, packing.pack_best_fit(lengths, capacity)
    ):
        assert offset == capacity - remaining[sequence_id]
        remaining[sequence_id] -= length
    assert sorted(remaining.values()) == reference_best_fit(lengths, capacity)


def test_packed_sequences_round_trip_to_document_tokens(spark, vocabulary):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        *(generate_text(rng, 60 * n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append((doc_id, piece, ids[start : start + 4096].tobytes()))

    docs_df, unpacked = documents(spark, rows), []
    sequences = packing.pack_sequences(docs_df, vocabulary).collect()
    for _, ids, pieces in sequences:
        assert len(ids) == 4 * (pieces[-1].offset + pieces[-1].length) <= 4 * 4096
        unpacked += [
            (doc, piece, ids[4 * offset : 4 * (offset + n)])
            for offset, n, doc, piece in pieces
        ]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)
    lengths = sorted((len(ids) // 4 for _, _, ids in expected), reverse=True)
    assert len(sequences) == len(reference_best_fit(lengths, 4096))

    manifest = collect_rows(
        packing.build_packing_manifest(docs_df, vocabulary).drop(
            "sequence_id", "offset"
        )
    )
    expected_manifest = [
        (doc, n, 4096 * n, len(ids) // 4, zlib.crc32(ids)) for doc, n, ids in expected
    ]
    assert manifest == sorted(expected_manifest, key=repr)


def test_sharded_packing_has_no_overlaps_and_little_unused_capacity(spark):
    rng = random.Random(3)
    lengths = [rng.randint(1, 40) for _ in range(3000)]
    placements_df = packing.place_pieces(
        make_dataframe(spark, "length long", zip(lengths)), 100, 1000
    )
    sequence_lengths = defaultdict(int)
    for length, sequence_id, offset in placements_df.orderBy("offset").collect():
        assert offset == sequence_lengths[sequence_id] <= 100 - length
        sequence_lengths[sequence_id] += length
    assert sum(sequence_lengths.values()) == sum(lengths)
    assert len(sequence_lengths) <= sum(lengths) / 100 + 6
