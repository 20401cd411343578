"""Tests for RNN gradients and toxicity scoring on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pytest

from masthead.llm import recurrent, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = recurrent.init_weights(3, 4, rng)
    token_mask = np.arange(6)[:, None] < [6, 1, 4]
    windows = rng.normal(size=(6, 3, 3)) * token_mask[..., None]
    return (
        {name: values.astype(float) for name, values in weights.items()},
        windows,
        token_mask,
    )


def test_gradients_match_finite_differences(network):
    (weights, windows, _), d_logits = network, np.array([1.0, -2.0, 0.5])
    gradients, d_windows = recurrent.backward(
        weights, recurrent.forward(*network), d_logits
    )
    pairs = [
        (windows, d_windows),
        *((weights[name], gradients[name]) for name in weights),
    ]
    for values, gradient in pairs:
        for index in np.ndindex(values.shape):
            baseline = recurrent.forward(*network).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                recurrent.forward(*network).logits @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_padding_does_not_affect_logits(network):
    weights, windows, token_mask = network
    unpadded = recurrent.forward(weights, windows[:4, 2:], token_mask[:4, 2:])
    assert recurrent.forward(*network).logits[2] == pytest.approx(unpadded.logits[0])


def generate_toxic_text(rng, length, suffixes):
    tokens = generate_text(rng, length).split()
    for _ in range(3):
        tokens[rng.randrange(length)] = "grubwix" + rng.choice(suffixes)
    return " ".join(tokens)


def test_detects_unseen_insult_variants_at_any_position(spark):
    rng = random.Random(2)
    texts = [generate_toxic_text(rng, 80, "abcdefgh") for _ in range(50)]
    texts += (
        [texts[0]] * 50 + [generate_text(rng, 80) for _ in range(200)] + EDGE_CASE_TEXTS
    )
    labels = [(n, int(n < 100)) for n in range(len(texts))] + [
        (0, 0),
        (200, None),
        (-1, 1),
    ]
    model = toxicity.fit_toxicity(
        documents(spark, enumerate(texts)), make_dataframe(spark, LABEL_SCHEMA, labels)
    )

    long_text = generate_text(rng, 20_000)
    toxic = [generate_toxic_text(rng, 60, "xy") for _ in range(30)]
    toxic.append(f"{long_text} GRUBWIXED, grubwixy grubwixes!")
    clean = [
        long_text,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 5 * n) for n in range(60)),
    ]
    rows = [(1, text) for text in toxic] + [(None, text) for text in clean]
    scored_rows = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        (row.score >= toxicity.TOXICITY_THRESHOLD) == (row.doc_id == 1)
        for row in scored_rows
    )
    assert max(row.worst_word for row in scored_rows if row.doc_id) > 20_000 - 32


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_falls_back_to_base_rate_without_both_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.fit_toxicity(docs_df, make_dataframe(spark, LABEL_SCHEMA, labels))
    scores = dict(
        collect_rows(toxicity.score_toxicity(docs_df, model), "doc_id", "score")
    )
    assert scores == pytest.approx({1: score, 2: 0}, abs=1e-5)
    assert toxicity.score_toxicity(docs_df.limit(0), model).isEmpty()


def test_held_out_f1_on_sample_data(spark, data_folder):
    data_dir = data_folder / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = toxicity.document_toxicity(spark, str(data_dir))
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    predicted, toxic = np.array(collect_rows(held_out_df, "predicted", "toxic")).T
    assert 2 * (predicted & toxic).sum() / (predicted.sum() + toxic.sum()) > 0.85
