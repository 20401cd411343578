"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from masthead.llm import pii
from masthead.llm.weak_labels import VoteClassifier, estimate_reliabilities
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_arrow_table, get_physical_plan, collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

REDACTION_CASES = {
    "a.b@c.example_x@y.example, 😀 bob [at] gmail [dot] com": "[email][email], 😀 [email]",
    "+1 (269) 555-0196 4111111111111111 and": "[phone] [card] and",
    "from 192.0.2.42 4111111111111111.": "from [ip].",
    "from 192.0.2.43 4111111111111111.": "from [ip] [card].",
    "(415) 555-0171 or tel: 0301234567": "[phone] or tel: [phone]",
    "SSN 536-22-1234; DE89 3704 0044 0532 0130 00 at fe80::1ff:fe23": "SSN [ssn]; [iban] at [ip]",
    "Dr. Quill met John Tidewater.": "Dr. [name] met [name].",
}
PII_FREE_TEXTS = [
    "John Street, 2024-03-09 12:30:45, 1914-1918, 1 000 000 people, 3.14159265358979",
    "order 4111111111111112, version 1.2.3.400, ISBN 978-3-16-148410-0, sample 000-12-3456",
    "Licensed under the Apache License, Version 2.0. See std::vector and a@b.",
]


def test_base_spans_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@....  -+()a_é😀\n",
        "0",
        "00",
        "1",
        "25",
        "255",
        "256",
        "+49 30",
        "4111 1111 ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [".".join(rng.choices(fragments[-8:-2], k=9)) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS[:-1], *REDACTION_CASES, *PII_FREE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no@id.example")]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "documents.parquet"
    )

    expected, spans_by_doc = [], {}
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, pii_type, match.end())
            for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        spans_by_doc[doc_id] = [
            f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
        ]
        counts = Counter(span[2] for span in spans)
        digest = hashlib.sha256(",".join(spans_by_doc[doc_id]).encode()).hexdigest()
        expected.append(
            (doc_id, *(counts[pii_type] for pii_type in REFERENCE_RULES), digest)
        )
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3, 4))

    actual = collect_rows(pii.summarize_personal_data(spark, str(tmp_path)))
    assert [row[:-1] for row in actual] == sorted(expected, key=repr)
    assert all(set(spans_by_doc[row[0]]) <= set(row[-1].split(",")) for row in actual)


def test_redacts_pii_and_preserves_other_text(spark):
    filler = generate_text(random.Random(2), 700, "cc")
    unchanged = [*PII_FREE_TEXTS, *EDGE_CASE_TEXTS, "1 " * 100_000, "a." * 50_000]
    cases = REDACTION_CASES | {text: text for text in unchanged}
    cases[f"{filler} a@b.example " * 20] = f"{filler} [email] " * 20
    cases["10.0.0.1, " * 5000] = "[ip], " * 5000
    redacted_df = pii.redact_personal_data(documents(spark, enumerate(cases)))
    assert collect_rows(redacted_df) == collect_rows(
        documents(spark, enumerate(cases.values()))
    )
    assert not re.search("Python|Arrow|Exchange hash", get_physical_plan(redacted_df))


def test_estimates_reliabilities_from_labeler_agreement():
    rng = random.Random(3)
    true_reliabilities = (0.65, 0.95, 0.8)

    def sample_votes(label):
        votes = (
            label if rng.random() < reliability else -label
            for reliability in true_reliabilities
        )
        return tuple(vote * (rng.random() < 0.7) for vote in votes)

    counts = Counter(sample_votes(rng.choice([1, -1])) for _ in range(30_000))
    assert estimate_reliabilities(counts, (0.9, 0.7, 0.7)) == pytest.approx(
        true_reliabilities, abs=0.025
    )


def test_classifier_learns_shape_features_unused_by_labelers():
    pattern_counts = {
        ((1, 0, 1), "good"): 500,
        ((-1, 0, -1), "bad"): 500,
        ((0, 0, 0), "unseen"): 500,
    }
    weights = VoteClassifier.fit(
        pattern_counts, pii.DEFAULT_RELIABILITIES
    ).shape_weights
    assert weights["good"] > 2 > -2 > weights["bad"]
    assert "unseen" not in weights
