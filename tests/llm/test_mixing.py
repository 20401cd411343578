"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest

from masthead.llm import mixing
from tests.llm.corpus import documents
from tests.support import collect_rows


def make_sized_document(doc_id, size, source):
    return doc_id, None if size is None else "w " * size, None, source


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights are 5, 2, 1, 5, 2. "B" and "é" are capped first, "a" only after redistribution.
    rows = [
        make_sized_document(1, 10, "B"),
        make_sized_document(2, 60, "a"),
        make_sized_document(3, 630, "b"),
        make_sized_document(4, None, "é"),
    ]
    rows += [
        make_sized_document(None, 100, None),
        make_sized_document(5, 100, None),
        make_sized_document(5, 100, None),
    ]
    docs = documents(spark, rows)
    plan = mixing.plan_mix(docs, mixing.weight_round_robin())
    expected_targets = {"B": 30, "a": 180, "b": 790 / 3, "é": 0, None: 1580 / 3}
    assert dict(collect_rows(plan, "source", "target")) == pytest.approx(
        expected_targets
    )
    assert {(1, 10, 30), (2, 60, 180), (4, 0, 0)} < set(
        collect_rows(plan, "doc_id", "size", "taken")
    )

    mixed = mixing.apply_mix(docs, plan)
    copies_by_id = dict(collect_rows(plan, "doc_id", "copies"))
    assert mixed.columns == docs.columns
    assert collect_rows(mixed) == [
        row for row in collect_rows(docs) for _ in range(copies_by_id[row[0]])
    ]


def test_sampled_size_per_source_is_within_tolerance_of_target(spark, no_broadcast):
    rng = random.Random(1)
    sources = rng.choices(["hot", "x", "y", "unweighted"], [6, 2, 1, 1], k=3000)
    docs = documents(
        spark,
        [make_sized_document(n, rng.randrange(200), s) for n, s in enumerate(sources)],
    )
    weight_fn = mixing.weight_by_name({"hot": 1, "x": 2.5, "y": 1})
    plan = mixing.plan_mix(docs, weight_fn, share=0.9)
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)

    assert Counter(
        {source: len(rows) for source, rows in rows_by_source.items()}
    ) == Counter(sources)
    for rows in rows_by_source.values():
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 1.5 * 200
    assert collect_rows(
        mixing.plan_mix(docs.repartition(3), weight_fn, share=0.9)
    ) == collect_rows(plan)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        mixing.weight_by_name({"a": -1})
