"""Detect and redact personal data (PII) using base rules and weak supervision.

High-recall patterns generate candidates, and three labeling functions vote on each, based on its
format, gazetteers and the preceding context (``masthead.llm.pii_rules``). One scan aggregates the
votes over the corpus to train a classifier for each PII kind (``masthead.llm.weak_labels``).

Span detection and redaction are native column expressions, so a second scan does both inside the
JVM without a shuffle. Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions.arrays import let, prefix_scan
from masthead.llm.columns import indices
from masthead.llm.pii_rules import (
    BASE_RULES,
    PII_KINDS,
    TRIGGER_CHAR_PATTERN,
    CANDIDATE_RULES,
)
from masthead.llm.tables import read_table, repartition_if_small
from masthead.llm.weak_labels import VoteClassifier

# Maps each PII kind to its classifier.
SpanModel = Mapping[str, VoteClassifier]

# Prior accuracies of the format, gazetteer and context labeling functions.
DEFAULT_RELIABILITIES = (0.95, 0.75, 0.85)
MIN_SCORE = 0.7
CONTEXT_CHARACTERS = 48

_MAX_SHAPE_LENGTH = 32
_CHUNK_CHARACTERS = 1024
_CHUNK_PATTERN = f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit one classifier per PII kind on the candidate spans in the ``text`` column.

    If there are no candidates, the model weights votes by ``DEFAULT_RELIABILITIES``.
    """
    candidates = repartition_if_small(docs.select("text")).select(
        F.inline(_find_candidate_spans(F.col("text")))
    )
    counts = sorted(candidates.groupBy("kind", "votes", "shape").count().collect())
    return {
        pii_kind: VoteClassifier.fit(
            {
                (tuple(votes), shape): n
                for kind, votes, shape, n in counts
                if kind == pii_kind
            },
            DEFAULT_RELIABILITIES,
        )
        for pii_kind in PII_KINDS
    }


def find_pii_spans(
    text: Column, model: SpanModel, min_score: float = MIN_SCORE
) -> Column:
    """Find the PII spans in a text, sorted by start offset and then by ``PII_KINDS`` order.

    All base spans are retained, even where kinds overlap. A candidate is added if it scores at
    least ``min_score`` and is not contained in another span.

    Returns:
        An array of structs with ``kind``, ``start``, ``end``, ``is_base`` and ``score`` (1 for base
        spans). The array is empty for null text.
    """

    def to_sortable_span(span: Column, is_base: bool, score: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("negated_end"),
            F.lit(not is_base).alias("is_added"),
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]).alias("turn"),
            span["kind"].alias("kind"),
            score.alias("score"),
        )

    def drop_nested_candidates(spans: Column) -> Column:
        return let(
            prefix_scan(
                F.transform(spans, lambda span: -span["negated_end"]), F.greatest
            ),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: ~span["is_added"]
                | (-span["negated_end"] > max_ends[i]),
            ),
        )

    def to_keyed_output(span: Column) -> Column:
        fields = (
            span["kind"],
            span["start"],
            -span["negated_end"],
            ~span["is_added"],
            span["score"],
        )
        names = "kind", "start", "end", "is_base", "score"
        output_span = F.struct(
            *(field.alias(name) for field, name in zip(fields, names))
        )
        return F.struct(span["start"], span["turn"], output_span.alias("span"))

    base_spans = F.transform(
        _find_base_spans(text), lambda span: to_sortable_span(span, True, F.lit(1.0))
    )
    candidates = F.transform(
        _find_candidate_spans(text),
        lambda span: to_sortable_span(span, False, _score_candidate(span, model)),
    )
    accepted = F.concat(
        base_spans, F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    return F.sort_array(
        F.transform(
            let(F.sort_array(accepted), drop_nested_candidates), to_keyed_output
        )
    )["span"]


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span from ``find_pii_spans`` with a placeholder such as ``[email]``.

    Overlapping spans are merged into one placeholder of the first span's kind. Null stays null.
    """

    def replace_spans(pii_spans: Column, max_ends: Column, chunks: Column) -> Column:
        # Locating a code point requires a linear scan, so scan only the chunks covering the range.
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(offset / _CHUNK_CHARACTERS).cast("int")
                for offset in (start, end)
            )
            covering_chunks = F.transform(
                indices(first, last + 1), lambda i: F.get(chunks, i)
            )
            return F.substring(
                F.array_join(covering_chunks, ""),
                start % _CHUNK_CHARACTERS + 1,
                end - start,
            )

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", span["kind"])
            is_disjoint = span["start"] >= max_ends[i]
            return F.when(
                is_disjoint,
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(pii_spans, redact_segment), ""), suffix
        )

    def redact_if_needed(pii_spans: Column) -> Column:
        inputs = F.struct(
            prefix_scan(pii_spans["end"], F.greatest).alias("reach"),
            F.regexp_extract_all(text, F.lit(_CHUNK_PATTERN), 0).alias("chunks"),
        )
        redacted = let(
            inputs,
            lambda bound: replace_spans(pii_spans, bound["reach"], bound["chunks"]),
        )
        return F.when(F.size(pii_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and null IDs.

    If no ``model`` is given, one is fitted on ``docs``.
    """
    spans = find_pii_spans(F.col("text"), model or fit_span_model(docs))
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", spans.alias("spans")
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Redact PII in the ``text`` column, preserving all rows and columns of ``docs``."""
    spans = find_pii_spans(F.col("text"), model or fit_span_model(docs))
    return repartition_if_small(docs).withColumn(
        "text", redact_spans(F.col("text"), spans)
    )


def summarize_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Return base span counts, a base span hash and all spans for each document at ``location``."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(read_table(spark, location, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _find_base_spans(text: Column) -> Column:
    def is_valid(span: Column) -> Column:
        checks = {kind: rule.check(span["value"]) for kind, rule in BASE_RULES.items()}
        return _lookup_by_kind(span, checks)

    patterns = {kind: (rule.pattern, True) for kind, rule in BASE_RULES.items()}
    return F.filter(_find_matches(text, patterns), is_valid)


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans with their ``votes`` and ``shape`` (length and first separator)."""

    def label_candidate(span: Column) -> Column:
        value = span["value"]
        votes_by_kind = {
            kind: F.array(
                rule.form(value), rule.gazetteer(value), rule.context(span["before"])
            )
            for kind, rule in CANDIDATE_RULES.items()
        }
        votes = F.transform(
            _lookup_by_kind(span, votes_by_kind),
            lambda vote: F.coalesce(2 * vote.cast("int") - 1, F.lit(0)),
        )
        length = F.least(F.length(value), F.lit(_MAX_SHAPE_LENGTH))
        shape = F.concat(length, F.regexp_extract(value, "[ .:@()+-]", 0))
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*span_fields, votes.alias("votes"), shape.alias("shape"))

    patterns = {
        kind: (rule.pattern, rule.needs_mark) for kind, rule in CANDIDATE_RULES.items()
    }
    return F.transform(_find_matches(text, patterns), label_candidate)


def _score_candidate(candidate: Column, model: SpanModel) -> Column:
    votes = candidate["votes"]
    all_abstain = F.size(F.array_remove(votes, 0)) == 0

    def compute_logit(classifier: VoteClassifier) -> Column:
        shape_weights = F.create_map(
            *map(F.lit, chain(*classifier.shape_weights.items()))
        )
        shape_weight = shape_weights.cast("map<string, double>")[candidate["shape"]]
        fallback = F.coalesce(F.when(all_abstain, shape_weight), F.lit(0))
        return sum(
            (votes[i] * w for i, w in enumerate(classifier.vote_weights)), fallback
        )

    return 1 / (
        1
        + F.exp(
            -_lookup_by_kind(
                candidate, {kind: compute_logit(model[kind]) for kind in PII_KINDS}
            )
        )
    )


def _lookup_by_kind(span: Column, values: Mapping[str, Column]) -> Column:
    return reduce(
        lambda acc, kind: acc.when(span["kind"] == kind, values[kind]), values, F
    )


def _find_matches(text: Column, patterns: Mapping[str, tuple[str, bool]]) -> Column:
    """Return each match's ``kind``, ``start``, ``end``, ``value`` and left context (``before``).

    ``patterns`` maps each kind to its regex and whether it requires a trigger character. Spark does
    not return match offsets, so they are derived from the lengths of the matches and the gaps
    between them.
    """

    def match_patterns(has_trigger: Column) -> Column:
        return F.array(
            *(
                F.when(
                    has_trigger if needs_trigger else F.lit(True),
                    _split_on_pattern(text, kind, pattern),
                )
                for kind, (pattern, needs_trigger) in patterns.items()
            )
        )

    def to_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, add),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    matches["kind"].alias("kind"),
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                        "before"
                    ),
                ),
            ),
        )

    return F.flatten(
        F.transform(
            F.filter(
                let(text.rlike(TRIGGER_CHAR_PATTERN), match_patterns), F.isnotnull
            ),
            to_spans,
        )
    )


def _split_on_pattern(text: Column, kind: str, pattern: str) -> Column:
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    matches = F.struct(
        F.lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
    )
    return F.when(text.rlike(pattern), matches)
