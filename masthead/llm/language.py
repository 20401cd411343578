"""Identify the language of whole documents with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored transposed, so one entry holds the same bit position for every language.
A few lookups and a bitwise AND then find all languages that contain an n-gram.

A document's hits are counted per language. Filters with more bits set return more false positives,
so each count is corrected for its filter's false-positive rate before the counts are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masthead.llm.arrays import (
    hash_char_ngrams,
    reduce_segments,
    split_words,
    slice_text_batches,
)
from masthead.llm.tables import is_held_out, read_table, repartition_if_small, workspace
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize

UNDETERMINED = "und"

# A smaller filter would saturate and match nearly every n-gram.
MIN_FILTER_BITS = 1024

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class FilterSettings:
    """N-gram selection and sizing settings for the Bloom filters.

    Attributes:
        orders: The n-gram lengths.
        min_share: Minimum relative frequency of an n-gram within its language. This caps each
            filter at ``1 / min_share`` n-grams, regardless of corpus size.
        min_relative_share: Minimum ratio of that frequency to the n-gram's highest in any language.
            This keeps quotations and mislabelled texts from adding every n-gram to every filter.
        bits: Filter size in bits, a multiple of 8.
        hashes: Number of hash functions, each of which sets one bit per n-gram.
        max_model_bytes: Maximum combined size of the filters, since they are sent to every task.
            To stay within this limit, filters are shrunk; languages are never dropped.
    """

    orders: tuple[int, ...] = (2, 3, 4, 5)
    min_share: float = 4e-6
    min_relative_share: float = 0.5
    bits: int = 1 << 21
    hashes: int = 2
    max_model_bytes: int = 64 << 20

    def sized_for(self, num_languages: int) -> "FilterSettings":
        """Return a copy with ``bits`` capped so that all filters fit in ``max_model_bytes``."""
        max_bits = self.max_model_bytes // max(_count_slices(num_languages), 1) // 8 * 8
        if max_bits < MIN_FILTER_BITS:
            raise ValueError(
                f"{num_languages} languages need a greater max_model_bytes"
            )
        return replace(self, bits=min(self.bits, max_bits))


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training data size.

    ``slices[byte, position]`` packs the bit at that position for eight filters.
    """

    settings: FilterSettings
    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: tuple[float, ...]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and n-gram hit rate, corrected for false positives."""
        words = split_words(texts)
        ngrams, ngram_offsets = hash_char_ngrams(words.vocabulary, self.settings.orders)
        positions = _compute_bit_positions(ngrams, self.settings)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return reduce_segments(np.add, word_values[words.codes], words.bounds)

        totals = np.maximum(sum_per_text(np.diff(ngram_offsets)), 1)
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.full(len(texts), -np.inf)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        for i, (language, fp_rate) in enumerate(
            zip(self.languages, self.false_positive_rates)
        ):
            if i % 8 == 0:
                masks = np.bitwise_and.reduce(self.slices[i // 8].take(positions))
            is_hit = ((masks >> (i % 8)) & 1).astype(np.int64)
            hit_rates = (
                sum_per_text(reduce_segments(np.add, is_hit, ngram_offsets)) / totals
            )
            corrected = np.maximum((hit_rates - fp_rate) / max(1 - fp_rate, 1e-9), 0)
            is_better = (corrected > scores) & has_letter.to_numpy(zero_copy_only=False)
            predicted[is_better], scores[is_better] = language, corrected[is_better]
        return predicted, np.clip(scores, 0, 1)


def fit_languages(
    docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageBloomFilters:
    """Build the filters from n-gram counts over all rows of ``text`` with a non-null ``lang``.

    Raises:
        ValueError: The filters exceed ``max_model_bytes`` even at the minimum filter size.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for language in pc.unique(batch["lang"]):
                words = split_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                ngrams, offsets = hash_char_ngrams(words.vocabulary, settings.orders)
                encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                weights = np.repeat(np.bincount(words.codes), np.diff(offsets))
                freqs = np.bincount(encoded.indices, weights).astype(np.int64)
                languages = pa.repeat(language, len(freqs))
                yield pa.record_batch(
                    {"lang": languages, "gram": encoded.dictionary, "uses": freqs}
                )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(sized_settings.bits, bool)
        bits[
            _compute_bit_positions(
                ngrams["gram"].to_numpy().view(np.uint64), sized_settings
            )
        ] = True
        packed = [np.packbits(bits).tobytes()]
        return pa.table(
            {"lang": ngrams["lang"][:1], "total": ngrams["total"][:1], "bits": packed}
        )

    labelled = repartition_if_small(
        docs.filter(F.isnotnull("lang")).select("lang", "text")
    )
    with workspace(docs.sparkSession):
        counts = labelled.mapInArrow(count_ngrams, "lang string, gram long, uses long")
        counts = materialize(
            counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = materialize(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
        sized_settings = settings.sized_for(totals.count())

        share = F.col("uses") / F.col("total")
        threshold = (
            F.max(share).over(Window.partitionBy("gram")) * settings.min_relative_share
        )
        selected_ngrams = (
            join_lookup(counts, totals, ["lang"], "inner")
            .filter(share >= settings.min_share)
            .withColumn("rivals", threshold)
            .filter(share >= F.col("rivals"))
        )
        schema = "lang string, total long, bits binary"
        filters = selected_ngrams.groupBy("lang").applyInArrow(build_filter, schema)
        rows = sorted(filters.collect(), key=lambda row: (-row.total, row.lang))

    slices = np.zeros((_count_slices(len(rows)), sized_settings.bits), np.uint8)
    fp_rates = []
    for i, row in enumerate(rows):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        slices[i // 8] |= bits << (i % 8)
        fp_rates.append(float(bits.mean() ** settings.hashes))
    return LanguageBloomFilters(
        sized_settings, tuple(row.lang for row in rows), slices, tuple(fp_rates)
    )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Predict the language of every row's ``text``, even if its ``doc_id`` is duplicated or null.

    Returns:
        ``doc_id``, ``lang_pred`` and its ``score`` from 0 to 1. A tie goes to the language with
        more training text. The language is ``und``, with score 0, if the text is null or has no
        letters, or if the model has no languages.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            languages, scores = filters.identify(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], languages, scores], names=output_cols
            )

    output_cols = ["doc_id", "lang_pred", "score"]
    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def identify_document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict the language of every document at ``location``, training on all but the holdout."""
    docs = read_table(spark, location, "documents")
    held_out = is_held_out(F.col("doc_id"))
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count_slices(num_languages: int) -> int:
    return -(-num_languages // 8)


def _compute_bit_positions(ngrams: np.ndarray, settings: FilterSettings) -> np.ndarray:
    """Return one row of bit positions per hash function.

    Uses double hashing on the two 32-bit halves of each n-gram hash.
    """
    low = ngrams.astype(np.uint32)
    high = (ngrams >> np.uint64(32)).astype(np.uint32)
    hash_indices = np.arange(settings.hashes, dtype=np.uint32)[:, None]
    return (low + hash_indices * high) % np.uint32(settings.bits)
