"""Near-duplicate text detection using MinHash LSH, which avoids an all-pairs comparison."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masthead.functions.text import grams
from masthead.operators.frames import filter_without_pushdown
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize

# Pickle this module by value so executors can run the sketch UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two texts of similarity s share a bucket with probability 1 - (1 - s^8)^26: 99.2% at s = 0.8.
BANDS = 26
HASHES_PER_BAND = 8

# Buckets with more texts than this are split before candidate pairs are generated.
CROWDED_BUCKET = 64

# Tolerance so floating-point error does not exclude a ratio that is exactly at a threshold.
_EPSILON = 1e-9

_SKETCH_SCHEMA = (
    "struct<size: int, bits_low: bigint, bits_high: bigint, buckets: array<bigint>>"
)


def find_similar_pairs(
    texts: DataFrame, column: str, ngram_size: int, threshold: float
) -> DataFrame:
    """Find pairs of distinct texts whose n-gram Jaccard similarity is at least ``threshold``.

    MinHash LSH generates candidates and is tuned for thresholds of 0.8 or higher. It is the only
    step that can produce false negatives. Shared boilerplate creates oversized buckets, which are
    split by prefix filtering without losing any qualifying pair. Candidates are pruned with a
    cheap upper bound before their exact similarity is computed.

    Returns:
        ``text_a`` and ``text_b``, in code point order, and their ``similarity``.
    """
    ngram_hashes = F.transform(
        grams(F.col("text"), ngram_size), lambda ngram: F.xxhash64(ngram)
    )
    distinct_texts = texts.select(F.col(column).alias("text")).distinct()
    texts = materialize(
        filter_without_pushdown(distinct_texts, F.length("text") >= ngram_size)
        .withColumn(
            "sketch", F.arrow_udf(_compute_sketches, _SKETCH_SCHEMA)(ngram_hashes)
        )
        .select(F.xxhash64("text").alias("id"), "text", "sketch.*")
    )
    members = _split_oversized_buckets(
        _find_shared_buckets(texts), texts, ngram_hashes, threshold
    )
    pairs = materialize(_find_candidate_pairs(members, threshold))

    for side in ("a", "b"):
        text_lookup = texts.select("id", "text", "size").toDF(
            f"id_{side}", side, f"size_{side}"
        )
        pairs = join_lookup(pairs, text_lookup, [f"id_{side}"], "inner")
    ngrams_a = grams(F.col("a"), ngram_size)
    ngrams_b = grams(F.col("b"), ngram_size)
    intersection_size = F.array_size(F.array_intersect(ngrams_a, ngrams_b))
    scored_pairs = pairs.select(
        F.least("a", "b").alias("text_a"),
        F.greatest("a", "b").alias("text_b"),
        (
            intersection_size / (F.col("size_a") + F.col("size_b") - intersection_size)
        ).alias("similarity"),
    )
    return filter_without_pushdown(scored_pairs, F.col("similarity") >= threshold)


def _compute_sketches(ngram_hashes: pa.Array) -> pa.Array:
    """Sketch each non-empty list of n-gram hashes: size, 128 parity bits and a bucket per band."""
    sizes = ngram_hashes.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    hashes = ngram_hashes.flatten().to_numpy()

    bits = np.left_shift(1, hashes & 63)
    is_high = hashes < 0
    parities = [
        np.bitwise_xor.reduceat(bits * mask, starts) for mask in (~is_high, is_high)
    ]

    # Multiplying by an odd number, with overflow, permutes the 64-bit hash space.
    multipliers = (
        np.random.default_rng(0).integers(1 << 63, size=(BANDS, HASHES_PER_BAND)) | 1
    )
    band_hashes = [
        sum(np.minimum.reduceat(hashes * multiplier, starts) for multiplier in band)
        for band in multipliers
    ]
    offsets = np.arange(len(sizes) + 1) * BANDS
    buckets = pa.ListArray.from_arrays(offsets, np.stack(band_hashes, axis=1).ravel())
    return pa.StructArray.from_arrays(
        [sizes, *parities, buckets], names=["size", "bits_low", "bits_high", "buckets"]
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return one row per text and bucket, excluding buckets that contain a single text."""
    members = texts.withColumn("bucket", F.explode("buckets")).drop("text", "buckets")
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_buckets = bucket_sizes.select(
        "bucket", (F.col("count") > CROWDED_BUCKET).alias("crowded")
    )
    return materialize(
        join_lookup(members, materialize(shared_buckets), ["bucket"], "inner")
    )


def _split_oversized_buckets(
    members: DataFrame, texts: DataFrame, ngram_hashes: Column, threshold: float
) -> DataFrame:
    """Split oversized buckets by prefix filtering, creating one sub-bucket per rare n-gram.

    A text with k n-grams shares at least ``threshold * k`` with any match. Their rarest shared
    n-gram is therefore among the ``k - threshold * k + 1`` rarest of each, so both land in its
    sub-bucket. The smaller text shares an even larger fraction of its n-grams, so it only needs to
    probe with a shorter prefix, flagged by ``leads``.
    """
    oversized = members.filter("crowded")
    members = members.withColumn("leads", F.lit(True))
    if oversized.isEmpty():
        return members
    affected_texts = texts.join(oversized.select("id").distinct(), "id", "left_semi")
    ngrams = materialize(
        affected_texts.select("id", "size", F.explode(ngram_hashes).alias("gram"))
    )
    frequencies = materialize(ngrams.groupBy("gram").count())
    rarity_rank = (
        F.row_number().over(Window.partitionBy("id").orderBy("count", "gram")) - 1
    )
    prefix_ngrams = (
        join_lookup(ngrams, frequencies, ["gram"], "inner")
        .withColumn("share_left", (F.col("size") - rarity_rank) / F.col("size"))
        .filter(F.col("share_left") >= threshold)
        .withColumn(
            "leads", F.col("share_left") >= 2 * threshold / (1 + threshold) - _EPSILON
        )
        .select("id", "gram", "leads")
    )
    rebucketed = oversized.join(prefix_ngrams, "id").withColumn(
        "bucket", F.xxhash64("bucket", "gram")
    )
    return members.filter(~F.col("crowded")).unionByName(
        materialize(rebucketed.drop("gram"))
    )


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return ID pairs that share a bucket and whose similarity upper bound meets ``threshold``.

    Each n-gram flips one parity bit, so the Hamming distance between two texts' parity bits is a
    lower bound on the number of n-grams in which they differ.
    """
    size_a, size_b = F.col("a.size"), F.col("b.size")
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{bits_col}").bitwiseXOR(F.col(f"b.{bits_col}")))
        for bits_col in ("bits_low", "bits_high")
    )
    min_distance = F.greatest(hamming_distance, F.abs(size_a - size_b))
    max_similarity = (size_a + size_b - min_distance) / (size_a + size_b + min_distance)
    a_is_smaller = (size_a < size_b) | (
        (size_a == size_b) & (F.col("a.id") < F.col("b.id"))
    )
    return (
        members.filter("leads")
        .alias("a")
        .join(members.alias("b"), "bucket")
        .filter(a_is_smaller & (max_similarity >= threshold))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
