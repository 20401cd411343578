"""Filter out documents whose character or word distribution is an outlier for their language.

Each document gets two histograms: one over character classes, and one over its language's most
frequent words plus an out-of-vocabulary bin. For ordinary prose on any topic, both are close to
the language's reference; for menus, keyword lists, all-caps text and markup they are not. The
metric is the base-2 Jensen-Shannon distance, which ranges from 0 to 1.

The texts are scanned up to three times, and all work stays in the JVM. They are shuffled at most
once, and only if the hashes of duplicated texts are too numerous to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masthead.functions.arrays import let
from masthead.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    indices,
    null_to_empty,
    total,
    extract_words,
)
from masthead.llm.tables import read_table, repartition_if_small, workspace
from masthead.operators.skew import join_lookup, prefilter_by_keys
from masthead.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# A character counts in the first matching class, or in a final catch-all bin. A run of digits
# counts once regardless of length, so one long number cannot cause a short text to be rejected.
CHARACTER_CLASSES = {
    "small_letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "numbers": r"\p{N}",
    "blanks": WHITESPACE_PATTERN,
    "capitals": r"\p{L}",
    "symbols": r"[#*$%&|<>]",
    "punctuation": r"\p{P}",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for comparing a document's histograms with the reference histograms.

    Attributes:
        common_words: Number of most frequent words per language that get their own bin.
        max_char_distance: Maximum distance for the character class histogram.
        max_word_distance: Maximum distance for the word histogram.
        noise_allowance: Tolerance for sampling noise in short texts. Each threshold is relaxed by
            this multiple of the divergence expected by chance at the text's word count.
        min_chars: Texts with fewer characters skip the character check.
        min_words: Texts with fewer words skip the word check.
        min_reference_docs: A reference needs this many distinct texts that pass the base rules.
    """

    common_words: int = 16
    max_char_distance: float = 0.15
    max_word_distance: float = 0.27
    noise_allowance: float = 1.0
    min_chars: int = 50
    min_words: int = 30
    min_reference_docs: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every document and flag whether to keep it.

    Reference histograms are built from the corpus itself. Each distinct text counts once in the
    references and vocabularies, so heavily duplicated low-quality text cannot bias them.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``lang``. Every row is evaluated, including
            duplicates and null IDs. Null text is treated as empty. A null language is inferred as
            the corpus language whose common words occur most often in the text; ties go to the
            greatest label. If none occur, or if a language has too few texts for a reference, only
            the character histogram is checked, against the corpus-wide reference.
        rules: Distance thresholds and minimum sample sizes.

    Returns:
        One row per input row with ``doc_id``; the counts ``n_words``, ``word_chars``,
        ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
        ``n_repeat_words`` (words in repeated 5-grams); ``base_failed`` (fewer than 10 words, or
        over 20% repeated); ``kept``; ``char_distance`` and ``word_distance`` (null if the check is
        skipped); and ``content_hash`` (a hash of the text and language).
    """
    docs = repartition_if_small(docs.select("doc_id", "text", "lang"))
    with workspace(docs.sparkSession) as persist:
        vocabularies = _build_vocabularies(docs, rules.common_words)
        profiles = persist(
            _build_text_profiles(
                docs, vocabularies, _infer_languages(docs, vocabularies)
            )
        )
        references = persist(_build_reference_histograms(profiles, rules))

    metrics = join_lookup(profiles, references, ["language"]).withColumns(
        {
            "char_distance": _distance_to_reference(
                "char_counts", "usual_chars", rules.min_chars
            ),
            "word_distance": _distance_to_reference(
                "word_counts", "usual_words", rules.min_words
            ),
        }
    )

    def is_within_threshold(
        distance_col: str, counts_col: str, threshold: float
    ) -> Column:
        sampling_noise = F.try_divide(
            F.size(counts_col) - 1, 8 * math.log(2) * F.col("n_words")
        )
        adjusted_threshold = F.sqrt(
            threshold**2 + rules.noise_allowance * sampling_noise
        )
        return F.coalesce(F.col(distance_col) <= adjusted_threshold, F.lit(True))

    passes_checks = (
        ~F.col("base_failed")
        & is_within_threshold("char_distance", "char_counts", rules.max_char_distance)
        & is_within_threshold("word_distance", "word_counts", rules.max_word_distance)
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            passes_checks.alias("kept"),
            "char_distance",
            "word_distance",
            "content_hash",
        ),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected = evaluate_quality(docs, rules).filter(~F.col("kept"))
    rejected = rejected.select(F.struct("doc_id", "content_hash").alias("row"))
    join_key = F.struct(docs["doc_id"], _content_hash(docs).alias("content_hash"))
    return docs.join(rejected, join_key == rejected["row"], "left_anti")


def evaluate_corpus_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return the quality metrics and ``kept`` flag for every document at ``location``."""
    return evaluate_quality(read_table(spark, location, "documents")).drop(
        "content_hash"
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance between two equal-length histograms, or null if either has no counts."""

    def normalize(counts: Column) -> Column:
        return let(
            total(counts, "double"),
            lambda n: F.transform(counts, lambda c: F.try_divide(c, n)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(total(terms, "double")) / 2)


def _distance_to_reference(
    counts_col: str, reference_col: str, min_length: int
) -> Column:
    is_long_enough = total(F.col(counts_col)) >= min_length
    return F.when(
        is_long_enough, jensen_shannon_distance(F.col(counts_col), F.col(reference_col))
    )


def _content_hash(docs: DataFrame) -> Column:
    return F.xxhash64(null_to_empty(docs["text"]), docs["lang"])


def _build_vocabularies(docs: DataFrame, vocab_size: int) -> DataFrame:
    """Return the most frequent words (``common``) per ``lang``, counted over distinct texts."""
    texts = docs.filter(F.isnotnull("lang")).select(
        "lang", "text", _content_hash(docs).alias("content_hash")
    )
    duplicate_counts = materialize(
        texts.groupBy("content_hash").count().filter(F.col("count") > 1)
    )
    # The weights of a text's duplicates sum to one, so totals are integers up to rounding error.
    weight = 1 / F.coalesce("count", F.lit(1))
    word_counts = (
        join_lookup(texts, duplicate_counts, ["content_hash"])
        .select("lang", weight.alias("weight"), "text")
        .select("lang", "weight", F.explode(extract_words("text")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.rint(F.sum("weight")).cast("long").alias("count"))
    )
    # Spark applies the top-k limit within each task before shuffling for the window.
    frequency = F.when(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    ranked = word_counts.withColumn("uses", frequency).withColumn("rank", rank)
    return materialize(
        ranked.filter(F.col("rank") <= vocab_size)
        .groupBy("lang")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("uses") > 0, F.col("word")))
            ).alias("common")
        )
    )


def _infer_languages(docs: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Infer the language of each unlabeled text, keyed by ``content_hash``.

    ``guess`` holds the language and word histogram with the most vocabulary hits. A text is joined
    only to languages whose common words it contains, and is omitted if there are none.
    """
    vocab_words = vocabularies.select(
        "lang",
        F.size("common").alias("bins"),
        F.posexplode("common").alias("bin", "word"),
    )
    words = docs.filter(F.isnull("lang")).select(
        _content_hash(docs).alias("content_hash"),
        F.posexplode(extract_words("text")).alias("position", "word"),
    )
    # Count distinct positions so that duplicate texts do not inflate the counts.
    word_counts = (
        prefilter_by_keys(words, vocab_words, ["word"])
        .groupBy("content_hash", "word")
        .agg(F.count_distinct("position").alias("uses"))
    )
    sparse_counts = F.map_from_entries(F.collect_list(F.struct("bin", "uses")))
    matches = (
        word_counts.join(vocab_words, "word")
        .groupBy("content_hash", "lang", "bins")
        .agg(F.sum("uses").alias("hits"), sparse_counts.alias("found"))
    )
    bins = indices(F.lit(0), F.col("bins"))
    dense_counts = F.transform(bins, lambda i: F.coalesce(F.col("found")[i], F.lit(0)))
    histogram = F.struct("hits", "lang", dense_counts.alias("counts"))
    return materialize(
        matches.groupBy("content_hash").agg(F.max(histogram).alias("guess"))
    )


def _build_text_profiles(
    docs: DataFrame, vocabularies: DataFrame, inferred_languages: DataFrame
) -> DataFrame:
    """Compute the base counts and the character and word histograms for each text."""
    texts = docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        "lang",
        _content_hash(docs).alias("content_hash"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_stats = materialize(
        join_lookup(texts, vocabularies, ["lang"])
        .withColumn("words", extract_words("text"))
        .select(
            "doc_id",
            "content_hash",
            F.length("text").cast("long").alias("n_chars"),
            F.size("words").cast("long").alias("n_words"),
            let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            let(F.col("words"), _count_repeated_words).alias("n_repeat_words"),
            _count_character_classes(F.col("text"), list(CHARACTER_CLASSES)).alias(
                "char_counts"
            ),
            let(F.col("words"), _build_word_histogram).alias("own"),
        )
    )
    profiles = join_lookup(text_stats, inferred_languages, ["content_hash"]).withColumn(
        "best", F.coalesce("guess", "own")
    )
    char_counts = {
        name: F.col("char_counts")[i] for i, name in enumerate(CHARACTER_CLASSES)
    }
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    is_repetitive = 100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    derived_cols = {
        "word_chars": F.col("n_chars") - char_counts["blanks"],
        "n_symbols": char_counts["symbols"].cast("long"),
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "language": F.struct("best.lang"),
        "word_counts": F.array_prepend("best.counts", n_words - F.col("best.hits")),
    }
    return profiles.withColumns(derived_cols).drop("guess", "own", "best")


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_character_classes(text: Column, classes: list[str]) -> Column:
    """Count each class by removing its matches, so later classes scan only the remaining text."""
    if not classes:
        return F.array(F.length(text))
    name, *remaining_classes = classes
    pattern = f"{CHARACTER_CLASSES[name]}+"

    def build_counts(remaining_text: Column) -> Column:
        n_removed = F.length(text) - F.length(remaining_text)
        class_count = (
            F.regexp_count(text, F.lit(pattern)) if name == "numbers" else n_removed
        )
        return F.array_prepend(
            _count_character_classes(remaining_text, remaining_classes), class_count
        )

    return let(F.regexp_replace(text, pattern, ""), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing text only for n-grams whose hashes match."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        packed_hashes = F.transform(
            hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 32) + start
        )
        candidates = _find_duplicates_by_key(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        )
        ngrams = F.transform(
            candidates, lambda packed: build_ngram(packed.bitwiseAND(2**31 - 1))
        )
        repeated = _find_duplicates_by_key(ngrams, lambda ngram: ngram["text"])
        exact_count = let(F.sort_array(repeated["start"]), count_covered_words)
        return F.when(_count_duplicates(hashes) > 0, exact_count).otherwise(0)

    return let(
        _extend_window_hashes(F.transform(words, lambda word: F.xxhash64(word))),
        count_from_hashes,
    )


def _extend_window_hashes(hashes: Column, width: int = 1) -> Column:
    """Extend n-gram hashes from ``width`` to ``REPEAT_WINDOW`` words, at most doubling per step."""
    if width == REPEAT_WINDOW:
        return hashes
    step = min(width, REPEAT_WINDOW - width)

    def combine_hashes(ngram_hashes: Column) -> Column:
        count = F.greatest(F.size(ngram_hashes) - step, F.lit(0))
        prefixes = F.slice(ngram_hashes, 1, count)
        suffixes = F.slice(ngram_hashes, step + 1, count)
        return F.zip_with(
            prefixes, suffixes, lambda a, b: F.shiftleft(a, width).bitwiseXOR(b)
        )

    return _extend_window_hashes(let(hashes, combine_hashes), width + step)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Sorting the items must order them by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _build_word_histogram(words: Column) -> Column:
    """Count the ``common`` words of the row's ``lang``. All fields are null if ``lang`` is null."""
    vocab_indices = let(
        F.array_join("common", ","),
        lambda vocab_csv: F.transform(
            words, lambda word: F.find_in_set(word, vocab_csv)
        ),
    )
    counts = let(
        F.array_remove(vocab_indices, 0),
        lambda hits: F.transform(
            "common",
            lambda _, i: (F.size(hits) - F.size(F.array_remove(hits, i + 1))).cast(
                "long"
            ),
        ),
    )
    return let(
        counts,
        lambda bin_counts: F.struct(
            total(bin_counts).alias("hits"), "lang", bin_counts.alias("counts")
        ),
    )


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute median character class proportions and total word counts per ``language``."""
    valid_profiles = materialize(
        profiles.filter(~F.col("base_failed"))
        .select("content_hash", "language", "char_counts", "word_counts")
        .distinct()
        .withColumn("counted", total(F.col("char_counts")))
    )
    # Rounding reduces cardinality, which keeps the exact median's aggregation state small.
    char_proportions = [
        F.round(F.col("char_counts")[i] / F.col("counted"), 3)
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    word_totals = [
        F.sum(F.get("word_counts", i)) for i in range(rules.common_words + 1)
    ]
    has_enough_docs = F.count("*") >= rules.min_reference_docs
    char_reference = F.when(
        has_enough_docs, F.array(*map(F.median, char_proportions))
    ).alias("usual_chars")
    word_reference = F.when(
        has_enough_docs, F.array_compact(F.array(*word_totals))
    ).alias("usual_words")

    corpus_char_reference = F.lit(valid_profiles.agg(char_reference).first()[0]).cast(
        "array<double>"
    )
    # Texts with no identified language are unrelated, so they do not form a reference group.
    labeled_profiles = valid_profiles.filter(F.isnotnull("language.lang"))
    language_references = labeled_profiles.groupBy("language").agg(
        char_reference, word_reference
    )
    references = (
        profiles.select("language")
        .distinct()
        .join(language_references, "language", "left")
    )
    return references.withColumn(
        "usual_chars", F.coalesce("usual_chars", corpus_char_reference)
    )
