"""Match the database catalog's journals to the master list by name alone.

Names and titles are hashed into signatures, ranging from exact text to fuzzy variants that tolerate
abbreviation, a typo or an extra word. The model learns how reliable each match type is, given how
many journals share the signature. Journals that share a signature get the same score, and the
smallest ISSN-L breaks ties. Finding the best match therefore takes one lookup per signature, with
no pairwise comparison of names and titles.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions.text import strip_accents, title_key
from masthead.learning import classifier
from masthead.operators.grouping import top_row_per_key
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize
from masthead.store import TableStore

MODEL_EXPORT = "title_link_model"

# Shorter words are mostly articles, prepositions and series markers, which are used inconsistently.
MIN_CORE_WORD_LENGTH = 4

# Abbreviated titles keep about this many characters of each word.
STEM_LENGTH = 5

EXACT = "exact"
WORDS = "words"
CORE = "core"
STEMS = "stems"
CORE_LESS_ONE = "core_less_one"

FEATURE_COLUMNS = (
    "same_text",
    "same_words",
    "same_stems",
    "name_has_other_word",
    "title_has_other_word",
    "is_unique",
    "ambiguity",
)


def compute_signatures(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the id, ``kind`` and ``signature`` for each variant of a text.

    The core is the set of a text's longer words outside parentheses. Its signature is the XOR of
    their hashes, so each leave-one-out signature takes constant time to compute and can be matched
    against the full core signatures of other texts.
    """

    def normalize(text: Column) -> Column:
        return title_key(strip_accents(F.upper(text)))

    def xor_word(signature: Column, word: Column) -> Column:
        return signature.bitwiseXOR(F.xxhash64(word))

    def hash_word_set(words: Column) -> Column:
        return F.aggregate(words, F.lit(0).cast("bigint"), xor_word)

    def make_variant(kind: str, signature: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), signature.alias("signature"))

    text = F.col(text_col)
    core = F.col("core")
    core_hash = F.col("whole")
    words = F.split(normalize(F.regexp_replace(text, r"\([^()]*\)?", " ")), " ")
    long_words = F.filter(words, lambda word: F.length(word) >= MIN_CORE_WORD_LENGTH)
    stems = F.array_distinct(
        F.transform(core, lambda word: F.left(word, F.lit(STEM_LENGTH)))
    )
    full_text = F.array(
        make_variant(EXACT, F.xxhash64(F.lit(EXACT), text)),
        make_variant(WORDS, F.xxhash64(F.lit(WORDS), normalize(text))),
    )
    fuzzy = F.array(
        make_variant(CORE, core_hash),
        make_variant(STEMS, F.xxhash64(hash_word_set(stems))),
    )
    partial = F.transform(
        core, lambda word: make_variant(CORE_LESS_ONE, xor_word(core_hash, word))
    )
    variants = (
        F.when(F.array_size(core) > 1, F.concat(full_text, fuzzy, partial))
        .when(F.array_size(core) == 1, F.concat(full_text, fuzzy))
        .otherwise(full_text)
    )
    return (
        df.filter(F.isnotnull(text))
        .withColumn("core", F.array_distinct(long_words))
        .withColumn("whole", hash_word_set(core))
        .select(id_col, F.inline(variants))
    )


def build_match_features(catalog: DataFrame, journals: DataFrame) -> DataFrame:
    """Return ``FEATURE_COLUMNS`` for each catalog ``journal_id`` and matching title signature."""
    is_partial = F.col("kind") == CORE_LESS_ONE
    title_signatures = (
        compute_signatures(journals, "issn_l", "title")
        .groupBy("signature", is_partial.alias("title_has_other_word"))
        .agg(F.min("issn_l").alias("issn_l"), F.count("*").alias("journals"))
    )
    # A signature has at most two entries: one for full titles and one for leave-one-out variants.
    entry = F.struct("title_has_other_word", "issn_l", "journals")
    index = title_signatures.groupBy("signature").agg(
        F.collect_list(entry).alias("entries")
    )
    name_signatures = materialize(
        compute_signatures(catalog, "journal_id", "display_name")
    )
    matched = join_lookup(name_signatures, materialize(index), ["signature"], "inner")
    return matched.select("*", F.inline("entries")).select(
        "journal_id",
        "issn_l",
        (F.col("kind") == EXACT).alias("same_text"),
        (F.col("kind") == WORDS).alias("same_words"),
        (F.col("kind") == STEMS).alias("same_stems"),
        is_partial.alias("name_has_other_word"),
        "title_has_other_word",
        (F.col("journals") == 1).alias("is_unique"),
        F.floor(F.log2("journals")).alias("ambiguity"),
    )


def link_by_name(store: TableStore) -> DataFrame:
    """Train and save the model, then predict journals for catalog rows outside the training set.

    These are the live rows with no ISSN-L and the holdout (``journal_id`` divisible by 5).
    """
    catalog = store.read("db_catalog").filter(
        F.isnull("merge_into_id") & F.isnotnull("display_name")
    )
    is_target = F.isnull("issn") | (F.col("journal_id") % 5 == 0)
    candidates = materialize(build_match_features(catalog, store.read("journals")))

    labels = catalog.filter(~is_target).select(
        "journal_id", F.col("issn").alias("answer")
    )
    is_correct = F.col("issn_l") == F.col("answer")
    train_df = candidates.join(labels, "journal_id").withColumn("is_right", is_correct)
    model = classifier.fit(train_df, FEATURE_COLUMNS, "is_right")
    with store.change() as change:
        saved_model = LogisticRegressionModel.load(
            change.export(MODEL_EXPORT, model.save)
        )

    targets = catalog.filter(is_target).select("journal_id")
    scored = targets.join(candidates, "journal_id", "left").select(
        "journal_id",
        F.col("issn_l").alias("predicted_issn_l"),
        F.coalesce(
            classifier.predict_probability(saved_model, FEATURE_COLUMNS), F.lit(0.0)
        ).alias("score"),
    )
    return top_row_per_key(scored, ["journal_id"], ["score"])


def learn_catalog_title_links(spark: SparkSession, location: str) -> DataFrame:
    """Return the journal that best matches each unlinked or held-out catalog row by name."""
    return link_by_name(TableStore.for_trial(spark, location))
