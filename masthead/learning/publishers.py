"""Predict a journal's publisher from its DOI prefixes.

A prefix belongs to a publisher or to a hosting platform. For each prefix, the model stores the
publisher that uses it most and the odds that a journal with that prefix belongs to that publisher.
Platform prefixes have low odds, so even a few DOIs with a publisher's own prefix outweigh them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.operators.frames import union_all
from masthead.operators.grouping import top_row_per_key
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize
from masthead.store import TableStore

MODEL_EXPORT = "publisher_model"
MODEL_SCHEMA = "prefix string, publisher string, odds double"

# Every journal gets this sentinel prefix with a small weight, so predictions fall back to the most
# common publisher. No real prefix contains a slash.
ANY_PREFIX, ANY_PREFIX_WEIGHT = "/", 1e-4

# Sum weights as decimals so that the result does not depend on row order.
_WEIGHT_TYPE = "decimal(28, 9)"

# Additive smoothing, as a pseudocount of journals. It only matters for prefixes with few journals.
_SMOOTHING = 0.1


def compute_prefix_weights(doi_issns: DataFrame) -> DataFrame:
    """Return a ``weight`` per ``issn_l`` and ``prefix``: its fraction of the journal's DOI rows."""
    counts = materialize(
        doi_issns.filter(F.isnotnull("issn_l"))
        .groupBy("issn_l", F.substring_index("doi", "/", 1).alias("prefix"))
        .count()
    )
    totals = counts.groupBy("issn_l").agg(F.sum("count").alias("total"))
    observed = join_lookup(counts, totals, ["issn_l"]).withColumn(
        "weight", F.col("count") / F.col("total")
    )
    fallback = totals.withColumns(
        {"prefix": F.lit(ANY_PREFIX), "weight": F.lit(ANY_PREFIX_WEIGHT)}
    )
    return union_all([observed, fallback]).select("issn_l", "prefix", "weight")


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model on ``compute_prefix_weights`` rows labelled with their ``publisher``."""
    support = train_df.groupBy("prefix", "publisher").agg(
        F.sum(F.col("weight").cast(_WEIGHT_TYPE)).alias("support")
    )
    top = F.max(F.struct("support", "publisher"))
    top_support = top["support"].cast("double")
    total_support = F.sum("support").cast("double")
    odds = top_support / (total_support - top_support + _SMOOTHING)
    return support.groupBy("prefix").agg(
        top["publisher"].alias("publisher"), odds.alias("odds")
    )


def predict(model: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each journal's ``predicted_publisher`` and ``score`` by weighted prefix voting."""
    vote = (F.col("weight") * F.col("odds")).cast(_WEIGHT_TYPE)
    odds = F.coalesce(F.sum(vote).cast("double"), F.lit(0.0))
    scores = (
        join_lookup(weights, model, ["prefix"])
        .groupBy("issn_l", F.col("publisher").alias("predicted_publisher"))
        .agg((odds / (1 + odds)).alias("score"))
    )
    return top_row_per_key(scores, ["issn_l"], ["score"])


def propose_publishers(store: TableStore) -> DataFrame:
    """Train and save the model, then predict publishers for journals outside the training set.

    These are the journals with DOIs that have no publisher or are held out (ISSN-L ends in 0 or 1).
    """
    labels = store.read("journals", "issn_l", "publisher")
    weights = materialize(
        join_lookup(
            compute_prefix_weights(store.read("doi_issns")), labels, ["issn_l"], "inner"
        )
    )
    is_unlabelled = F.coalesce("publisher", F.lit("")) == ""
    is_target = is_unlabelled | F.right("issn_l", F.lit(1)).isin("0", "1")
    with store.change() as change:
        model_path = change.export(
            MODEL_EXPORT, fit(weights.filter(~is_target)).write.parquet
        )
    saved_model = store.spark.read.schema(MODEL_SCHEMA).parquet(model_path)
    return predict(saved_model, weights.filter(is_target).drop("publisher"))


def learn_missing_publishers(spark: SparkSession, location: str) -> DataFrame:
    """Return the most likely publisher for each unlabelled or held-out journal."""
    return propose_publishers(TableStore.for_trial(spark, location))
