"""Score the reliability of the database catalog's ISSN to ISSN-L mappings (claims).

Labels come from the registry. Features come only from the catalogs, so the model can also score
claims for ISSNs that are missing from the registry.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.learning import classifier
from masthead.operators.skew import join_lookup
from masthead.plans import catalogs, registry
from masthead.scratch import materialize
from masthead.store import TableStore

MODEL_EXPORT = "claim_trust_model"

FEATURE_COLUMNS = (
    "claims_own_issn_l",
    "issn_l_is_listed",
    "listed_last",
    "api_agrees",
    "api_disagrees",
    "api_confirms_issn_l",
    "api_relinks_issn_l",
    "contested",
    "is_rivals_issn_l",
)


def build_claim_features(live_df: DataFrame, api_catalog_map: DataFrame) -> DataFrame:
    """Return ``journal_id``, ``issn``, ``issn_l`` and ``FEATURE_COLUMNS`` per distinct claim."""
    issns = F.array_distinct(F.array_compact(catalogs.listed_issns())).alias("issns")
    journals = materialize(
        live_df.filter(F.isnotnull("issn_l")).select("journal_id", "issn_l", issns)
    )
    derived_columns = {
        "issn_l_is_listed": F.array_contains("issns", F.col("issn_l")),
        "last_issn": F.try_element_at("issns", F.lit(-1)),
    }
    claims = (
        journals.withColumns(derived_columns)
        .withColumn("issn", F.explode("issns"))
        .drop("issns")
    )

    issn, issn_l = F.col("issn"), F.col("issn_l")
    conflict_flags = claims.groupBy("issn").agg(
        (F.min(issn_l) != F.max(issn_l)).alias("contested"),
        F.bool_or(issn == issn_l).alias("heads_a_journal"),
    )
    api_links = api_catalog_map.select("issn", "issn_l")
    issn_lookup = materialize(
        conflict_flags.join(api_links.toDF("issn", "api_link"), "issn", "left")
    )
    issn_l_lookup = api_links.toDF("issn_l", "api_head")
    joined = join_lookup(
        join_lookup(claims, issn_lookup, ["issn"]), issn_l_lookup, ["issn_l"]
    )
    features = {
        "claims_own_issn_l": issn == issn_l,
        "listed_last": issn == F.col("last_issn"),
        "api_agrees": F.col("api_link") == issn_l,
        "api_disagrees": F.col("api_link") != issn_l,
        "api_confirms_issn_l": F.col("api_head") == issn_l,
        "api_relinks_issn_l": F.col("api_head") != issn_l,
        "is_rivals_issn_l": F.col("heads_a_journal") & (issn != issn_l),
    }
    return (
        joined.withColumns(features)
        .select("journal_id", issn, issn_l, *FEATURE_COLUMNS)
        .fillna(False)
    )


def score_claims(store: TableStore) -> DataFrame:
    """Train and save the model, then predict ``trust`` for claims outside the training set.

    These are the claims with no registry label and the holdout (``journal_id`` divisible by 5).
    """
    live_df = catalogs.live_journals(store.read("db_catalog"))
    feed = registry.get_latest_feed(store.read("registry_lines"))
    features = materialize(build_claim_features(live_df, store.read("api_catalog_map")))
    joined = join_lookup(
        features, feed.withColumnRenamed("issn_l", "registered"), ["issn"]
    )
    claims = materialize(
        joined.withColumn("is_right", F.col("registered") == F.col("issn_l"))
    )
    is_train = F.isnotnull("is_right") & (F.col("journal_id") % 5 != 0)
    model = classifier.fit(claims.filter(is_train), FEATURE_COLUMNS, "is_right")
    with store.change() as change:
        saved_model = LogisticRegressionModel.load(
            change.export(MODEL_EXPORT, model.save)
        )
    return claims.filter(~is_train).select(
        "journal_id",
        "issn",
        F.col("issn_l").alias("claimed_issn_l"),
        classifier.predict_probability(saved_model, FEATURE_COLUMNS).alias("trust"),
    )


def learn_claim_trust(spark: SparkSession, location: str) -> DataFrame:
    """Return a trust score from 0 to 1 for each unlabelled or held-out database catalog claim."""
    return score_claims(TableStore.for_trial(spark, location))
