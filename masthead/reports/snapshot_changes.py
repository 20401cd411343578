"""Reports on how the latest registry snapshot would change the map, excluding invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions.choice import first_matching_label
from masthead.operators import merge
from masthead.operators.skew import join_lookup
from masthead.plans import dois, registry
from masthead.scratch import materialize
from masthead.store import TableStore


def preview_feed_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return the ISSNs that the snapshot adds, remaps or no longer lists.

    ``action`` is insert, update or unlisted; a load keeps unlisted ISSNs. If ``overridden`` is
    true, a manual override takes precedence over the snapshot.
    """
    store = TableStore(spark, location)
    feed = registry.get_latest_feed(store.read("registry_lines"))
    diff = merge.diff_by_key(store.read("issn_map"), feed, ["issn"])
    changes = diff.filter(F.col("outcome") != merge.SAME)
    actions = {
        merge.ADDED: "insert",
        merge.REMOVED: "unlisted",
        merge.CHANGED: "update",
    }
    overrides = store.read("manual_map", "issn").withColumn("override", F.lit(True))
    return (
        changes.replace(actions, subset=["outcome"])
        .join(overrides, "issn", "left")
        .select(
            "issn",
            F.col("outcome").alias("action"),
            F.col("old_issn_l").alias("stored_issn_l"),
            F.col("issn_l").alias("feed_issn_l"),
            F.isnotnull("override").alias("overridden"),
        )
    )


def audit_manual_overrides(spark: SparkSession, location: str) -> DataFrame:
    """Compare each manual override with the snapshot and count the DOIs that it affects.

    ``effect`` shows whether the override adds an ISSN missing from the registry, unlinks or relinks
    an existing one, or is redundant and can be removed.
    """
    store = TableStore(spark, location)
    feed = registry.get_latest_feed(store.read("registry_lines"))
    feed_links = feed.select("issn", F.struct("issn_l").alias("listing"))
    overrides = dois.with_doi_count(
        store.read("manual_map"), store.read("doi_issns"), "issn"
    )
    effect_conditions = {
        "adds": F.isnull("listing"),
        "redundant": F.equal_null("issn_l", "listing.issn_l"),
        "unlinks": F.isnull("issn_l"),
    }
    return overrides.join(feed_links, "issn", "left").select(
        "issn",
        F.col("issn_l").alias("manual_issn_l"),
        F.col("listing.issn_l").alias("feed_issn_l"),
        first_matching_label(effect_conditions, "relinks").alias("effect"),
        "doi_count",
    )


def detect_splits_and_merges(spark: SparkSession, location: str) -> DataFrame:
    """Classify each move of ISSNs between ISSN-Ls as a rename, merge, split or reshuffle.

    Returns one row per pair of differing old and new ISSN-Ls. A move is a split if the old ISSN-L
    has multiple targets, a merge if the new ISSN-L has multiple sources, and a reshuffle if both
    apply. An ISSN-L with unchanged ISSNs counts as one of its own sources and targets.
    """
    store = TableStore(spark, location)
    stored_links = store.read("issn_map").select(
        "issn", F.col("issn_l").alias("old_issn_l")
    )
    feed = registry.get_latest_feed(store.read("registry_lines"))
    transitions = materialize(
        stored_links.join(feed.withColumnRenamed("issn_l", "new_issn_l"), "issn")
        .filter(F.isnotnull("old_issn_l") & F.isnotnull("new_issn_l"))
        .groupBy("old_issn_l", "new_issn_l")
        .agg(F.count("*").alias("issn_count"))
    )
    # Each row holds an old ISSN-L's out-degree or a new ISSN-L's in-degree; the other key is null.
    degrees = transitions.groupingSets(
        [["old_issn_l"], ["new_issn_l"]], "old_issn_l", "new_issn_l"
    ).count()
    branch_nodes = materialize(degrees.filter(F.col("count") > 1))
    moves = transitions.filter(F.col("old_issn_l") != F.col("new_issn_l"))
    for key, count_column in (("old_issn_l", "outflows"), ("new_issn_l", "inflows")):
        moves = join_lookup(
            moves,
            branch_nodes.select(key, F.col("count").alias(count_column)).dropna(),
            [key],
        )
    is_split = F.isnotnull("outflows")
    is_merge = F.isnotnull("inflows")
    kind_conditions = {
        "reshuffle": is_split & is_merge,
        "split": is_split,
        "merge": is_merge,
    }
    kind = first_matching_label(kind_conditions, otherwise="rename")
    return moves.select("old_issn_l", "new_issn_l", "issn_count", kind.alias("kind"))
