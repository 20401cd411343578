"""Reports that resolve links transitively, which the load jobs never do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.operators import graph
from masthead.operators.frames import union_all
from masthead.operators.skew import join_lookup
from masthead.plans.issn_map import with_overrides
from masthead.scratch import materialize
from masthead.store import TableStore

_MAP_TABLES = ("issn_map", "manual_map", "db_catalog_map", "api_catalog_map")


def resolve_catalog_redirects(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each database catalog row to its surviving journal through any number of merges.

    ``status`` is live, merged (into a live row ``hops`` merges away), dangling (the chain ends at a
    missing ID) or cycle. Only live and merged rows have a final journal.
    """
    catalog = TableStore(spark, location).read(
        "db_catalog", "journal_id", "merge_into_id", "issn"
    )
    chains = graph.resolve_link_chains(catalog.toDF("node", "next", "label"))
    is_resolved = F.col("outcome") == graph.ENDED
    status = (
        F.when(~is_resolved, F.col("outcome"))
        .when(F.col("hops") == 0, "live")
        .otherwise("merged")
    )
    return chains.select(
        F.col("node").alias("journal_id"),
        status.alias("status"),
        F.when(is_resolved, F.col("end")).alias("final_journal_id"),
        F.col("end_label").alias("final_issn_l"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def resolve_issn_l_chains(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each ISSN to its final ISSN-L, following links from one ISSN-L to another.

    Manual overrides are applied first. A chain is rooted if its last ISSN-L links to itself,
    unlinked if that ISSN-L has a null link, and dangling if it is missing from the map. A cycle has
    no final ISSN-L.
    """
    store = TableStore(spark, location)
    links = with_overrides(store.read("issn_map"), store.read("manual_map")).select(
        F.col("issn").alias("node"),
        F.nullif(F.col("issn_l"), F.col("issn")).alias("next"),
        F.when(F.isnull("issn_l"), "unlinked").otherwise("rooted").alias("label"),
    )
    has_no_link = (F.col("end_label") == "unlinked") & (F.col("hops") == 0)
    return graph.resolve_link_chains(links).select(
        F.col("node").alias("issn"),
        F.coalesce("end_label", "outcome").alias("status"),
        F.when(has_no_link, None).otherwise(F.col("end")).alias("final_issn_l"),
        "hops",
    )


def cluster_journal_identities(spark: SparkSession, location: str) -> DataFrame:
    """Cluster identifiers into connected components across all four maps, with journal counts.

    A cluster's ID is its smallest identifier. A ``journal_count`` above 1 means that the master
    list contains duplicate journals, or that an incorrect link connects two distinct journals.
    """
    store = TableStore(spark, location)
    journals = store.read("journals").select(F.col("issn_l").alias("issn"))
    edges = union_all(
        [*(store.read(name, "issn", "issn_l") for name in _MAP_TABLES), journals]
    )
    components = graph.connected_components(edges.toDF("a", "b"))
    journal_flags = journals.select(
        F.col("issn").alias("node"), F.lit(True).alias("is_journal")
    )
    nodes = materialize(components.join(journal_flags, "node", "left"))
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count("is_journal").alias("journal_count"),
    )
    return join_lookup(nodes, materialize(clusters), ["component"]).select(
        F.col("node").alias("issn"), "cluster_id", "cluster_size", "journal_count"
    )
