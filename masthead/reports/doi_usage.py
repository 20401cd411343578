"""Reports on DOI usage by ISSN, journal and publisher, based on the current ISSN map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.operators.cooccurrence import count_shared_groups, find_top_partners
from masthead.operators.frames import union_all
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize
from masthead.store import TableStore


def _links(store: TableStore) -> DataFrame:
    return store.read("issn_map", "issn", "issn_l").filter(F.isnotnull("issn_l"))


def _read_doi_issns(store: TableStore) -> DataFrame:
    return store.read("doi_issns", "doi", "issn").filter(F.isnotnull("issn"))


def unmapped_doi_issns(spark: SparkSession, location: str) -> DataFrame:
    """List unmapped ISSNs found on DOIs, each with its most frequently co-occurring ISSN-L.

    Each DOI with an unmapped ISSN counts as one vote for every journal that its other ISSNs map to.
    If ``votes`` is close to ``doi_count``, the suggestion is a good manual override candidate.
    """
    store = TableStore(spark, location)
    doi_issns = _read_doi_issns(store).withColumnRenamed("doi", "group")
    mappings = _links(store)
    unmapped = join_lookup(doi_issns, mappings, ["issn"], "left_anti")
    unmapped_issns = materialize(
        unmapped.select("group", F.col("issn").alias("item")).distinct()
    )

    affected_dois = materialize(unmapped_issns.select("group").distinct())
    cooccurring_issns = materialize(
        join_lookup(doi_issns, affected_dois, ["group"], "left_semi")
    )
    mapped = join_lookup(cooccurring_issns, mappings, ["issn"], "inner")
    candidates = materialize(
        mapped.select("group", F.col("issn_l").alias("partner")).distinct()
    )

    doi_counts = unmapped_issns.groupBy("item").agg(F.count("*").alias("doi_count"))
    return doi_counts.join(
        find_top_partners(unmapped_issns, candidates), "item", "left"
    ).select(
        F.col("item").alias("issn"),
        "doi_count",
        F.col("partner").alias("suggested_issn_l"),
        F.coalesce("votes", F.lit(0)).alias("votes"),
    )


def journals_sharing_dois(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of ISSN-Ls that share DOIs and may therefore be the same journal.

    ``overlap`` is the fraction of the smaller journal's DOIs that are shared, so 1 means that all
    of them also belong to the other journal.
    """
    store = TableStore(spark, location)
    mapped = join_lookup(_read_doi_issns(store), _links(store), ["issn"], "inner")
    pairs = count_shared_groups(
        mapped.select(F.col("doi").alias("group"), F.col("issn_l").alias("item"))
    )
    journal_pairs = pairs.toDF(
        "issn_l_a", "issn_l_b", "shared_dois", "dois_a", "dois_b"
    )
    return journal_pairs.withColumn(
        "overlap", F.col("shared_dois") / F.least("dois_a", "dois_b")
    )


def publisher_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Report each publisher's journal, ISSN and DOI counts, and its journal with the most DOIs.

    The data may be heavily skewed toward one publisher. The inputs to each metric are therefore
    unioned and combined in a single aggregation, with no join or ranking by publisher.
    """
    store = TableStore(spark, location)
    journals = store.read("journals", "issn_l", "publisher")
    publisher_issns = materialize(
        join_lookup(_links(store), journals, ["issn_l"], "inner")
    )
    doi_counts = (
        join_lookup(_read_doi_issns(store), publisher_issns, ["issn"], "inner")
        .groupingSets([["publisher", "issn_l"], ["publisher"]], "publisher", "issn_l")
        .agg(F.count_distinct("doi").alias("dois"))
    )
    metric_rows = union_all(
        [
            journals.withColumns({"is_journal": F.lit(True), "dois": F.lit(0)}),
            publisher_issns.select("publisher", F.lit(True).alias("is_issn")),
            doi_counts,
        ]
    )
    sort_key = F.struct((-F.col("dois")).alias("negated_dois"), "issn_l")
    top_journal = F.min(F.when(F.isnotnull("issn_l"), sort_key))
    return metric_rows.groupBy("publisher").agg(
        F.count("is_journal").alias("journal_count"),
        F.count("is_issn").alias("issn_count"),
        F.max("dois").alias("doi_count"),
        top_journal["issn_l"].alias("top_issn_l"),
        (-top_journal["negated_dois"]).alias("top_dois"),
    )
