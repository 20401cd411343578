"""Join DOI rows to the ISSN map. The key is skewed: one ISSN may cover a large share of DOIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead.functions.choice import is_distinct_from
from masthead.operators.grouping import top_row_per_key
from masthead.operators.skew import join_lookup, prefilter_by_keys
from masthead.scratch import materialize


def with_mapped_issn_l(doi_issns: DataFrame, issn_map: DataFrame) -> DataFrame:
    """Replace each row's ``issn_l`` with the mapped value for its ISSN, or null if unmapped."""
    return join_lookup(
        doi_issns.drop("issn_l"), issn_map.select("issn", "issn_l"), ["issn"]
    )


def count_dois(doi_issns: DataFrame, key: str) -> DataFrame:
    """Count distinct DOIs as ``doi_count`` for each non-null value of ``key``.

    Spark shuffles on both the key and the DOI for a distinct count, so hot keys are spread evenly.
    """
    non_null_df = doi_issns.filter(F.isnotnull(key))
    return non_null_df.groupBy(key).agg(F.count_distinct("doi").alias("doi_count"))


def with_doi_count(df: DataFrame, doi_issns: DataFrame, key: str) -> DataFrame:
    """Add ``doi_count``, defaulting to 0, to a stored or materialized DataFrame."""
    counts = count_dois(prefilter_by_keys(doi_issns, df, [key]), key)
    return df.join(counts, key, "left").fillna({"doi_count": 0})


def relink(doi_issns: DataFrame, mappings: DataFrame) -> DataFrame:
    """Update ``issn_l`` for rows whose ISSN is in ``mappings``, and add a ``changed`` flag."""
    lookup = mappings.select("issn", F.struct("issn_l").alias("link"))
    issn_l = F.when(F.isnotnull("link"), F.col("link.issn_l")).otherwise(
        F.col("issn_l")
    )
    relinked = join_lookup(doi_issns, lookup, ["issn"]).withColumns(
        {"issn_l": issn_l, "changed": is_distinct_from(issn_l, "issn_l")}
    )
    return relinked.select(*doi_issns.columns, "changed")


def doi_journals(
    doi_issns: DataFrame, issn_map: DataFrame, journals: DataFrame
) -> DataFrame:
    """Resolve each DOI to a journal using its latest deposit.

    ``candidates`` counts the journals that the deposit's ISSNs map to. If there are several, the
    greatest ISSN-L is chosen.
    """
    mapped = with_mapped_issn_l(
        doi_issns.select("doi", "issn", "deposited_at"), issn_map
    )
    deposits = (
        mapped.select("doi", "deposited_at", "issn_l")
        .distinct()
        .groupBy("doi", "deposited_at")
        .agg(
            F.max("issn_l").alias("issn_l"),
            F.count("issn_l").cast("int").alias("candidates"),
        )
    )
    latest_deposits = materialize(
        top_row_per_key(deposits, ["doi"], ["deposited_at"]).drop("deposited_at")
    )
    enriched = join_lookup(
        latest_deposits, journals.select("issn_l", "title", "publisher"), ["issn_l"]
    )
    return enriched.select("doi", "issn_l", "candidates", "title", "publisher")
