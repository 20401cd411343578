"""Maintain the set of journals and their member ISSNs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead.operators import merge
from masthead.operators.frames import union_all
from masthead.operators.grouping import collect_sorted
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize

STORED, USED, MAP = "stored", "used", "map"


def build_member_lists(mappings: DataFrame) -> DataFrame:
    """Group rows of ``issn`` and ``issn_l`` into one sorted ``issns`` list per ISSN-L."""
    mapped = mappings.filter(F.isnotnull("issn_l"))
    return mapped.groupBy("issn_l").agg(collect_sorted("issn").alias("issns"))


def get_used_issn_pairs(doi_issns: DataFrame) -> DataFrame:
    """Return the distinct ``issn`` and ``issn_l`` pairs from DOI rows that have an ISSN-L."""
    return doi_issns.filter(F.isnotnull("issn_l")).select("issn", "issn_l").distinct()


def upsert_members(
    journals: DataFrame, used: DataFrame, issn_map: DataFrame
) -> DataFrame:
    """Upsert a journal for each ISSN-L in ``used``, and refresh all member lists.

    DOI usage determines which journals are created, and the map determines their members. An
    unmapped journal falls back to its used ISSNs, then to its stored list. ``list_from`` records
    the source and ``created`` flags inserts. Other columns pass through a single shuffle unchanged.
    """
    key = ["issn_l"]
    # Filter the map to known journals first, since an invalid ISSN-L may have any number of ISSNs.
    journal_keys = journals.select(*key).union(used.select(*key)).distinct()
    mappings = join_lookup(
        issn_map.select("issn", "issn_l"), journal_keys, key, "left_semi"
    )
    candidates = union_all(
        [mappings.withColumn("is_mapped", F.lit(True)), used.select("issn", "issn_l")]
    )
    is_mapped = F.col("is_mapped").eqNullSafe(True)
    has_mappings = F.bool_or("is_mapped")
    mapped_issns = F.when(has_mappings, collect_sorted("issn", is_mapped))
    member_lists = (
        candidates.filter(F.isnotnull("issn_l"))
        .groupBy(*key)
        .agg(
            mapped_issns.otherwise(collect_sorted("issn", ~is_mapped)).alias("issns"),
            F.when(has_mappings, MAP).otherwise(USED).alias("list_from"),
        )
    )

    stored = journals.withColumn("list_from", F.lit(STORED))
    merged = merge.upsert_columns(stored, member_lists, key, action="action")
    return merged.withColumn("created", F.col("action") == merge.INSERTED).drop(
        "action"
    )


def find_successors(journals: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return each superseded journal's ``former_issn_l`` and its successor's ``issn_l``.

    A journal is superseded if no ISSN maps to it and its own ISSN-L, looked up as an ISSN, maps to
    another journal. The successor has an incoming mapping, so it is never superseded itself.
    """
    journal_keys = journals.select("issn_l")
    orphaned = merge.anti_join(
        journal_keys, mappings.select("issn_l").distinct(), ["issn_l"]
    )
    remapped = materialize(orphaned.toDF("issn").join(mappings, "issn"))
    redirects = join_lookup(remapped, journal_keys, ["issn_l"], "left_semi")
    return redirects.select(F.col("issn").alias("former_issn_l"), "issn_l")


def build_master_list(journals: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the user-facing journal list, with sorted ISSNs and without raw payloads."""
    issns = F.array_sort("issns").alias("issns")
    return journals.select("issn_l", issns, "title", "publisher", *extra_columns)
