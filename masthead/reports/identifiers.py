"""Reports on ISSN-to-ISSN-L mappings and conflicts between sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions.choice import is_distinct_from, first_matching_label
from masthead.functions.issn import has_issn_format, is_valid_issn, normalize_issn
from masthead.operators.frames import filter_without_pushdown, union_all
from masthead.operators.skew import join_lookup
from masthead.plans import catalogs, dois, members
from masthead.scratch import materialize
from masthead.store import TableStore


def invert_issn_map(spark: SparkSession, location: str) -> DataFrame:
    """Return every ISSN-L in the map with its ISSNs, whether or not it has a journal record.

    An ISSN-L is normally one of its own ISSNs, so a false ``lists_itself`` suggests a stale
    mapping.
    """
    member_lists = members.build_member_lists(
        TableStore(spark, location).read("issn_map")
    )
    return member_lists.withColumns(
        {
            "issn_count": F.array_size("issns").cast("bigint"),
            "lists_itself": F.array_contains("issns", F.col("issn_l")),
        }
    )


def reconcile_issn_sources(spark: SparkSession, location: str) -> DataFrame:
    """Compare the ISSN-Ls that the registry and both catalogs assign to each ISSN.

    Manual overrides are applied to the registry value, and each non-null value counts as one vote.
    The ``verdict`` is none, single, agree, majority or conflict. ``agreed_issn_l`` is the value
    with a majority of the votes, if any.
    """
    store = TableStore(spark, location)
    sources = ("issn_map", "manual_map", "db_catalog_map", "api_catalog_map")
    link = F.struct("issn_l")
    links = union_all(
        store.read(name).select("issn", link.alias(name)) for name in sources
    )
    source_values = (
        links.groupBy("issn")
        .agg(*(F.max(name).alias(name) for name in sources))
        .select(
            "issn",
            F.coalesce("manual_map", "issn_map")["issn_l"].alias("registry_issn_l"),
            F.col("db_catalog_map.issn_l").alias("db_issn_l"),
            F.col("api_catalog_map.issn_l").alias("api_issn_l"),
        )
    )
    registry = F.col("registry_issn_l")
    db = F.col("db_issn_l")
    api = F.col("api_issn_l")
    vote_count = sum(vote.isNotNull().cast("int") for vote in (registry, db, api))
    majority = F.when((registry == db) | (registry == api), registry).when(
        db == api, db
    )
    verdict_conditions = {
        "none": vote_count == 0,
        "single": vote_count == 1,
        "agree": F.least(registry, db, api) == F.greatest(registry, db, api),
        "majority": majority.isNotNull(),
    }
    return source_values.withColumns(
        {
            "verdict": first_matching_label(verdict_conditions, "conflict"),
            "agreed_issn_l": F.when(
                vote_count == 1, F.coalesce(registry, db, api)
            ).otherwise(majority),
        }
    )


def catalog_claim_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find ISSNs claimed by multiple live catalog journals, with the values a sync would choose.

    A sync takes the maximum ID and the maximum ISSN-L independently. ``mixed`` is true if the
    chosen journal's ISSN-L differs from the chosen ISSN-L.
    """
    live_journals = catalogs.live_journals(
        TableStore(spark, location).read("db_catalog")
    )
    claims = catalogs.db_claims(live_journals).filter(F.isnotnull("issn"))
    claims_by_issn = claims.groupBy("issn").agg(
        F.sort_array(F.collect_set("journal_id")).alias("journal_ids"),
        F.sort_array(F.collect_set("issn_l")).alias("issn_ls"),
        F.max("journal_id").alias("chosen_journal_id"),
        F.max("issn_l").alias("chosen_issn_l"),
        is_distinct_from(F.max_by("issn_l", "journal_id"), F.max("issn_l")).alias(
            "mixed"
        ),
    )
    return claims_by_issn.filter(F.array_size("journal_ids") > 1)


def issns_in_many_journals(spark: SparkSession, location: str) -> DataFrame:
    """Find ISSNs listed by multiple journals, with the ISSN-L that each is mapped to.

    Member lists are replaced per journal, so a reassigned ISSN can remain in its old list.
    ``owner_listed`` is true if the mapped journal is among those that list the ISSN.
    """
    store = TableStore(spark, location)
    shared_issns = (
        store.read("journals")
        .select("issn_l", F.explode("issns").alias("issn"))
        .filter(F.isnotnull("issn"))
        .groupBy("issn")
        .agg(F.sort_array(F.collect_set("issn_l")).alias("issn_ls"))
        .filter(F.array_size("issn_ls") > 1)
    )
    links = store.read("issn_map").select(
        "issn", F.col("issn_l").alias("mapped_issn_l")
    )
    owner_listed = F.array_contains("issn_ls", F.col("mapped_issn_l")).eqNullSafe(True)
    return shared_issns.join(links, "issn", "left").withColumn(
        "owner_listed", owner_listed
    )


def stale_member_lists(spark: SparkSession, location: str) -> DataFrame:
    """Find journals whose stored ISSN list differs from the map.

    A journal is ``orphaned`` if no ISSN maps to it. The comparison runs on individual ISSNs, so
    only the differences are collected into arrays.
    """
    store = TableStore(spark, location)
    journals = store.read("journals")
    listed_issns = journals.select("issn_l", F.explode("issns").alias("issn")).filter(
        F.isnotnull("issn")
    )
    links = store.read("issn_map", "issn_l", "issn")
    mapped_issns = join_lookup(
        links, journals.select("issn_l"), ["issn_l"], "left_semi"
    )
    tagged_issns = listed_issns.withColumn("from_map", F.lit(False)).unionByName(
        mapped_issns.withColumn("from_map", F.lit(True))
    )
    membership = tagged_issns.groupBy("issn_l", "issn").agg(
        F.bool_or("from_map").alias("in_map"),
        F.bool_or(~F.col("from_map")).alias("in_list"),
    )

    def collect_missing_issns(flag_column: str) -> Column:
        return F.sort_array(F.collect_list(F.when(~F.col(flag_column), F.col("issn"))))

    differences = membership.groupBy("issn_l").agg(
        collect_missing_issns("in_list").alias("missing_issns"),
        collect_missing_issns("in_map").alias("extra_issns"),
        (~F.bool_or("in_map")).alias("orphaned"),
    )
    return differences.filter(
        F.array_size("missing_issns") + F.array_size("extra_issns") > 0
    )


def audit_issn_syntax(spark: SparkSession, location: str) -> DataFrame:
    """Find invalid ISSNs in the DOI rows, the seen set and the map, and suggest safe repairs.

    ``problem`` is ``format`` if normalization yields a valid ISSN, which is returned with its
    ISSN-L; ``check_character`` if the result is well formed but fails the checksum; and
    ``unreadable`` otherwise. ``doi_count`` shows how many DOIs a repair would affect.
    """
    store = TableStore(spark, location)
    issns = union_all(
        store.read(name, "issn") for name in ("doi_issns", "seen_issns", "issn_map")
    )
    issn = F.col("issn")
    normalized = F.col("respelled")
    problem_conditions = {
        "format": is_valid_issn(normalized),
        "check_character": has_issn_format(normalized),
    }
    invalid_issns = materialize(
        filter_without_pushdown(issns.distinct(), ~is_valid_issn(issn))
        .withColumn("respelled", normalize_issn(issn))
        .withColumn("problem", first_matching_label(problem_conditions, "unreadable"))
        .withColumn("repaired_issn", F.when(F.col("problem") == "format", normalized))
    )
    links = store.read("issn_map", "issn", "issn_l").toDF(
        "repaired_issn", "repaired_issn_l"
    )
    doi_counts = dois.with_doi_count(
        invalid_issns.select("issn"), store.read("doi_issns"), "issn"
    )
    return (
        join_lookup(invalid_issns, links, ["repaired_issn"])
        .join(doi_counts, "issn")
        .select("issn", "problem", "repaired_issn", "repaired_issn_l", "doi_count")
    )
