"""Reports on title and publisher provenance, change history and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions import json_values, text
from masthead.functions.choice import first_matching_label
from masthead.operators import merge
from masthead.operators.frames import filter_without_pushdown
from masthead.operators.runs import compute_value_runs
from masthead.operators.similarity import find_similar_pairs
from masthead.plans import dois, titles
from masthead.scratch import materialize
from masthead.sources.web import HTTP_OK
from masthead.store import TableStore

GRAM_LENGTH = 4
NEAR_DUPLICATE_SIMILARITY = 0.8


def clean_stored_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored titles and publishers that the cleaning rules would change.

    The rules trim outer spaces, then outer quotes, then remove control characters, once each.
    """
    text.register_sql_functions(spark)
    journals = TableStore(spark, location).read("journals")
    names = journals.unpivot(
        "issn_l", ["title", "publisher"], "field_name", "old_value"
    )
    return (
        names.withColumn("trimmed", text.trim_quotes(F.trim("old_value")))
        .withColumn("new_value", F.expr("strip_controls(trimmed)"))
        .filter(F.col("new_value") != F.col("old_value"))
        .withColumn("controls_removed", F.length("trimmed") - F.length("new_value"))
        .drop("trimmed")
    )


def trace_title_sources(spark: SparkSession, location: str) -> DataFrame:
    """Report the source and change type of each journal's resolved title and publisher.

    The source is manual, crossref, registry or none. The change from the stored value is same,
    filled, erased or changed. Many erased titles indicate missing payloads.
    """
    store = TableStore(spark, location)
    journals = store.read("journals").withColumn(
        "stored", F.struct("title", "publisher")
    )

    def classify_change(field: str) -> Column:
        stored = F.col("stored")[field]
        resolved = F.col(field)
        change_conditions = {
            "same": stored.eqNullSafe(resolved),
            "filled": stored.isNull(),
            "erased": resolved.isNull(),
        }
        return first_matching_label(change_conditions, "changed").alias(
            f"{field}_change"
        )

    return titles.resolve_names(journals, store.read("manual_props")).select(
        "issn_l",
        "title_from",
        "publisher_from",
        classify_change("title"),
        classify_change("publisher"),
    )


def audit_manual_names(spark: SparkSession, location: str) -> DataFrame:
    """Compare each curated title or publisher with the value from the journal's payloads.

    ``payload_value`` is the value the journal would have without curation. ``effect`` is fills (no
    payload value), overrides (the values differ), redundant (they match) or no_journal.
    """
    store = TableStore(spark, location)
    manual_props = store.read("manual_props")
    fields = ["title", "publisher"]
    curated_names = titles.get_curated_names(manual_props)
    journals = merge.semi_join(store.read("journals"), curated_names, ["issn_l"])
    payload_names = titles.resolve_names(journals, manual_props.limit(0)).withColumn(
        "known", F.lit(True)
    )
    effect_conditions = {
        "no_journal": F.isnull("known"),
        "fills": F.isnull("payload_value"),
        "redundant": F.col("manual_value") == F.col("payload_value"),
    }
    manual_values = curated_names.unpivot(
        "issn_l", fields, "field_name", "manual_value"
    )
    payload_values = payload_names.unpivot(
        ["issn_l", "known"], fields, "field_name", "payload_value"
    )
    return (
        manual_values.filter(F.isnotnull("manual_value"))
        .join(payload_values, ["issn_l", "field_name"], "left")
        .withColumn("effect", first_matching_label(effect_conditions, "overrides"))
        .drop("known")
    )


def list_purged_journals(spark: SparkSession, location: str) -> DataFrame:
    """List the test journals that the title job deletes, and whether they would be recreated.

    ``comes_back`` is true if DOIs still reference the journal's ISSN-L, in which case the next
    membership update recreates the journal.
    """
    store = TableStore(spark, location)
    resolved = titles.resolve_names(store.read("journals"), store.read("manual_props"))
    purged = resolved.filter(titles.is_test_publisher(F.col("publisher")))
    purged = materialize(purged.select("issn_l", "publisher", "publisher_from"))
    purged_with_counts = dois.with_doi_count(purged, store.read("doi_issns"), "issn_l")
    return purged_with_counts.withColumn("comes_back", F.col("doi_count") > 0)


def publisher_history(spark: SparkSession, location: str) -> DataFrame:
    """Build each journal's publisher history from repeated Crossref fetches.

    A period is a run of consecutive responses with the same cleaned publisher. It lasts until the
    next period's first response. Failed fetches neither end nor extend a period.
    """
    responses = TableStore(spark, location).read("metadata_responses")
    ok_responses = responses.filter(F.col("http_status") == HTTP_OK).filter(
        "provider = 'crossref'"
    )
    raw_publisher = json_values.value_at(
        json_values.parse("body"), "message", "publisher"
    )
    extracted = ok_responses.select(
        "issn_l", "fetched_at", "response_id", raw_publisher.alias("publisher")
    )
    publisher = F.col("publisher")
    observations = (
        filter_without_pushdown(extracted, json_values.type_of(publisher) == "string")
        .withColumn(
            "publisher", text.clean_name(F.trim(json_values.text_at(publisher)))
        )
        .distinct()
    )
    periods = compute_value_runs(
        observations, "issn_l", "publisher", "fetched_at", "response_id"
    )
    return periods.withColumnRenamed("run_no", "period_no")


def duplicate_journal_titles(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of journals whose titles differ only in case, spacing and punctuation.

    A group with a single publisher is probably a duplicated journal. Many publishers suggest a
    generic title instead.
    """
    journals = TableStore(spark, location).read("journals")
    keyed_journals = journals.withColumn("title_key", text.title_key(F.col("title")))
    groups = (
        filter_without_pushdown(keyed_journals, F.col("title_key") != "")
        .groupBy("title_key")
        .agg(
            F.count("*").alias("journal_count"),
            F.sort_array(F.collect_list("issn_l")).alias("issn_ls"),
            F.count_distinct("publisher").alias("publisher_count"),
        )
    )
    return groups.filter(F.col("journal_count") > 1)


def near_duplicate_titles(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of near-duplicate titles, such as those differing by a typo or edition suffix.

    Titles are compared by normalized key, as in ``duplicate_journal_titles``. ``similarity`` is the
    exact Jaccard similarity of the keys' character 4-grams. The expected false negative rate is
    below 1%.
    """
    journals = TableStore(spark, location).read("journals")
    keys = journals.select(text.title_key(F.col("title")).alias("key"))
    pairs = find_similar_pairs(keys, "key", GRAM_LENGTH, NEAR_DUPLICATE_SIMILARITY)
    return pairs.withColumnsRenamed({"text_a": "key_a", "text_b": "key_b"})
