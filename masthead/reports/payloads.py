"""Reports on the contents and coverage of the journals' raw Crossref and registry payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.functions import json_values
from masthead.functions.choice import all_matching_labels
from masthead.operators.frames import filter_without_pushdown, union_all
from masthead.plans import dois, metadata, titles
from masthead.store import TableStore


def _read_parsed_journals(spark: SparkSession, location: str) -> DataFrame:
    return titles.with_parsed_payloads(TableStore(spark, location).read("journals"))


def extract_crossref_info(spark: SparkSession, location: str) -> DataFrame:
    """Extract the title and publisher from each journal's Crossref payload, before cleaning.

    Outer spaces are trimmed. A missing field or an unparseable payload yields null.
    """
    return _read_parsed_journals(spark, location).select(
        "issn_l",
        titles.crossref_text(F.col("crossref"), "title").alias("title"),
        titles.crossref_text(F.col("crossref"), "publisher").alias("publisher"),
    )


def extract_registry_titles(spark: SparkSession, location: str) -> DataFrame:
    """Extract the uncleaned registry titles of each journal whose payload has a node describing it.

    ``main_title`` and ``name`` are each the minimum across those nodes, and ``title`` is the value
    that the title job would use.
    """
    labels = titles.extract_journal_labels(F.col("registry"))
    journals = _read_parsed_journals(spark, location).withColumn("labels", labels)
    return filter_without_pushdown(journals, F.array_size("labels") > 0).select(
        "issn_l",
        F.array_min("labels.main_title").alias("main_title"),
        F.array_min("labels.name").alias("name"),
        titles.registry_title(F.col("labels")).alias("title"),
    )


def explode_registry_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Explode each registry payload's graph into one row per node.

    ``is_own`` flags nodes that describe the journal itself, ``title_type`` is the JSON type of a
    node's main title, and ``node_json`` holds the full node for further analysis.
    """
    field_patterns = json_values.build_field_patterns("@id", "mainTitle", "name")
    document = json_values.parse(
        "api_raw_issn", field_patterns + json_values.ANY_NUMBER_PATTERNS
    )
    exploded_graph = F.posexplode(
        json_values.elements_at(document, titles.GRAPH)
    ).alias("position", "node")
    nodes = (
        TableStore(spark, location).read("journals").select("issn_l", exploded_graph)
    )
    node = F.col("node")
    node_id = json_values.text_at(node, "@id")
    return nodes.select(
        "issn_l",
        (F.col("position") + 1).alias("node_no"),
        node_id.alias("node_id"),
        node_id.eqNullSafe(titles.journal_node_id()).alias("is_own"),
        json_values.type_of(json_values.value_at(node, "mainTitle")).alias(
            "title_type"
        ),
        json_values.to_json_text(node).alias("node_json"),
    )


def profile_payload_fields(spark: SparkSession, location: str) -> DataFrame:
    """Count payload fields by name and JSON type to reveal a provider's schema drift.

    Covers the top-level fields of the Crossref message and of the registry nodes. ``occurrences``
    counts those objects, and ``journal_count`` counts the journals that they belong to.
    """
    journals = _read_parsed_journals(spark, location)
    message = json_values.value_at(
        F.col("crossref"), "message", as_type=json_values.VARIANT_MAP_TYPE
    )
    nodes = json_values.elements_at(
        F.col("registry"), titles.GRAPH, as_type=json_values.VARIANT_MAP_TYPE
    )
    objects_by_payload = {"crossref": F.array(message), "registry": nodes}
    field_types = union_all(
        journals.select(
            F.lit(payload).alias("payload"),
            _extract_field_types(objects).alias("fields"),
        )
        for payload, objects in objects_by_payload.items()
    )
    # Each journal has one row per payload, so deduplicating within the row avoids shuffling its ID.
    count_inputs = F.array(
        F.struct(F.lit(False).alias("per_journal"), "fields"),
        F.struct(
            F.lit(True).alias("per_journal"), F.array_distinct("fields").alias("fields")
        ),
    )
    return (
        field_types.select("payload", F.inline(count_inputs))
        .select("payload", "per_journal", F.inline("fields"))
        .groupBy("payload", "field_name", "json_type")
        .agg(
            F.count_if(~F.col("per_journal")).alias("occurrences"),
            F.count_if("per_journal").alias("journal_count"),
        )
    )


def _extract_field_types(objects: Column) -> Column:
    def describe_field(entry: Column) -> Column:
        json_type = json_values.type_of(entry["value"]).alias("json_type")
        return F.struct(entry["key"].alias("field_name"), json_type)

    return F.transform(
        F.flatten(F.transform(F.array_compact(objects), F.map_entries)), describe_field
    )


def metadata_fetch_worklist(spark: SparkSession, location: str) -> DataFrame:
    """List the payloads that are neither stored nor fetched, with DOI counts and the last attempt.

    Returns one row per journal and provider. ISSN-Ls that so far appear only in DOI rows are
    included, since the next refresh creates journals for them.
    """
    store = TableStore(spark, location)
    payload_columns = metadata.PAYLOAD_COLUMNS
    stored_flags = store.read("journals").select(
        "issn_l",
        *(
            F.isnotnull(column).alias(provider)
            for provider, column in payload_columns.items()
        ),
    )
    doi_counts = dois.count_dois(store.read("doi_issns"), "issn_l")
    missing_conditions = {
        provider: ~F.col(provider).eqNullSafe(True) for provider in payload_columns
    }
    missing_payloads = stored_flags.join(doi_counts, "issn_l", "full").select(
        "issn_l",
        F.explode(all_matching_labels(missing_conditions)).alias("provider"),
        "doi_count",
    )
    responses = store.read("metadata_responses").select(
        *metadata.RESPONSE_KEY,
        *metadata.RESPONSE_ORDER,
        "http_status",
        metadata.is_usable().alias("usable"),
    )
    fetch_stats = (
        responses.distinct()
        .groupBy(*metadata.RESPONSE_KEY)
        .agg(
            F.bool_or("usable").alias("fetched"),
            F.count("*").alias("attempts"),
            F.max(F.struct(*metadata.RESPONSE_ORDER, "http_status")).alias("last"),
        )
    )
    return (
        missing_payloads.join(fetch_stats, list(metadata.RESPONSE_KEY), "left")
        .fillna({"doi_count": 0, "attempts": 0, "fetched": False})
        .filter(~F.col("fetched"))
        .select(
            *metadata.RESPONSE_KEY,
            "doi_count",
            "attempts",
            F.col("last.fetched_at").alias("last_fetched_at"),
            F.col("last.http_status").alias("last_status"),
        )
    )
