"""Extract, clean and resolve titles and publishers from raw payloads, and detect test accounts.

All payload processing is row-level, so resolving titles takes one scan of the journals and one
join with the manual overrides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.functions import json_values
from masthead.functions.choice import all_matching_labels, first_matching_label
from masthead.functions.text import clean_name, trim_quotes

# The registry payload's node array field, and the ID prefix of nodes that describe an ISSN.
GRAPH = "@graph"
ISSN_NODE_PREFIX = "resource/ISSN/"

# Matches the publisher names of accounts used for test deposits.
TEST_PUBLISHER_PATTERN = "(?i)crossref test"

_NODE_SCHEMA = "struct<`@id`: string, mainTitle: variant, name: variant>"


def with_parsed_payloads(journals: DataFrame) -> DataFrame:
    """Add the parsed payloads as ``crossref`` and ``registry``, null where they are invalid."""
    crossref_fields = ("title", "publisher")
    registry_fields = ("mainTitle", "name")
    crossref = json_values.parse(
        "api_raw_crossref", json_values.build_field_patterns(*crossref_fields)
    )
    registry = json_values.parse(
        "api_raw_issn", json_values.build_field_patterns(*registry_fields)
    )
    return journals.withColumns({"crossref": crossref, "registry": registry})


def crossref_text(document: Column, field: str) -> Column:
    """Extract a field from a Crossref record's message and trim surrounding spaces."""
    return F.trim(json_values.text_at(document, "message", field))


def journal_node_id() -> Column:
    """Build the ID of the registry nodes that describe the current row's journal."""
    return F.concat(F.lit(ISSN_NODE_PREFIX), "issn_l")


def extract_journal_labels(document: Column) -> Column:
    """Extract ``main_title`` and ``name`` from each registry node that describes the journal."""
    nodes = json_values.elements_at(document, GRAPH, as_type=_NODE_SCHEMA)
    return F.transform(
        F.filter(nodes, lambda node: node["@id"] == journal_node_id()),
        lambda node: F.struct(
            _parse_label(node["mainTitle"]).alias("main_title"),
            _parse_label(node["name"]).alias("name"),
        ),
    )


def _parse_label(value: Column) -> Column:
    """Decode an array's first element, or return any other value as JSON without outer quotes.

    As a result, a plain string keeps its JSON escapes, and JSON null becomes the string "null".
    """
    raw_text = trim_quotes(json_values.to_json_text(value))
    return F.when(json_values.is_array(value), json_values.text_at(value, 0)).otherwise(
        raw_text
    )


def registry_title(labels: Column) -> Column:
    """Return the minimum main title from ``extract_journal_labels``, or else the minimum name."""
    return F.coalesce(F.array_min(labels["main_title"]), F.array_min(labels["name"]))


def has_malformed_graph(document: Column) -> Column:
    """Return whether a registry payload has a graph that is not an array."""
    graph = json_values.value_at(document, GRAPH)
    return ~json_values.is_array(document, GRAPH) & F.isnotnull(graph)


def is_test_publisher(publisher: Column) -> Column:
    """Return whether a publisher is a test account; false for null."""
    return publisher.rlike(TEST_PUBLISHER_PATTERN).eqNullSafe(True)


def get_curated_names(manual_props: DataFrame) -> DataFrame:
    """Deduplicate manual overrides, keeping the maximum ``title`` and ``publisher`` per journal."""
    return manual_props.groupBy("issn_l").agg(
        F.max("title").alias("title"), F.max("publisher").alias("publisher")
    )


def resolve_names(journals: DataFrame, manual_props: DataFrame) -> DataFrame:
    """Set each journal's ``title`` and ``publisher`` from the highest-priority non-null source.

    Manual overrides take precedence and are used verbatim. Crossref comes next and then, for
    titles, the registry; both are cleaned. An empty string counts as a value. Previously stored
    values are not used as a fallback.

    Adds ``title_from`` and ``publisher_from``, which record the source, and ``payload_problems``,
    which lists payload parsing errors.
    """
    overrides = get_curated_names(manual_props).toDF(
        "issn_l", "manual_title", "manual_publisher"
    )
    source_priority = {
        "title": ("manual", "crossref", "registry"),
        "publisher": ("manual", "crossref"),
    }
    columns, candidate_cols = {}, []
    for field, sources in source_priority.items():
        source_cols = {source: f"{source}_{field}" for source in sources}
        has_value = {
            source: F.isnotnull(column) for source, column in source_cols.items()
        }
        columns[field] = F.coalesce(*source_cols.values())
        columns[f"{field}_from"] = first_matching_label(has_value, "none")
        candidate_cols += source_cols.values()
    return (
        _with_candidate_names(journals)
        .join(overrides, "issn_l", "left")
        .withColumns(columns)
        .drop(*candidate_cols)
    )


def _with_candidate_names(journals: DataFrame) -> DataFrame:
    crossref = F.col("crossref")
    registry = F.col("registry")
    error_conditions = {
        "invalid_crossref_json": F.isnotnull("api_raw_crossref") & F.isnull(crossref),
        "invalid_registry_json": F.isnotnull("api_raw_issn") & F.isnull(registry),
        "graph_is_no_array": has_malformed_graph(registry),
    }
    columns = {
        "crossref_title": clean_name(crossref_text(crossref, "title")),
        "crossref_publisher": clean_name(crossref_text(crossref, "publisher")),
        "payload_problems": all_matching_labels(error_conditions),
    }
    # Searching the graph is the most expensive step, and most journals do not need it.
    fallback = F.when(
        F.isnull("crossref_title"),
        clean_name(registry_title(extract_journal_labels(registry))),
    )
    candidates = (
        with_parsed_payloads(journals)
        .withColumns(columns)
        .withColumn("registry_title", fallback)
    )
    return candidates.drop("crossref", "registry")
