"""Select the metadata responses to store as each journal's payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.functions import json_values
from masthead.operators.grouping import top_row_per_key
from masthead.sources.web import HTTP_OK

# Journal columns that hold each provider's payload and response ID.
PAYLOAD_COLUMNS = {"crossref": "api_raw_crossref", "issn": "api_raw_issn"}
RESPONSE_ID_COLUMNS = {
    "crossref": "crossref_response_id",
    "issn": "registry_response_id",
}

RESPONSE_KEY = ("issn_l", "provider")
RESPONSE_ORDER = ("fetched_at", "response_id")


def is_usable() -> Column:
    """Return whether a response succeeded and its body is a JSON object; never null."""
    succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
    return succeeded & json_values.is_object(json_values.parse("body"))


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable response per journal and provider, breaking ties by greatest ID."""
    usable = responses.filter(F.col("provider").isin(*PAYLOAD_COLUMNS) & is_usable())
    candidates = usable.select(*RESPONSE_KEY, *RESPONSE_ORDER, "body")
    return top_row_per_key(candidates, RESPONSE_KEY, RESPONSE_ORDER)


def drop_stale_responses(
    latest_responses: DataFrame, applied_responses: DataFrame
) -> DataFrame:
    """Drop rows from ``get_latest_responses`` that are older than the response already applied."""
    stored = applied_responses.select(
        *RESPONSE_KEY, F.struct(*RESPONSE_ORDER).alias("applied")
    )
    is_current = F.isnull("applied") | (F.struct(*RESPONSE_ORDER) >= F.col("applied"))
    return (
        latest_responses.join(stored, list(RESPONSE_KEY), "left")
        .filter(is_current)
        .drop("applied")
    )


def set_payloads(journals: DataFrame, latest_responses: DataFrame) -> DataFrame:
    """Update journal payloads from the output of ``get_latest_responses``, and add response IDs.

    A payload is unchanged if there is no usable response, so a failed fetch never erases it.
    """
    response = F.struct("response_id", "body")
    responses_by_journal = latest_responses.groupBy("issn_l").agg(
        *(
            F.max(F.when(F.col("provider") == provider, response)).alias(provider)
            for provider in PAYLOAD_COLUMNS
        )
    )
    columns = {}
    for provider, payload_col in PAYLOAD_COLUMNS.items():
        columns[payload_col] = F.coalesce(f"{provider}.body", payload_col)
        columns[RESPONSE_ID_COLUMNS[provider]] = F.col(f"{provider}.response_id")
    return (
        journals.join(responses_by_journal, "issn_l", "left")
        .withColumns(columns)
        .drop(*PAYLOAD_COLUMNS)
    )
