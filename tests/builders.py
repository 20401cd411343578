"""Test data builders. All identifiers and names are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone


def day(day_of_month: int) -> date:
    """Return the given date in March 2025."""
    return date(2025, 3, day_of_month)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_snapshot(day_of_month: int, *lines: str, part: int = 0) -> list[tuple]:
    """Build the ``registry_lines`` rows for one daily snapshot file: a header, then ``lines``."""
    file_name = f"202503{day_of_month:02d}-{part}.ISSN-to-ISSN-L.txt"
    numbered_lines = enumerate(["ISSN\tISSN-L", *lines], start=1)
    return [
        (file_name, line_no, day(day_of_month), text)
        for line_no, text in numbered_lines
    ]


def make_crossref_payload(**message: object) -> str:
    """Build a Crossref JSON payload."""
    return json.dumps({"status": "ok", "message": message})


def make_registry_payload(issn_l: str, *nodes: dict) -> str:
    """Build a registry JSON payload with the given nodes for ``issn_l`` and one non-matching node."""
    other_node = {
        "@id": f"resource/ISSN/{issn_l}#KeyTitle",
        "mainTitle": "!",
        "name": "!",
    }
    matching_nodes = [{"@id": f"resource/ISSN/{issn_l}", **node} for node in nodes]
    return json.dumps({"@graph": [other_node, *matching_nodes]})


def make_catalog_record(catalog_id: object, issn_l: object, issns: object) -> dict:
    """Build a journal record for the API catalog."""
    return {"id": catalog_id, "issn_l": issn_l, "issns": issns}


def make_page_body(page_count: object, results: object) -> str:
    """Build the body of an API page as multiline JSON."""
    return json.dumps(
        {"pagination": {"pages": page_count}, "results": results}, indent=1
    )
