"""Run the jobs, streams and reports that keep a master list of journals current.

Every job prints its outcome as a line of JSON. The exit status is 0 on success, 3 if a feed was
rejected, and 1 for any other expected failure.
"""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from masthead.errors import LoadRefused, MastheadError
from masthead.jobs import (
    api_catalog,
    db_catalog,
    dois,
    exports,
    fetching,
    issn_map,
    journals,
    maintenance,
    refresh,
    staging,
    statistics,
)
from masthead.jobs.outcome import JobOutcome, report_outcome
from masthead.learning import claim_trust, publishers, title_links
from masthead.queries import QUERIES
from masthead.schemas import CORE_TABLES, TABLES
from masthead.session import build_session
from masthead.sources import registry_files
from masthead.sources.jdbc import DatabaseTable
from masthead.sources.web import WebClient
from masthead.store import TableStore
from masthead.streaming import deposits, map_upserts, members, seen_issns, titles

EXIT_FAILED, EXIT_REFUSED = 1, 3

STREAMS = {
    "seen-issns": seen_issns.stream,
    "map-upserts": map_upserts.stream,
    "members": members.stream,
    "titles": titles.stream,
    "deposits": deposits.stream,
}

MODELS = {
    "title-links": title_links.link_by_name,
    "claim-trust": claim_trust.score_claims,
    "publishers": publishers.propose_publishers,
}

Option = tuple[str, dict]
Command = Callable[[TableStore, Namespace], list[JobOutcome] | None]

_commands: dict[str, tuple[Command, Sequence[Option]]] = {}


def command(name: str, *options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        _commands[name] = (handler, options)
        return handler

    return register


def option(name: str, description: str, **kwargs: object) -> Option:
    """Define a command argument. ``kwargs`` are passed to ``add_argument``."""
    if kwargs.get("default") is not None:
        description += " (default: %(default)s)"
    return name, {"help": description, **kwargs}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _min_count_option(name: str, default: int) -> Option:
    return option(
        f"--min-{name}", f"refuse a feed with fewer {name}", type=int, default=default
    )


REGISTRY_FEED_OPTIONS = (
    option(
        "--feed", "folder of registry deliveries, in place of the registry_lines table"
    ),
    option(
        "--feed-format", "how they are packed", choices=("zip", "tsv"), default="zip"
    ),
    option("--feed-date", "their date, if not in their names", type=date.fromisoformat),
)
MIN_LINES_OPTION = _min_count_option("lines", issn_map.MIN_REGISTRY_LINES)
MIN_CLAIMS_OPTION = _min_count_option("claims", db_catalog.CLAIMS_FLOOR)
MIN_RECORDS_OPTION = _min_count_option("records", api_catalog.RECORDS_FLOOR)
RUN_ID_OPTION = option(
    "--run-id", "names the run; repeat it to resume after a failure", required=True
)
CATALOG_DB_OPTIONS = (
    option("--jdbc-url", "the catalog's database, in place of the db_catalog table"),
    option("--jdbc-table", "its journal table", default="journal"),
    option(
        "--jdbc-properties",
        "JSON file of connection properties, such as a login",
        type=Path,
    ),
    option("--slices", "parallel reads", type=int, default=8),
)
WEB_CLIENT_OPTIONS = (
    option(
        "--connections", "requests in flight", type=int, default=WebClient.connections
    ),
    option("--retries", "retries per request", type=int, default=WebClient.retries),
)
USED_PAIRS_OPTION = option(
    "--used", "CSV that starts with issn and issn_l, in place of doi_issns"
)
PROVIDER_URLS_HELP = "PROVIDER=URL, with {issn_l} in the URL"
CRAWL_OPTIONS = (
    option("url", "a listing's address, which may contain {listing_id}"),
    option(
        "--listings",
        "how many listings there are, numbered from 1",
        type=int,
        default=1,
    ),
    option(
        "--crawl-date",
        "the date to file it under, if not today",
        type=date.fromisoformat,
    ),
    *WEB_CLIENT_OPTIONS,
)


def _read_registry_lines(
    store: TableStore, args: Namespace, *, newest_only: bool = False
) -> DataFrame:
    if not args.feed:
        return store.read("registry_lines")
    read_feed = (
        registry_files.read_archives
        if args.feed_format == "zip"
        else registry_files.read_files
    )
    return read_feed(store.spark, args.feed, args.feed_date, newest_only=newest_only)


def _load_live_journals(store: TableStore, args: Namespace) -> DataFrame:
    if not args.jdbc_url:
        return db_catalog.stored_live_journals(store)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    table = DatabaseTable(args.jdbc_url, args.jdbc_table, properties)
    return db_catalog.copy_remote(store, table, args.slices)


def _get_crawl_settings(
    store: TableStore, args: Namespace
) -> tuple[DataFrame, str, date, WebClient]:
    listings_df = store.spark.range(1, args.listings + 1).toDF("listing_id")
    crawl_date = args.crawl_date or datetime.now(timezone.utc).date()
    return listings_df, args.url, crawl_date, WebClient(args.connections, args.retries)


@command("init")
def _init(store: TableStore, args: Namespace) -> None:
    """Create any missing core tables as empty tables."""
    maintenance.initialize(store)


@command(
    "load",
    option("table", "a core table", choices=CORE_TABLES, metavar="table"),
    option("path", "Parquet files with its rows"),
    option("--append", "keep the rows it has", action="store_true"),
)
def _load(store: TableStore, args: Namespace) -> None:
    """Load an externally maintained table, such as the curator overrides."""
    df = store.spark.read.parquet(args.path)
    maintenance.load_table(store, args.table, df, append=args.append)


@command(
    "refresh",
    RUN_ID_OPTION,
    *REGISTRY_FEED_OPTIONS,
    MIN_LINES_OPTION,
    USED_PAIRS_OPTION,
    option(
        "--used-by-map",
        "link the ISSNs on DOIs by the refreshed map",
        action="store_true",
    ),
    option(
        "--fetch",
        f"fetch records first: {PROVIDER_URLS_HELP}",
        nargs="+",
        type=_parse_setting,
    ),
    *WEB_CLIENT_OPTIONS,
)
def _refresh(store: TableStore, args: Namespace) -> list[JobOutcome]:
    """Refresh the ISSN map, membership, payloads and titles, and publish them atomically."""
    if args.used and args.used_by_map:
        raise ValueError("give either --used or --used-by-map")
    sources = {}
    if args.used:
        sources["used"] = lambda run_store: journals.read_used_pairs(
            run_store.spark, args.used
        )
    if args.used_by_map:
        sources["used"] = refresh.pairs_from_view
    if args.fetch:
        client = WebClient(args.connections, args.retries)
        sources["providers"] = fetching.ProviderConfig(dict(args.fetch), client)
    lines_df = _read_registry_lines(store, args, newest_only=True)
    return [
        refresh.refresh_journals(
            store, lines_df, args.run_id, args.min_lines, **sources
        )
    ]


@command(
    "refresh-all",
    RUN_ID_OPTION,
    option("--order", "the jobs to run", nargs="+", default=refresh.DEFAULT_ORDER),
    *REGISTRY_FEED_OPTIONS,
    MIN_LINES_OPTION,
    MIN_CLAIMS_OPTION,
    MIN_RECORDS_OPTION,
)
def _refresh_all(store: TableStore, args: Namespace) -> list[JobOutcome]:
    """Run the refresh and both catalog syncs. ISSN list updates are last-write-wins."""
    min_counts = refresh.Floors(args.min_lines, args.min_claims, args.min_records)
    lines_df = _read_registry_lines(store, args, newest_only=True)
    _, outcomes = refresh.refresh_all(
        store, lines_df, args.run_id, args.order, min_counts
    )
    return outcomes


@command("refresh-map", *REGISTRY_FEED_OPTIONS, MIN_LINES_OPTION)
def _refresh_map(store: TableStore, args: Namespace) -> None:
    """Load the latest registry snapshot and the overrides, and mirror the ISSN map."""
    issn_map.refresh(
        store, _read_registry_lines(store, args, newest_only=True), args.min_lines
    )


@command("replay-snapshots", *REGISTRY_FEED_OPTIONS, MIN_LINES_OPTION)
def _replay_snapshots(store: TableStore, args: Namespace) -> None:
    """Apply all pending registry snapshots in date order, skipping invalid ones."""
    issn_map.replay(store, _read_registry_lines(store, args), args.min_lines)


@command("apply-overrides")
def _apply_overrides(store: TableStore, args: Namespace) -> None:
    """Apply curator overrides to the ISSN map without waiting for a snapshot."""
    issn_map.apply_overrides(store)


@command("write-map-history", *REGISTRY_FEED_OPTIONS, MIN_LINES_OPTION)
def _write_map_history(store: TableStore, args: Namespace) -> None:
    """Write the validity intervals of each ISSN to ISSN-L mapping."""
    issn_map.write_history(store, _read_registry_lines(store, args), args.min_lines)


@command("stage-lines", *REGISTRY_FEED_OPTIONS)
def _stage_lines(store: TableStore, args: Namespace) -> None:
    """Stage valid registry lines and quarantine the rest."""
    staging.stage_lines(store, _read_registry_lines(store, args))


@command("update-members", USED_PAIRS_OPTION)
def _update_members(store: TableStore, args: Namespace) -> None:
    """Create journals for the ISSN-Ls in use, and update all ISSN lists from the map."""
    used_pairs_df = (
        journals.read_used_pairs(store.spark, args.used) if args.used else None
    )
    journals.update_members(store, used_pairs_df)


@command(
    "fetch-metadata",
    option("urls", PROVIDER_URLS_HELP, nargs="+", type=_parse_setting),
    option(
        "--run-id", "names the run; repeat it to ask only for what is still unanswered"
    ),
    option("--missing-only", "skip payloads that are stored", action="store_true"),
    *WEB_CLIENT_OPTIONS,
)
def _fetch_metadata(store: TableStore, args: Namespace) -> None:
    """Fetch journal metadata from the crossref and issn providers."""
    providers = fetching.ProviderConfig(
        dict(args.urls), WebClient(args.connections, args.retries)
    )
    fetching.fetch_metadata(
        store, providers, args.run_id, missing_only=args.missing_only
    )


@command("store-responses")
def _store_responses(store: TableStore, args: Namespace) -> None:
    """Store each journal's latest usable responses as its payloads."""
    journals.store_responses(store)


@command("resolve-titles")
def _resolve_titles(store: TableStore, args: Namespace) -> None:
    """Resolve titles and publishers, and delete journals from test publishers."""
    journals.resolve_titles(store)


@command("retire-superseded")
def _retire_superseded(store: TableStore, args: Namespace) -> None:
    """Delete journals with a superseded ISSN-L, and store redirects to their successors."""
    journals.retire_superseded(store)


@command("sync-db-catalog", *CATALOG_DB_OPTIONS, MIN_CLAIMS_OPTION)
def _sync_db_catalog(store: TableStore, args: Namespace) -> None:
    """Replace the database catalog map and update journal ISSN lists from it."""
    db_catalog.sync(store, _load_live_journals(store, args), args.min_claims)


@command("replace-db-map", *CATALOG_DB_OPTIONS)
def _replace_db_map(store: TableStore, args: Namespace) -> None:
    """Replace the database catalog map without updating journals."""
    db_catalog.replace_map(store, _load_live_journals(store, args))


@command("stage-db-claims", *CATALOG_DB_OPTIONS)
def _stage_db_claims(store: TableStore, args: Namespace) -> None:
    """Stage every ISSN listed by an active journal in the database catalog."""
    db_catalog.stage_claims(store, _load_live_journals(store, args))


@command("crawl-api-catalog", *CRAWL_OPTIONS)
def _crawl_api_catalog(store: TableStore, args: Namespace) -> None:
    """Paginate through the API catalog and store the raw responses, unless a page fails."""
    fetching.crawl_catalog(store, *_get_crawl_settings(store, args))


@command("crawl-and-sync", *CRAWL_OPTIONS, MIN_RECORDS_OPTION)
def _crawl_and_sync(store: TableStore, args: Namespace) -> None:
    """Crawl the API catalog, then replace its map and update journal ISSN lists from that crawl."""
    fetching.crawl_and_sync(store, *_get_crawl_settings(store, args), args.min_records)


@command("retrieve-api-catalog")
def _retrieve_api_catalog(store: TableStore, args: Namespace) -> None:
    """Extract the latest crawl's records and export them as JSON."""
    api_catalog.retrieve(store, store.read("api_pages"))


@command(
    "sync-api-catalog",
    option(
        "--documents",
        'JSON files of the form {"journals": [...]}, in place of api_pages',
    ),
    MIN_RECORDS_OPTION,
)
def _sync_api_catalog(store: TableStore, args: Namespace) -> None:
    """Rebuild the API catalog map from the latest crawl and update journal ISSN lists from it."""
    if args.documents:
        records_df = api_catalog.records_in_documents(store.spark, args.documents)
    else:
        records_df = api_catalog.retrieve(store, store.read("api_pages"))
    api_catalog.sync(store, records_df, args.min_records)


@command("replace-api-map")
def _replace_api_map(store: TableStore, args: Namespace) -> None:
    """Replace the API catalog map without updating journals."""
    api_catalog.replace_map(store, api_catalog.retrieve(store, store.read("api_pages")))


@command("stage-api-documents")
def _stage_api_documents(store: TableStore, args: Namespace) -> None:
    """Append the ISSNs from new crawls to the staging table."""
    api_catalog.stage_documents(store, store.read("api_pages"))


@command("accumulate-seen", option("--issns", "CSV of ISSNs, in place of doi_issns"))
def _accumulate_seen(store: TableStore, args: Namespace) -> None:
    """Add the ISSNs currently referenced by DOIs to the cumulative set of seen ISSNs."""
    feed_df = dois.read_seen_feed(store.spark, args.issns) if args.issns else None
    dois.accumulate_seen(store, feed_df)


@command("relink-dois")
def _relink_dois(store: TableStore, args: Namespace) -> None:
    """Update the ISSN-L on every DOI row."""
    dois.relink_dois(store)


@command("assign-journals")
def _assign_journals(store: TableStore, args: Namespace) -> None:
    """Enrich every DOI with its journal, title and publisher."""
    dois.assign_journals(store)


@command("export-journals")
def _export_journals(store: TableStore, args: Namespace) -> None:
    """Export the master list as CSV."""
    exports.export_journals(store)


@command("export-used-issns")
def _export_used_issns(store: TableStore, args: Namespace) -> None:
    """Export the ISSNs referenced by DOIs, with their ISSN-Ls and DOI counts, as CSV."""
    exports.export_used(store)


@command("quarantine-json")
def _quarantine_json(store: TableStore, args: Namespace) -> None:
    """Quarantine JSON values that would make a load fail or silently return no data."""
    staging.quarantine_json(store)


@command("sketch-dois")
def _sketch_dois(store: TableStore, args: Namespace) -> None:
    """Store a mergeable sketch of DOIs per journal and year."""
    statistics.sketch_dois(store)


@command(
    "analyze",
    option("tables", "their names", nargs="+", choices=TABLES, metavar="table"),
)
def _analyze(store: TableStore, args: Namespace) -> None:
    """Register tables in Spark's catalog and refresh their statistics."""
    statistics.analyze_tables(store, args.tables)


@command("compact", option("table", "its name", choices=TABLES, metavar="table"))
def _compact(store: TableStore, args: Namespace) -> None:
    """Compact a table fragmented by appends or upserts into a single directory."""
    store.compact(args.table)


@command(
    "stream",
    option("name", "the stream", choices=STREAMS),
    option("inbox", "the folder in which Parquet files arrive"),
    option("--every", "keep running, with a batch this often, such as '5 minutes'"),
)
def _stream(store: TableStore, args: Namespace) -> None:
    """Process the files that have arrived since the stream last ran."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    STREAMS[args.name](store, args.inbox).trigger(**trigger).start().awaitTermination()


@command(
    "learn",
    option("model", "what to learn", choices=MODELS),
    option("output", "a new folder for its predictions, as Parquet"),
)
def _learn(store: TableStore, args: Namespace) -> None:
    """Train a model, save it in the store, and write its predictions for curators."""
    MODELS[args.model](store).write.parquet(args.output)


@command("locate", option("name", "an export, such as journals_csv, or a table"))
def _locate(store: TableStore, args: Namespace) -> list[JobOutcome]:
    """Print the directory containing the current version of an export or table."""
    print(store.folder(args.name))
    return []


@command("list-superseded")
def _list_superseded(store: TableStore, args: Namespace) -> list[JobOutcome]:
    """Print the directories that the latest version no longer references. Nothing is deleted."""
    for directory in store.superseded_folders():
        print(directory)
    return []


@command(
    "show",
    option("name", "one of: %(choices)s", choices=[*QUERIES, *TABLES], metavar="name"),
    option(
        "--output",
        "write all rows to this new folder as Parquet, in place of printing some",
    ),
    option("--rows", "rows to print", type=int, default=20),
)
def _show(store: TableStore, args: Namespace) -> list[JobOutcome]:
    """Show a report, a table, or a job's dry-run result without modifying the store."""
    query = QUERIES.get(args.name)
    result_df = (
        query(store.spark, store.branch().root) if query else store.read(args.name)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)
    return []


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="masthead", description=__doc__)
    parser.add_argument("--store", required=True, help="folder of the published tables")
    parser.add_argument(
        "--inputs", help="folder of <table>.parquet files to start from"
    )
    parser.add_argument(
        "--name-prefix", default="", help="prefix of names in Spark's catalog"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("masthead").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        store = TableStore(spark, args.store, args.inputs, name_prefix=args.name_prefix)
        outcomes = args.run(store, args)
    except LoadRefused as load_error:
        outcomes = [report_outcome(args.command, load_error)]
    except (MastheadError, ValueError) as error:
        print(f"masthead: {error}", file=sys.stderr)
        return EXIT_FAILED
    if outcomes is None:
        outcomes = [report_outcome(args.command)]
    for outcome in outcomes:
        print(json.dumps(asdict(outcome)))
    return EXIT_REFUSED if any(outcome.refusal for outcome in outcomes) else 0
