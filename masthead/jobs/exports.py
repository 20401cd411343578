"""CSV exports for downstream systems. ``TableStore.folder`` locates an export's current files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.plans import dois
from masthead.sources.csv_files import read_csv, write_csv
from masthead.sources.named_tables import scratch_table
from masthead.store import Transaction, TableStore

JOURNALS_EXPORT = "journals_csv"
USED_ISSNS_EXPORT = "used_issns_csv"
USED_ISSNS_VIEW = "used_issns"

_JOURNAL_SCHEMA = (
    "issn_l string, issns string, title string, publisher string,"
    " api_raw_crossref string, api_raw_issn string"
)
_USED_ISSN_SCHEMA = "issn string, issn_l string, doi_count bigint"


def export_journals(store: TableStore) -> str:
    """Export the master list with ISSN lists serialized as JSON, replacing the previous export."""
    serialized = store.read("journals").withColumn("issns", F.to_json("issns"))
    with store.change() as txn:
        return txn.export(JOURNALS_EXPORT, partial(write_csv, serialized))


def read_journals_export(spark: SparkSession, path: str) -> DataFrame:
    """Load an exported master list. The CSV round trip is lossless."""
    serialized = read_csv(spark, path, _JOURNAL_SCHEMA)
    return serialized.withColumn("issns", F.from_json("issns", "array<string>"))


def create_used_issns_view(store: TableStore, map_table: str = "issn_map") -> None:
    """Create the ``used_issns`` view: ISSNs on DOIs, with DOI count and ISSN-L from ``map_table``."""
    doi_counts = dois.count_dois(store.read("doi_issns"), "issn")
    used_issns = doi_counts.join(store.read(map_table), "issn", "left").select(
        "issn", "issn_l", "doi_count"
    )
    used_issns.createOrReplaceTempView(USED_ISSNS_VIEW)


def export_view(txn: Transaction, view_name: str, export_name: str) -> str:
    """Materialize a named view or table into a scratch table, then export it."""
    with scratch_table(txn.store.spark.table(view_name)) as materialized:
        return txn.export(export_name, partial(write_csv, materialized))


def export_used(store: TableStore, map_table: str = "issn_map") -> str:
    """Recreate the ``used_issns`` view from the current tables and export it."""
    create_used_issns_view(store, map_table)
    with store.change() as txn:
        return export_view(txn, USED_ISSNS_VIEW, USED_ISSNS_EXPORT)


def export_journals_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export the master list to CSV and read it back."""
    return read_journals_export(
        spark, export_journals(TableStore.for_trial(spark, location))
    )


def export_used_issns(spark: SparkSession, location: str) -> DataFrame:
    """Export the ISSNs on DOIs, with their ISSN-L and DOI count, to CSV and read them back."""
    return read_csv(
        spark, export_used(TableStore.for_trial(spark, location)), _USED_ISSN_SCHEMA
    )
