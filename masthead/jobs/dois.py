"""Jobs that process the ISSNs associated with DOIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.operators import guards, merge
from masthead.plans import dois, issn_map
from masthead.schemas import TABLES
from masthead.sources.csv_files import handed_over, read_csv
from masthead.store import TableStore

_SEEN_COLUMNS = TABLES["seen_issns"].columns


def accumulate_seen(store: TableStore, feed: DataFrame | None = None) -> DataFrame:
    """Insert new ISSNs into the append-only ``seen_issns`` table and return them.

    ``feed`` contains the ISSNs currently on DOIs, as loaded by ``read_seen_feed``. If omitted,
    they are exported from ``doi_issns``.
    """
    if feed is None:
        distinct_issns = store.read("doi_issns", "issn").dropna().distinct()
        with handed_over(distinct_issns, _SEEN_COLUMNS) as loaded_feed:
            return accumulate_seen(store, loaded_feed)
    guards.require_unique_key(feed, ["issn"])
    with store.change() as txn:
        return txn.append(
            "seen_issns", merge.anti_join(feed, store.read("seen_issns"), ["issn"])
        )


def read_seen_feed(spark: SparkSession, path: str) -> DataFrame:
    """Load a warehouse's CSV export of ISSNs.

    In a single-column file, a null is a blank line, which Spark's CSV reader skips. Blank lines
    are restored as null rows so that key validation rejects the feed.
    """
    blank_lines = spark.read.text(path).filter(F.col("value") == "")
    return read_csv(spark, path, _SEEN_COLUMNS).union(blank_lines.select(F.lit(None)))


def relink_dois(store: TableStore) -> DataFrame:
    """Rewrite ``doi_issns`` with the current ISSN-Ls from the map and the manual overrides."""
    mappings = issn_map.with_overrides(store.read("issn_map"), store.read("manual_map"))
    return store.publish("doi_issns", dois.relink(store.read("doi_issns"), mappings))


def assign_journals(store: TableStore) -> DataFrame:
    """Publish ``doi_journals``, which maps each DOI to its journal, title and publisher."""
    tables = map(store.read, ("doi_issns", "issn_map", "journals"))
    return store.publish("doi_journals", dois.doi_journals(*tables))


def accumulate_seen_issns(spark: SparkSession, location: str) -> DataFrame:
    """Return all ISSNs ever seen on a DOI, flagging those added by this run."""
    store = TableStore.for_trial(spark, location)
    existing_issns = store.read("seen_issns").withColumn("is_new", F.lit(False))
    return existing_issns.union(
        accumulate_seen(store).withColumn("is_new", F.lit(True))
    )


def relink_doi_issns(spark: SparkSession, location: str) -> DataFrame:
    """Return every DOI row with its current ISSN-L, flagging the rows that changed."""
    return relink_dois(TableStore.for_trial(spark, location))


def resolve_doi_journals(spark: SparkSession, location: str) -> DataFrame:
    """Return each DOI's journal, title and publisher, based on its latest deposit."""
    return assign_journals(TableStore.for_trial(spark, location))
