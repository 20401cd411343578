"""The ISSN to ISSN-L map. Precedence: manual overrides, then the registry, then stored values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead.operators import merge
from masthead.operators.grouping import top_row_per_key

STORED, FEED, MANUAL = "stored", "feed", "manual"


def with_overrides(issn_map: DataFrame, manual_map: DataFrame) -> DataFrame:
    """Return ``issn`` and ``issn_l`` after manual overrides. A null override unmaps the ISSN."""
    return merge.upsert(issn_map.select("issn", "issn_l"), manual_map, ["issn"])


def apply_listings(
    stored_map: DataFrame, listings: DataFrame, manual_map: DataFrame
) -> DataFrame:
    """Upsert the listings from any number of accepted snapshots, then apply manual overrides.

    Keeping the latest listing per ISSN is equivalent to applying the snapshots in order, but needs
    only one shuffle. A listing never replaces a mapping from a newer snapshot, and no ISSN is ever
    deleted. ``origin`` records the source of each ISSN-L.
    """
    feed_df = listings.withColumnRenamed("feed_date", "last_feed_date")
    candidates = stored_map.withColumn("is_fed", F.lit(False)).unionByName(
        feed_df.withColumn("is_fed", F.lit(True))
    )
    latest = top_row_per_key(candidates, ["issn"], ["last_feed_date", "is_fed"])
    latest = latest.withColumn(
        "origin", F.when(F.col("is_fed"), FEED).otherwise(STORED)
    )
    overrides = manual_map.withColumn("origin", F.lit(MANUAL))
    return merge.upsert_columns(latest.drop("is_fed"), overrides, ["issn"])
