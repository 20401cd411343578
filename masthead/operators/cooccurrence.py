"""Co-occurrence counts that tolerate heavily skewed group sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.operators.grouping import top_row_per_key
from masthead.operators.skew import join_in_blocks, join_lookup
from masthead.scratch import materialize

# Groups with more partners than this are never collected into one row or exploded per item.
WIDE_GROUP_THRESHOLD = 32


def find_top_partners(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Find the partner that shares the most groups with each item.

    Args:
        items: Distinct ``group`` and ``item`` rows, stored or materialized.
        partners: Distinct ``group`` and ``partner`` rows, stored or materialized.

    Returns:
        ``item``, ``partner`` and the number of shared groups, ``votes``. Ties go to the greatest
        ``partner`` value. Items that share no group with any partner are omitted.
    """
    group_sizes = partners.groupBy("group").count()
    wide_groups = materialize(
        group_sizes.filter(F.col("count") > WIDE_GROUP_THRESHOLD).select("group")
    )
    narrow_partners = join_lookup(partners, wide_groups, ["group"], "left_anti")
    partner_lists = narrow_partners.groupBy("group").agg(
        F.collect_list("partner").alias("partners")
    )
    votes = (
        join_lookup(items, partner_lists, ["group"], "inner")
        .select("item", F.explode("partners").alias("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("votes"))
    )
    if not wide_groups.isEmpty():
        wide_inputs = (
            join_lookup(df, wide_groups, ["group"], "left_semi")
            for df in (items, partners)
        )
        votes = _add_wide_votes(votes, *map(materialize, wide_inputs))
    return top_row_per_key(votes, ["item"], ["votes", "partner"])


def _add_wide_votes(
    narrow_votes: DataFrame, items: DataFrame, partners: DataFrame
) -> DataFrame:
    """Add exact vote counts from wide groups to the counts from narrow groups.

    An item's profile is its set of wide groups. Items with the same profile get the same wide
    votes, so these are counted once per profile. An item's top partner either also has narrow
    votes or is the top partner for its profile, so no other candidates are needed.
    """
    profiles = materialize(
        items.groupBy("item").agg(_set_digest("group").alias("profile"))
    )
    representatives = profiles.groupBy("profile").agg(F.min("item").alias("item"))
    profile_groups = materialize(
        join_lookup(items, representatives, ["item"], "inner").drop("item")
    )
    wide_votes = materialize(
        join_in_blocks(profile_groups, partners, ["group"])
        .groupBy("profile", "partner")
        .agg(F.count("*").alias("wide_votes"))
    )
    votes_with_profile = materialize(
        join_lookup(materialize(narrow_votes), profiles, ["item"])
    )
    combined = join_lookup(
        votes_with_profile, wide_votes, ["profile", "partner"]
    ).select(
        "item",
        "partner",
        (F.col("votes") + F.coalesce("wide_votes", F.lit(0))).alias("votes"),
    )
    top_per_profile = top_row_per_key(
        wide_votes, ["profile"], ["wide_votes", "partner"]
    )
    wide_only = join_lookup(profiles, top_per_profile, ["profile"], "inner")
    return combined.union(wide_only.select("item", "partner", "wide_votes"))


def count_shared_groups(memberships: DataFrame) -> DataFrame:
    """Count the groups shared by each pair of items, given ``group`` and ``item`` rows.

    Nearly all groups contain a single item and are filtered out before the self-join. Groups with
    identical items are deduplicated and weighted by their count. Every pair generated from the
    remaining groups appears in the result, so there are no candidate pairs to verify.

    Returns:
        ``item_a`` and ``item_b`` (with ``item_a < item_b``), the ``shared`` group count, and each
        item's total group count, ``groups_a`` and ``groups_b``.
    """
    deduped = materialize(memberships.select("group", "item").distinct())
    profiles = deduped.groupBy("group").agg(
        F.count("*").alias("size"), _set_digest("item").alias("profile")
    )
    multi_item_groups = materialize(
        profiles.filter(F.col("size") > 1)
        .groupBy("profile", "size")
        .agg(F.min("group").alias("group"), F.count("*").alias("copies"))
        .drop("profile")
    )
    members = materialize(join_lookup(deduped, multi_item_groups, ["group"], "inner"))
    left = members.select("group", F.col("item").alias("item_a"), "copies")
    right = members.select("group", F.col("item").alias("item_b"))
    pairs = materialize(
        join_in_blocks(left, right, ["group"])
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("shared"))
    )

    totals = materialize(deduped.groupBy("item").count())
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, totals.toDF(f"item_{side}", f"groups_{side}"), [f"item_{side}"]
        )
    return pairs.select("item_a", "item_b", "shared", "groups_a", "groups_b")


def _set_digest(column: str) -> Column:
    """Aggregate any number of distinct values into an order-independent 128-bit hash."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(2)))
