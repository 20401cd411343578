"""Link chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to the shared scratch directory, so losing an executor costs at
most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masthead.operators import merge
from masthead.operators.skew import fits_broadcast, join_lookup
from masthead.scratch import materialize

ENDED = "ended"
DANGLING = "dangling"
CYCLE = "cycle"


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve every node to the end of its chain, regardless of chain length.

    Uses pointer jumping: each iteration extends a walk by the walk of its current end node,
    doubling the distance covered.

    Args:
        links: One row per ``node``, with the ``next`` node or null, and a ``label`` of any type.

    Returns:
        ``node``, ``outcome``, ``end``, ``hops`` and ``end_label``. The outcome is ``ENDED`` at a
        node with no successor, which supplies ``end_label``; ``DANGLING`` at an id with no row;
        or ``CYCLE``, with null ``end`` and ``hops``.
    """
    is_pending = F.isnull("outcome")
    initial_walks = links.select(
        "node",
        F.when(F.isnull("next"), ENDED).alias("outcome"),
        F.coalesce("next", "node").alias("end"),
        F.isnotnull("next").cast("int").alias("hops"),
        F.when(F.isnull("next"), F.col("label")).alias("end_label"),
    )
    walks = _advance_walks(initial_walks)

    # Most chains are now resolved. Later iterations need only pending walks and their end nodes.
    resolved = walks.filter(~is_pending)
    pending = walks.filter(is_pending)
    frontier = pending.select(F.col("end").alias("node")).distinct()
    active = pending.union(merge.semi_join(resolved, frontier, ["node"]))

    # If an iteration resolves no walks, all remaining walks lead into cycles.
    previous_count = None
    pending_count = pending.count()
    while pending_count not in (0, previous_count):
        active = _advance_walks(active)
        previous_count = pending_count
        pending_count = active.filter(is_pending).count()

    return merge.upsert(resolved, active, ["node"]).select(
        "node",
        F.coalesce("outcome", F.lit(CYCLE)).alias("outcome"),
        F.when(~is_pending, F.col("end")).alias("end"),
        F.when(~is_pending, F.col("hops")).alias("hops"),
        "end_label",
    )


def _advance_walks(walks: DataFrame) -> DataFrame:
    is_pending = F.isnull("outcome")
    targets = walks.select(
        F.col("node").alias("end"),
        F.struct("outcome", "end", "hops", "end_label").alias("target"),
    )
    advanced = join_lookup(walks.filter(is_pending), targets, ["end"]).select(
        "node",
        F.when(F.isnull("target"), DANGLING)
        .otherwise(F.col("target.outcome"))
        .alias("outcome"),
        F.coalesce("target.end", "end").alias("end"),
        F.try_add("hops", F.coalesce("target.hops", F.lit(0))).alias("hops"),
        "target.end_label",
    )
    return materialize(walks.filter(~is_pending).union(advanced))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its connected ``component``.

    Each iteration relabels every node as itself or a neighbor, which contracts the graph without
    splitting any component, and drops the resulting self-loops. Choosing the neighbor by a
    reseeded hash shrinks even a long chain by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Args:
        edges: Nodes ``a`` and ``b``; a null ``b`` adds ``a`` without an edge. Direction does not
            affect the result, but the first iteration relabels ``a`` as ``b``, so edges that
            point from members to hubs are contracted immediately.

    Returns:
        Every ``node`` with its ``component``, which is the id of one of the component's nodes.
    """
    neighbor = F.when(F.col("b") != F.col("node"), F.col("b"))
    labels = materialize(
        edges.select(F.explode(F.array_compact(F.array("a", "b"))).alias("node"), "b")
        .groupBy("node")
        .agg(F.coalesce(F.min(neighbor), "node").alias("component"))
    )
    edges = edges.filter(F.col("a") != F.col("b"))
    relabelings = [labels]
    while True:
        edges = materialize(_contract_edges(edges, labels))
        if edges.isEmpty():
            return _compose_relabelings(relabelings)
        labels = materialize(_choose_neighbors(edges, seed=len(relabelings)))
        relabelings.append(labels)


def _compose_relabelings(relabelings: list[DataFrame]) -> DataFrame:
    """Apply successively smaller relabelings to the first one, which is shuffled at most once."""
    components, *remaining = relabelings
    if len(remaining) > 1 and not fits_broadcast(remaining[0]):
        remaining = [materialize(_compose_relabelings(remaining))]
    for labels in remaining:
        components = _relabel_nodes(components, "component", labels)
    return components


def _choose_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = [
        F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("id"))
        for end in ("a", "b")
    ]
    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    return endpoints.groupBy("node").agg(
        F.min(F.least(*sort_keys))["id"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels).filter(
        F.col("a") != F.col("b")
    )
    return relabeled.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = join_lookup(df, lookup, [column])
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")
