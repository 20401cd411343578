"""Approximate nearest neighbor search by Euclidean distance, over learned partitions.

Each vector is stored in the partition that the router ranks highest. Each query probes its
top-ranked partitions, whose vectors are reranked by exact distance. The probe count is calibrated:
a sample of the queries is also run by brute force, and the search probes as many partitions as
that sample needs to reach the target recall.

Queries and vectors are cogrouped into tiles of bounded size, so neither side is broadcast and a
skewed partition is split across tasks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masthead.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    prefetch_batches,
)
from masthead.llm.partitioning import IndexSettings, Router
from masthead.llm.tables import sample_rows, deduplicate_by_id, read_table, workspace
from masthead.scratch import materialize

log = logging.getLogger(__name__)

NUM_NEIGHBORS = 10
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 256
QUERY_STRIDE = 100

# Approximate maximum vectors per tile side, also capped at twice the average partition size.
TILE_ROWS = 16_384

_QUERIES_PER_PASS = 128
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A router, indexed ``rows`` (``partition``, ``vec_id``, ``embedding``) and partition sizes."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


class Calibration(NamedTuple):
    """The number of partitions to probe and the resulting recall, measured against brute force."""

    probes: int
    recall: float


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` rows that are valid for search.

    Drops null ids and vectors that are null, empty, all zero, or have a null or non-finite
    component. Duplicate ids keep only their maximum vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index the vectors from ``filter_valid_vectors`` that have the most common dimensionality."""
    valid_vectors = filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions = (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 1
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)

    sample_df = sample_rows(
        valid_vectors, "vec_id", settings.sample_rows, settings.seed
    )
    sample = np.unique(_to_matrix(sample_df.toArrow(), dimensions), axis=0)
    router = Router.fit(sample if len(sample) else np.zeros((1, dimensions)), settings)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            partition_ids = router.logits(_to_matrix(batch, dimensions)).argmax(axis=1)
            yield batch.append_column("partition", pa.array(partition_ids, pa.int32()))

    rows = materialize(
        valid_vectors.mapInArrow(
            assign_partitions, f"{valid_vectors.schema.toDDL()}, partition int"
        )
    )
    return VectorIndex(router, rows, _count_by_partition(rows, router))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NUM_NEIGHBORS,
    target_recall: float = TARGET_RECALL,
) -> Calibration:
    """Find the minimum probe count that reaches ``target_recall`` on a sample of the queries.

    The sample has at most ``CALIBRATION_QUERIES`` queries and is compared with every vector.
    """
    sample = sample_rows(
        _filter_valid_queries(queries, index),
        "vec_id",
        CALIBRATION_QUERIES,
        "calibration",
    ).toArrow()
    sample, dimensions = sample.sort_by("vec_id"), len(index.router.center)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            neighbors, row_indices = _find_exact_neighbors(sample, batch, k, dimensions)
            yield neighbors.append_column(
                "partition", batch["partition"].take(row_indices)
            )

    ground_truth = _select_top_k(
        index.rows.mapInArrow(search_exact, f"{_RESULT_SCHEMA}, partition int"), k
    ).toArrow()
    if not len(ground_truth):
        return Calibration(1, 1.0)
    partition_ranks = np.argsort(
        index.router.ranking(_to_matrix(sample, dimensions)), axis=1
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = (
        partition_ranks[query_indices, ground_truth["partition"].to_numpy()] + 1
    )
    probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
    return Calibration(probes, float(np.mean(required_probes <= probes)))


def search(
    index: VectorIndex, queries: DataFrame, probes: int, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Find each valid query's ``k`` nearest neighbors in its top ``probes`` partitions.

    The vector with the query's own id is excluded. Additional partitions are probed if these hold
    too few vectors, so a query gets fewer than ``k`` results only if the index has no more.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the distance as ``score``, computed in double
        precision. Ties go to the smaller id.
    """
    router = index.router
    sizes = index.sizes
    dimensions = len(index.router.center)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            ranking = router.ranking(_to_matrix(batch, dimensions))
            preceding_counts = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = (np.arange(router.partitions) < probes) | (
                preceding_counts <= k
            )
            routes = to_list_array(
                ranking[is_probed].astype(np.int32),
                sizes_to_offsets(is_probed.sum(axis=1)),
            )
            yield batch.append_column("routes", routes)

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return pa.table(
            _find_exact_neighbors(query_block, vector_block, k, dimensions)[0]
        )

    with workspace(queries.sparkSession) as persist_result:
        valid_queries = _filter_valid_queries(queries, index)
        routed = materialize(
            valid_queries.mapInArrow(
                route_queries, f"{valid_queries.schema.toDDL()}, routes array<int>"
            )
        )
        routed = routed.select(
            "vec_id", "embedding", F.explode("routes").alias("partition")
        )
        row_blocks = _num_blocks(sizes)
        query_blocks = _num_blocks(_count_by_partition(routed, router))
        left = routed.withColumns(
            {"i": _assign_block(query_blocks), "j": _explode_blocks(row_blocks)}
        )
        index_rows = index.rows
        right = index_rows.withColumns(
            {"i": _explode_blocks(query_blocks), "j": _assign_block(row_blocks)}
        )
        tiles = left.groupBy("partition", "i", "j").cogroup(
            right.groupBy("partition", "i", "j")
        )
        top_k = _select_top_k(tiles.applyInArrow(rerank, _RESULT_SCHEMA), k)
        return persist_result(top_k.select("query_id", "rank", "vec_id", "score"))


def find_nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Search all embeddings at ``location`` for the ten nearest neighbors of every hundredth one.

    ``measured_recall`` is the fraction of true neighbors found for the calibration sample.
    """
    vectors = read_table(spark, location, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    probes, recall = calibrate(index, queries)
    log.info(
        "probing %d of %d partitions; recall %.3f", probes, len(index.sizes), recall
    )
    return search(index, queries, probes).withColumn("measured_recall", F.lit(recall))


def _filter_valid_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    return filter_valid_vectors(queries).filter(
        F.size("embedding") == len(index.router.center)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return (
        flatten_lists(rows["embedding"])
        .astype(np.float64)
        .reshape(len(rows), dimensions)
    )


def _count_by_partition(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _num_blocks(partition_sizes: np.ndarray) -> Column:
    """Return the number of blocks that each row's partition is split into."""
    block_size = np.clip(2 * partition_sizes.mean(), _QUERIES_PER_PASS, TILE_ROWS)
    block_counts = np.maximum(np.ceil(partition_sizes / block_size), 1).astype(int)
    return F.expr(f"array({', '.join(map(str, block_counts))})")[F.col("partition")]


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("vec_id"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _find_exact_neighbors(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int, dimensions: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's exact ``k`` nearest neighbors in ``rows``, and their row indices.

    A matrix product approximates all distances within a known rounding error. Exact distances are
    computed only for rows that could be in the top ``k`` given that error.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries, dimensions)
    vectors = _to_matrix(rows, dimensions)
    sq_norms = (vectors**2).sum(axis=1)
    tolerance = 8 * dimensions * np.finfo(np.float64).eps
    result_query_ids = [ids[:0]]
    row_indices = [ids[:0]]
    scores = [sq_norms[:0]]
    for start in range(0, len(query_vectors) * bool(len(ids)), _QUERIES_PER_PASS):
        chunk = slice(start, start + _QUERIES_PER_PASS)
        sq_norm_sums = (query_vectors[chunk] ** 2).sum(axis=1)[:, None] + sq_norms
        approx_sq_dists = sq_norm_sums - 2 * query_vectors[chunk] @ vectors.T
        error = sq_norm_sums * tolerance
        kth = min(k, len(ids) - 1)
        prune_mask = (
            approx_sq_dists - error
            > np.partition(approx_sq_dists + error, kth, axis=1)[:, [kth]]
        )
        for query_id, query_vector, is_pruned in zip(
            query_ids[chunk], query_vectors[chunk], prune_mask
        ):
            candidates = np.flatnonzero(~is_pruned & (ids != query_id))
            distances = np.sqrt(
                np.cumsum((vectors[candidates] - query_vector) ** 2, axis=1)[:, -1]
            )
            top_k = np.lexsort((ids[candidates], distances))[:k]
            result_query_ids.append(np.full(len(top_k), query_id))
            row_indices.append(candidates[top_k])
            scores.append(distances[top_k])
    result_query_ids, row_indices, scores = map(
        np.concatenate, (result_query_ids, row_indices, scores)
    )
    neighbors = pa.record_batch(
        {"query_id": result_query_ids, "vec_id": ids[row_indices], "score": scores}
    )
    return neighbors, row_indices
