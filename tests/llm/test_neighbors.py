"""Tests for nearest-neighbor search against brute force, and for learned partition balance."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from masthead.llm import neighbors, partitioning
from tests.support import make_dataframe, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbors(vectors, query_ids):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = []
    for query_id in query_ids:
        distances = np.sqrt(((matrix - matrix[ids == query_id]) ** 2).sum(axis=1))
        nearest = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :10
        ]
        results += [
            (query_id, rank, ids[row], distances[row])
            for rank, row in enumerate(nearest, 1)
        ]
    return np.array(sorted(results)).reshape(-1, 4)


def test_partitions_are_balanced_and_preserve_clusters():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(0, 5, (6, 8)), 50, axis=0) + rng.normal(size=(300, 8))
    graph = partitioning.build_knn_graph(points, 5)
    labels = partitioning.partition_graph(points, graph, 6, rng)
    assert np.bincount(labels).tolist() == [50] * 6
    assert (labels[graph] == labels[:, None]).mean() > 0.95


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    points = 1000 + rng.normal(0, 4, (12, 6))[np.arange(1500) % 12]
    points += rng.normal(size=points.shape)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-100))
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [None] + [1.0] * 5,
        [math.nan] * 6,
        [-math.inf] * 6,
        [1.0],
    ]
    rows = [*vectors.items(), (5, vectors[5]), (None, vectors[0])]
    rows += [(2000 + 100 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, rows).withColumns(
        {"partition": F.lit("x"), "score": F.lit("x")}
    )

    index = neighbors.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert index.sizes.sum() == len(vectors)
    result_df = neighbors.search(index, queries_df, probes=index.router.partitions)
    expected = brute_force_neighbors(vectors, range(-100, 1400, 100))
    assert np.array(sorted(result_df.collect())) == pytest.approx(expected)
    probes, recall = neighbors.calibrate(index, queries_df)
    assert (probes <= index.router.partitions / 3, recall >= 0.95) == (True, True)


@pytest.mark.parametrize("size", [0, 1, 4])
def test_search_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = {n: [1.0, float(n)] for n in range(size)}
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    index = neighbors.build_index(vectors_df)
    result_df = neighbors.search(
        index, vectors_df, neighbors.calibrate(index, vectors_df).probes
    )
    assert (
        sorted(map(list, result_df.collect()))
        == brute_force_neighbors(vectors, vectors).tolist()
    )


def test_recall_on_sample_data(spark, data_folder):
    embeddings = pq.read_table(data_folder / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    ground_truth = set(
        map(
            tuple,
            brute_force_neighbors(vectors, [n for n in vectors if n % 100 == 0])[
                :, [0, 2]
            ],
        )
    )
    result_df = neighbors.find_nearest_embeddings(spark, str(data_folder / "sf0.1"))
    recall = len(
        ground_truth & set(collect_rows(result_df, "query_id", "vec_id"))
    ) / len(ground_truth)
    assert result_df.count() == len(ground_truth)
    assert result_df.first().measured_recall == pytest.approx(recall)
    assert recall >= 0.95
