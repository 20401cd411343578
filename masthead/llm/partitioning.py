"""Learn a vector space partitioning from the k-nearest-neighbor (k-NN) graph of a sample.

The graph is split into balanced partitions with a small edge cut, so most of a point's neighbors
share its partition. A small classifier then generalizes the partitioning to any vector (Dong et
al., "Learning space partitions for nearest neighbor search", 2020).
"""

from dataclasses import dataclass

import numpy as np

from masthead.llm.adam import Adam, Weights

_ROWS_PER_PASS = 512
_SMOOTHING_STEPS = 20
_SWAP_STEPS = 30
_MAX_INPUT_MAGNITUDE = 100.0


@dataclass(frozen=True)
class IndexSettings:
    """Hyperparameters for learning the partitions.

    Attributes:
        sample_rows: Maximum number of vectors sampled for training. All vectors are indexed.
        max_partitions: Maximum number of partitions.
        min_sample_per_partition: Minimum points per partition. Small samples get fewer partitions.
        graph_degree: Number of neighbors per point in the k-NN graph.
        hidden: Size of the classifier's hidden layer.
        steps: Number of classifier training steps.
        seed: Random seed for sampling, weight initialization and batch selection.
    """

    sample_rows: int = 8192
    max_partitions: int = 128
    min_sample_per_partition: int = 64
    graph_degree: int = 10
    hidden: int = 128
    steps: int = 300
    seed: int = 0


@dataclass(frozen=True)
class Router:
    """A classifier that predicts which partitions contain a vector's nearest neighbors."""

    center: np.ndarray
    scale: float
    weights: Weights

    @classmethod
    def fit(cls, sample: np.ndarray, settings: IndexSettings) -> "Router":
        """Fit a router on a non-empty sample of distinct vectors."""
        rng = np.random.default_rng(settings.seed)
        center = np.median(sample, axis=0)
        rms_deviations = np.sqrt(np.mean((sample - center) ** 2, axis=1))
        supported_partitions = len(sample) // settings.min_sample_per_partition
        n_partitions = int(np.clip(supported_partitions, 1, settings.max_partitions))
        shapes = {
            "hidden": (len(center) + 1, settings.hidden),
            "output": (settings.hidden, n_partitions),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        router = cls(center, float(np.median(rms_deviations)) or 1.0, weights)
        if n_partitions > 1:
            points = router._inputs(sample)
            neighbors = build_knn_graph(
                points, min(settings.graph_degree, len(points) - 1)
            )
            labels = partition_graph(points, neighbors, n_partitions, rng)
            neighborhood_labels = np.column_stack([labels, labels[neighbors]])
            router._train(points, neighborhood_labels, settings.steps, rng)
        return router

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return self.weights["output"].shape[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalized log probability of each partition for each vector."""
        hidden = np.maximum(self._inputs(vectors) @ self.weights["hidden"], 0)
        return hidden @ self.weights["output"]

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Standardize and clip vectors, then append a constant feature in place of bias terms."""
        scaled = np.clip(
            (vectors - self.center) / self.scale,
            -_MAX_INPUT_MAGNITUDE,
            _MAX_INPUT_MAGNITUDE,
        )
        return np.column_stack([scaled, np.ones(len(vectors))]).astype(np.float32)

    def _train(
        self,
        points: np.ndarray,
        neighborhood_labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on soft labels: the partition distribution of each point and its neighbors."""
        optimizer = Adam(self.weights)
        one_hot = np.eye(self.partitions, dtype=np.float32)
        for step in range(steps):
            batch = rng.integers(len(points), size=_ROWS_PER_PASS)
            hidden = np.maximum(points[batch] @ self.weights["hidden"], 0)
            logits = hidden @ self.weights["output"]
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            d_logits = exp_logits / exp_logits.sum(axis=1, keepdims=True) - one_hot[
                neighborhood_labels[batch]
            ].mean(1)
            d_hidden = (d_logits @ self.weights["output"].T) * (hidden > 0)
            gradients = {
                "hidden": points[batch].T @ d_hidden,
                "output": hidden.T @ d_logits,
            }
            optimizer.step(gradients, 0.01 * (1 - step / steps))


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of each point's ``k`` nearest neighbors, excluding itself."""
    squared_norms = (points**2).sum(axis=1)
    neighbors = []
    for start in range(0, len(points), _ROWS_PER_PASS):
        distances = (
            squared_norms - 2 * points[start : start + _ROWS_PER_PASS] @ points.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbors.append(np.argpartition(distances, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(neighbors)


def partition_graph(
    points: np.ndarray,
    neighbors: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign points to ``n_partitions`` balanced partitions by recursive graph bisection."""

    def assign_labels(
        rows: np.ndarray, edges: np.ndarray, first_label: int, n_labels: int
    ) -> None:
        if n_labels == 1:
            labels[rows] = first_label
            return
        n_left = n_labels // 2
        is_left = _bisect(points[rows], edges, len(rows) * n_left // n_labels, rng)
        for mask, start, count in (
            (is_left, first_label, n_left),
            (~is_left, first_label + n_left, n_labels - n_left),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            assign_labels(rows[mask], subgraph_edges, start, count)

    labels = np.zeros(len(points), np.int64)
    rows = np.arange(len(points))
    directed_edges = np.array([np.repeat(rows, neighbors.shape[1]), neighbors.ravel()])
    assign_labels(
        rows, np.hstack([directed_edges, directed_edges[::-1]]), 0, n_partitions
    )
    return labels


def _bisect(
    points: np.ndarray, edges: np.ndarray, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of ``left_size`` points with a small edge cut. ``edges`` must be symmetric."""

    def sum_over_neighbors(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], len(points))

    # Neighbor averaging moves the principal-axis projection towards the graph's smoothest direction.
    centered = points - points.mean(axis=0)
    projections = centered @ np.linalg.eigh(centered.T @ centered)[1][:, -1]
    degrees = np.maximum(sum_over_neighbors(np.ones(len(points))), 1)
    for _ in range(_SMOOTHING_STEPS):
        projections = (projections + sum_over_neighbors(projections) / degrees) / 2
    sides = np.ones(len(points))
    sides[np.argsort(projections)[:left_size]] = -1

    # Pairwise swaps preserve balance. Move only a subset per step so neighbors do not oscillate.
    for _ in range(_SWAP_STEPS):
        gains = -sides * sum_over_neighbors(sides)
        candidates = np.argsort(-gains, kind="stable")[rng.random(len(points)) < 0.3]
        left = candidates[sides[candidates] < 0]
        right = candidates[sides[candidates] > 0]
        pairs = np.array([left[: len(right)], right[: len(left)]])
        sides[pairs[:, gains[pairs].sum(axis=0) > 0]] *= -1
    return sides < 0
