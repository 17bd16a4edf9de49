"""Brute-force NumPy reference implementations for verifying the vector computations."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from motivemap.plans.dataset_sql import VECTORS
from motivemap.sources.tables import create_literal_table
from tests.support import run_sql


def load_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted call IDs and their vectors."""
    table = run_sql(data_dir, f"SELECT call_id, vector FROM ({VECTORS}) ORDER BY 1")
    return table["call_id"].to_numpy(), np.array(table["vector"].to_pylist())


def make_points_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Create an ``(id, vector)`` DataFrame with sequential IDs starting at 0."""
    schema = {"id": "bigint", "vector": "array<double>"}
    return create_literal_table(spark, enumerate(vectors.tolist()), schema)


def columns(df: DataFrame, sort_col: str, *col_names: str) -> np.ndarray:
    """Collect the given columns into a matrix, with rows sorted by ``sort_col``."""
    table = df.toArrow().sort_by(sort_col)
    return np.column_stack([table[name].to_numpy() for name in col_names])


def pairwise_distances(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    """Return the Euclidean distance matrix between ``left`` and ``right``.

    If ``right`` is omitted, compare ``left`` with itself and set the diagonal to infinity.
    """
    distances = np.array(
        [
            np.linalg.norm(row - (left if right is None else right), axis=1)
            for row in left
        ]
    )
    if right is None:
        np.fill_diagonal(distances, np.inf)
    return distances


def nearest(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest neighbours, breaking ties by lowest index."""
    return np.argsort(distances, axis=1, kind="stable")[
        :, : min(k, np.isfinite(distances[0]).sum())
    ]


def principal_directions(vectors: np.ndarray, n_components: int) -> np.ndarray:
    """Return the sign-normalized principal directions from an SVD, one per row."""
    directions = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)[2][
        :n_components
    ]
    return np.array([row * np.sign(row[np.abs(row).argmax()]) for row in directions])


def pca_scores(vectors: np.ndarray) -> np.ndarray:
    """Project the centred vectors onto the first ten principal components."""
    centred = vectors - vectors.mean(axis=0)
    return (centred[:, None, :] * principal_directions(vectors, 10)).sum(axis=2)


def affinities(
    points: np.ndarray, perplexity: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symmetric t-SNE affinity matrix and the neighbour graph's adjacency matrix."""
    distances = pairwise_distances(points)
    probs = np.zeros_like(distances)
    adjacency = np.zeros(distances.shape, dtype=bool)
    for row, neighbours in enumerate(nearest(distances, 3 * perplexity + 1)):
        probs[row, neighbours] = _gaussian_probabilities(
            distances[row, neighbours] ** 2 - distances[row].min() ** 2, perplexity
        )
        adjacency[row, neighbours] = True
    return (probs + probs.T) / (2 * len(points)), adjacency | adjacency.T


def trustworthiness(points: np.ndarray, embedding: np.ndarray, k: int = 10) -> float:
    """Score an embedding: 1 if all its neighbours are true neighbours, about 0.5 if random."""
    n = len(points)
    ranks = (
        np.argsort(
            np.argsort(pairwise_distances(points), axis=1, kind="stable"), axis=1
        )
        + 1
    )
    neighbour_ranks = np.take_along_axis(
        ranks, nearest(pairwise_distances(embedding), k), axis=1
    )
    return 1 - 2 * np.maximum(neighbour_ranks - k, 0).sum() / (
        n * k * (2 * n - 3 * k - 1)
    )


def _gaussian_probabilities(
    shifted_sq_dists: np.ndarray, perplexity: int
) -> np.ndarray:
    ties = shifted_sq_dists == shifted_sq_dists.min()
    if len(shifted_sq_dists) <= perplexity:
        return np.full(len(shifted_sq_dists), 1 / len(shifted_sq_dists))
    if ties.sum() >= perplexity:
        return ties / ties.sum()
    low, high = 1e-12, 1e12
    for _ in range(60):
        beta = np.sqrt(low * high)
        probs = (
            np.exp(-beta * shifted_sq_dists) / np.exp(-beta * shifted_sq_dists).sum()
        )
        entropy = -(probs[probs > 0] * np.log(probs[probs > 0])).sum()
        low, high = (beta, high) if entropy > np.log(perplexity) else (low, beta)
    return probs
