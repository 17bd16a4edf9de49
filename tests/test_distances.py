import numpy as np
import pytest

from motivemap.functions.distances import (
    find_nearest_neighbours,
    enclosing_radii,
    iter_candidate_leaves,
)
from tests import brute_force

RNG = np.random.default_rng(5)
VECTOR_DATASETS = {
    "clusters": RNG.normal(size=(3200, 32))
    + 4 * RNG.normal(size=(8, 32)).repeat(400, 0),
    "lattice with ties": RNG.integers(0, 6, (1500, 4)).astype(float),
    "all equal": np.ones((1100, 3)),
    "extreme outlier": np.vstack([RNG.normal(size=(1500, 4)), np.full((1, 4), 3e38)]),
    "far from the origin": 1e9 + RNG.integers(0, 50, (1500, 3)),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_nearest_neighbour_search_matches_brute_force(shape):
    vectors = VECTOR_DATASETS[shape]
    radii = enclosing_radii(vectors, vectors, 6)
    query_indices, neighbour_indices, distances = find_nearest_neighbours(
        vectors, vectors, 6, radii
    )
    actual = neighbour_indices[
        np.lexsort((neighbour_indices, distances, query_indices))
    ].reshape(-1, 6)
    expected = brute_force.nearest(brute_force.pairwise_distances(vectors, vectors), 6)
    np.testing.assert_array_equal(actual, expected)


def test_candidate_search_prunes_leaves_of_other_clusters():
    vectors = VECTOR_DATASETS["clusters"]
    candidates = iter_candidate_leaves(
        vectors, vectors, enclosing_radii(vectors, vectors, 6)
    )
    assert (
        sum(len(queries) * len(leaf) for queries, leaf in candidates)
        < len(vectors) ** 2 / 4
    )
