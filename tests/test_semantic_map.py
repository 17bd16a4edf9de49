import logging

import numpy as np
import pytest
from motivemap.operators.components import connected_components
from motivemap.operators.regions import connected_regions
from motivemap.sources.tables import create_literal_table
from tests import brute_force

COORDINATE_COLUMNS = ("embedding_x", "embedding_y")


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        next_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels
        labels = next_labels


def test_connected_components_merges_path_and_star_graphs_in_small_batches(spark):
    nodes = np.random.default_rng(0).permutation(600).tolist()
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[301:590]),
    ]
    edges += [(nodes[590], nodes[591])] * 3 + [(nodes[592], nodes[592])]
    edges_df = create_literal_table(
        spark, sorted(edges), {"a": "bigint", "b": "bigint"}
    )
    actual = connected_components(edges_df, edges_per_merge=40).toPandas()
    components = {frozenset(group.node) for _, group in actual.groupby("component")}
    assert len(actual) == 593
    assert components == set(
        map(frozenset, (nodes[:300], nodes[300:590], nodes[590:592], nodes[592:593]))
    )


def test_connected_regions_with_dense_clusters_near_distance_threshold(spark):
    rng = np.random.default_rng(1)
    clusters = [
        corner + 0.2 * rng.random((150, 2))
        for corner in ([0, 0], [1.19, 0], [-1.21, 0], [0.9, 1.2])
    ]
    coordinates = np.vstack(
        [
            *clusters,
            [[9, 9], [10, 9], [11 + 1e-9, 9], [1e300, 0], [2e300, 0], [2e300, 0.5]],
        ]
    )
    rows = [(point_id, 0, x, y) for point_id, (x, y) in enumerate(coordinates.tolist())]
    points_df = create_literal_table(
        spark, rows, {"id": "bigint", "layer": "int", "x": "double", "y": "double"}
    )
    actual = brute_force.columns(
        connected_regions(points_df, 1.0, witnesses=3), "id", "region_id", "region_size"
    )
    expected = label_connected_components(
        np.hypot(*(coordinates[:, None] - coordinates).T) <= 1
    )
    np.testing.assert_array_equal(
        actual, np.column_stack([expected, np.bincount(expected)[expected]])
    )
