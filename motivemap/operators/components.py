"""Connected components by repeated local contraction.

Each task contracts the components in its own partition of the edges. Nodes that appear in several
partitions link these local components, leaving a much smaller graph for the next pass. With
representatives chosen by hash, the number of passes is logarithmic in the graph's size, regardless
of its diameter (Lacki et al., "Connected components at scale via local contractions", 2018).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motivemap.operators.joins import lookup_join
from motivemap.sources.storage import checkpoint

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected integer edge list ``(a, b)``.

    Each component is identified by one of its nodes. The first pass uses the input partitioning,
    so co-locating edges that are likely to share nodes improves performance.
    """
    merge = partial(_merge_locally, edges_per_merge=edges_per_merge)
    # Sorting keeps a node's edges together and makes task retries deterministic.
    merged = checkpoint(
        edges.selectExpr("a", "b", "xxhash64(a) AS a_lot", "xxhash64(b) AS b_lot")
        .sortWithinPartitions("a", "b")
        .mapInArrow(merge, "node bigint, root bigint")
        .selectExpr(
            "*", "min_by(root, xxhash64(root)) OVER (PARTITION BY node) AS parent"
        )
        .distinct()
    )
    parents = merged.filter("root = parent").select("node", "parent")
    remaining = merged.filter("root != parent")
    if remaining.isEmpty():
        return parents.withColumnRenamed("parent", "component")
    contracted = remaining.selectExpr(
        "stack(2, root, parent, parent, root) AS (a, b)"
    ).distinct()
    by_node = contracted.repartitionByRange("a", "b")
    components = connected_components(by_node, edges_per_merge).withColumnRenamed(
        "node", "parent"
    )
    joined = lookup_join(parents, components, ["parent"], spread_by="node")
    return joined.selectExpr("node", "coalesce(component, parent) AS component")


def _merge_locally(
    batches: Iterator[pa.RecordBatch], edges_per_merge: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), edges_per_merge):
            buffer.append(batch.slice(start, edges_per_merge))
            if sum(map(len, buffer)) >= edges_per_merge:
                yield _find_roots(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield _find_roots(pa.Table.from_batches(buffer))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the node with the lowest hash in its component."""
    endpoints = np.r_[edges["a"].to_numpy(), edges["b"].to_numpy()]
    hashes = np.r_[edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()]
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices], kind="stable")
    nodes, (a, b) = nodes[hash_order], np.split(np.argsort(hash_order)[inverse], 2)
    return pa.record_batch(
        {"node": nodes, "root": nodes[min_component_labels(a, b, len(nodes))]}
    )


def min_component_labels(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the lowest node reachable via edges ``(a, b)``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[a] != root[b]
        a, b = root[a][unmerged], root[b][unmerged]
    return root
