"""Hamming distance similarity join on 64-bit fingerprints using anchor points.

Each fingerprint is replicated to the anchors of a covering code within the covering radius plus
``reach``, and fingerprints are compared per anchor (Afrati et al., "Anchor-points algorithms for
Hamming and edit distances using MapReduce", 2014). Both sides of a matching pair are replicated, so
each needs only half the threshold: both lie within that distance of their midpoint and are sent to
the anchor covering it. At a threshold of 4, a fingerprint has about 166 anchors out of 2**36, so
unrelated fingerprints rarely collide, even among billions.

Near-duplicates do cause skew. A hot anchor is split into a few slices that are compared pairwise.
An anchor that would need more slices is replaced by the individual points it covers. These form a
covering code of radius 0, which needs only one comparison per member. The work per fingerprint is
therefore bounded regardless of how many neighbours it has.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.errors import ConfigurationError
from motivemap.llm.covering_code import ANCHOR_BITS, Anchors
from motivemap.operators.components import min_component_labels
from motivemap.operators.joins import broadcast_if_small, shuffle_partitions
from motivemap.sources.storage import checkpoint

SLICE_SIZE = 2048
MAX_SLICES = 16

_SAMPLES_PER_SLICE = 16
_PAIRS_PER_FOREST = 250_000
_POINTS_PER_BATCH = 100_000
_COMPARISON_BATCH_SIZE = 8192
# A cell is dense if at least this many of its rows match the row directly after them.
_DENSE_CELL_THRESHOLD = 8

# Takes cells and fingerprints, sorted by cell, and yields (2, n) arrays of edge endpoints.
_Linker = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    reach: int | None = None,
    slice_size: int = SLICE_SIZE,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints into near-duplicate clusters.

    The connected components are the same as for all pairs within ``max_distance``, but tasks emit
    spanning forests to avoid materializing every pair in a dense cluster.
    Any ``reach`` from half of ``max_distance`` (the default) to all of it gives the same result.
    An anchor with more than about ``slice_size`` members is split across tasks, into at most
    ``max_slices`` slices or else into individual points. Neither setting affects the result.
    """
    half_distance = -(-max_distance // 2)
    reach = half_distance if reach is None else reach
    if not 0 <= reach <= max_distance <= 2 * reach:
        raise ConfigurationError(
            "The reach must lie between half the distance and all of it."
        )
    anchors = Anchors(reach)
    repartitioned = fingerprints.select("fingerprint").repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    hot_anchors = _estimate_hot_anchors(fingerprints, anchors, slice_size)
    replicas = _replicate_to_anchors(repartitioned, anchors)
    anchor_linker = partial(_find_cell_edges, anchors, max_distance)
    max_required_slices = hot_anchors.agg(F.max("slices")).first()[0]
    if max_required_slices is None:
        return _link_within_cells(
            replicas.withColumnRenamed("anchor", "cell"), anchor_linker
        )
    with_slices = replicas.join(broadcast_if_small(hot_anchors), "anchor", "left")
    is_oversized = F.coalesce("slices", F.lit(0)) > max_slices
    edges = _link_within_cells(
        _assign_tile_cells(with_slices.filter(~is_oversized)), anchor_linker
    )
    if max_required_slices <= max_slices:
        return edges
    points = _assign_point_cells(
        with_slices.filter(is_oversized), anchors, half_distance
    )
    return edges.union(
        _link_within_cells(points, partial(_find_hub_edges, max_distance))
    )


def _replicate_to_anchors(fingerprints: DataFrame, anchors: Anchors) -> DataFrame:
    # Each extra bit of reach increases the replication factor about tenfold.
    chunk_size = max(1, 100_000 // 10**anchors.reach)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                words = batch["fingerprint"].to_numpy()[start : start + chunk_size]
                word_idx, anchor_ids = anchors.around(words)
                yield pa.record_batch(
                    {"anchor": anchor_ids, "fingerprint": words[word_idx]}
                )

    return fingerprints.mapInArrow(replicate, "anchor bigint, fingerprint bigint")


def _estimate_hot_anchors(
    fingerprints: DataFrame, anchors: Anchors, slice_size: int
) -> DataFrame:
    """Estimate ``(anchor, slices)`` for hot anchors from a sample. Affects only partitioning."""
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    sample = fingerprints.select("fingerprint").sample(
        samples_per_slice / slice_size, seed=0
    )
    counts = (
        _replicate_to_anchors(sample, anchors)
        .groupBy("anchor")
        .count()
        .filter(f"count > {samples_per_slice}")
    )
    return checkpoint(
        counts.selectExpr("anchor", f"ceil(count / {samples_per_slice}) AS slices")
    )


def _assign_tile_cells(replicas: DataFrame) -> DataFrame:
    """Return ``(cell, fingerprint)``, where a cell is an anchor or a pair of a hot anchor's slices.

    The anchor is preserved in the low bits of the cell id.
    """
    tile = (
        f"shiftleft(xxhash64(least(own, other), greatest(own, other)), {ANCHOR_BITS})"
    )
    return (
        replicas.selectExpr("*", "pmod(hash(fingerprint, anchor), slices) AS own")
        .selectExpr(
            "*", "explode_outer(array_remove(sequence(0, slices - 1), own)) AS other"
        )
        .selectExpr(f"anchor | if(slices IS NULL, 0, {tile}) AS cell", "fingerprint")
    )


def _assign_point_cells(replicas: DataFrame, anchors: Anchors, reach: int) -> DataFrame:
    """Return ``(cell, fingerprint)`` per point within ``reach`` covered by a replica's anchor."""

    def expand_to_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = _generate_bit_masks(reach)
        chunk_size = max(1, _POINTS_PER_BATCH // len(masks))
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                words = chunk["fingerprint"].to_numpy().repeat(len(masks))
                points = words ^ np.tile(masks, len(chunk))
                covered = np.isin(
                    anchors.nearest(points), chunk["anchors"].flatten().to_numpy()
                )
                yield pa.record_batch(
                    {"cell": points[covered], "fingerprint": words[covered]}
                )

    # There are few rows, but each is expensive to process, so partitions must not be coalesced.
    repartitioned = replicas.repartition(
        shuffle_partitions(replicas.sparkSession), "fingerprint"
    )
    grouped = repartitioned.groupBy("fingerprint").agg(
        F.collect_list("anchor").alias("anchors")
    )
    return grouped.mapInArrow(expand_to_points, "cell bigint, fingerprint bigint")


def _generate_bit_masks(max_bits: int) -> np.ndarray:
    """Return all signed 64-bit masks with at most ``max_bits`` bits set."""
    bits = [1 << position for position in range(64)]
    masks = [
        sum(subset)
        for count in range(max_bits + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _link_within_cells(members: DataFrame, linker: _Linker) -> DataFrame:
    """Return spanning forests of the edges ``linker`` finds in ``(cell, fingerprint)`` rows."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            pairs
            for cells, words in _rebatch_by_cell(batches)
            for pairs in linker(cells, words)
        )
        return (_build_spanning_forest(a, b) for a, b in _batch_pairs(edges))

    sorted_members = members.repartition("cell").sortWithinPartitions("cell")
    return sorted_members.mapInArrow(build_forests, "a bigint, b bigint")


def _batch_pairs(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer arrays with one column per pair, flushing at ``_PAIRS_PER_FOREST`` or end of input."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= _PAIRS_PER_FOREST:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into arrays of cells and fingerprints without splitting any cell."""
    remainder = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [remainder, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, remainder = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield remainder


def _find_cell_edges(
    anchors: Anchors, max_distance: int, cells: np.ndarray, words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield pairs for sparse cells and spanning trees for dense ones, which have too many pairs."""
    matches_next = (cells[1:] == cells[:-1]) & (
        _hamming_distances(words[1:], words[:-1]) <= max_distance
    )
    matched_cells, counts = np.unique(cells[1:][matches_next], return_counts=True)
    dense_cells = matched_cells[counts >= _DENSE_CELL_THRESHOLD]
    for start, end in zip(
        np.searchsorted(cells, dense_cells),
        np.searchsorted(cells, dense_cells, "right"),
    ):
        yield from _spanning_trees(words[start:end], max_distance)
    is_sparse = ~np.isin(cells, dense_cells)
    yield from _find_canonical_pairs(
        anchors, max_distance, cells[is_sparse], words[is_sparse]
    )


def _spanning_trees(unvisited: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield tree edges by breadth-first search, never comparing already connected fingerprints."""
    while len(unvisited) > 1:
        queue, unvisited = unvisited[:1], unvisited[1:]
        while len(queue) and len(unvisited):
            frontier = queue[: max(1, _COMPARISON_BATCH_SIZE // len(unvisited))]
            adjacency = _hamming_distances(frontier[:, None], unvisited) <= max_distance
            found = adjacency.any(axis=0)
            yield np.stack(
                [unvisited[found], frontier[adjacency[:, found].argmax(axis=0)]]
            )
            queue = np.append(queue[len(frontier) :], unvisited[found])
            unvisited = unvisited[~found]


def _find_close_pairs(
    cells: np.ndarray, words: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield matching pairs within each cell by comparing rows at increasing offsets."""
    left = np.arange(len(cells))
    for offset in range(1, len(cells)):
        left = left[left + offset < len(cells)]
        left = left[cells[left] == cells[left + offset]]
        if not len(left):
            return
        if len(
            matches := left[
                _hamming_distances(words[left], words[left + offset]) <= max_distance
            ]
        ):
            yield np.stack([cells[matches], words[matches], words[matches + offset]])


def _find_canonical_pairs(
    anchors: Anchors, max_distance: int, cells: np.ndarray, words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each matching pair only at its midpoint's anchor, to deduplicate across anchors."""
    for cell, a, b in _batch_pairs(_find_close_pairs(cells, words, max_distance)):
        is_canonical = anchors.nearest(_hamming_midpoints(a, b)) == cell & (
            (1 << ANCHOR_BITS) - 1
        )
        yield np.stack([a[is_canonical], b[is_canonical]])


def _find_hub_edges(
    max_distance: int, points: np.ndarray, words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield edges from each point's fingerprints to its hub, the fingerprint nearest that point.

    At a matching pair's midpoint, the hub is at least as close as the nearer endpoint, so it is
    within ``max_distance`` of both.
    """
    order = np.lexsort((_hamming_distances(points, words), points))
    hubs = words[order[np.searchsorted(points, points)]]
    matches_hub = (hubs != words) & (_hamming_distances(hubs, words) <= max_distance)
    yield np.stack([words[matches_hub], hubs[matches_hub]])


def _build_spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one star graph per connected component."""
    nodes, endpoints = np.unique(np.r_[a, b], return_inverse=True)
    roots = nodes[min_component_labels(*np.split(endpoints, 2), len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _hamming_midpoints(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute each pair's midpoint by flipping every other differing bit of the smaller value."""
    midpoints, diff_bits = np.minimum(a, b), a ^ b
    while diff_bits.any():
        midpoints ^= diff_bits & -diff_bits
        diff_bits &= diff_bits - 1
        diff_bits &= diff_bits - 1
    return midpoints
