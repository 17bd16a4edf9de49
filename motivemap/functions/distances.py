"""Task-local distance computations between two bounded batches of vectors."""

from collections.abc import Iterator

import numpy as np

# Sentinel for an unknown radius: exceeds any distance between floats, but squares without overflow.
UNBOUNDED_RADIUS = 1e150

# Number of single-precision values that fit in a CPU core's cache.
CACHE_BLOCK_VALUES = 2**18
# Error tolerance for squared distances from a matrix product, relative to the squared norms.
FLOAT_TOLERANCE = 1e-12

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
Groups = tuple[np.ndarray, np.ndarray]

_VALUES_PER_CHUNK = 2**21
_LEAF_ROWS = 256
_MIN_LEAVES = 4


def row_chunks(
    n_rows: int, n_columns: int, max_values: int = _VALUES_PER_CHUNK
) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_values`` elements, with at least one row each."""
    step = max(max_values // max(n_columns, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows. Fast, but subject to rounding error."""
    result = left @ (-2 * right.T)
    result += np.square(left).sum(axis=1)[:, None]
    result += np.square(right).sum(axis=1)
    return np.maximum(result, 0, out=result)


def enclosing_radii(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on the distance from each query to its ``k``-th nearest point."""
    if len(points) < k:
        return np.full(len(queries), UNBOUNDED_RADIUS)
    left, right = _bounding_factors(queries, points, side=1)
    sq_radii = np.empty(len(queries))
    # Keeping only the minimum of each small group barely loosens the bound and leaves less to sort.
    group_size = max(len(points) // max(24 * k, 512), 1)
    for rows in row_chunks(len(queries), len(points)):
        upper_bounds = left[rows] @ right[:, : len(points) // group_size * group_size]
        if group_size > 1:
            upper_bounds = upper_bounds.reshape(len(upper_bounds), group_size, -1).min(
                axis=1
            )
        upper_bounds.partition(k - 1, axis=1)
        sq_radii[rows] = upper_bounds[:, k - 1]
    return np.sqrt(sq_radii)


def find_nearest_neighbours(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray,
    leaves: Groups | None = None,
) -> Pairs:
    """Find up to ``k`` nearest neighbours of each query within its radius.

    Returns query indices, point indices and distances, ordered by query. Each query searches only
    the leaves in range, where one matrix product prunes most candidates. The remaining distances
    are computed exactly, so that ties are preserved and broken by the lower point index. Pass
    ``approximate_kmeans(points)`` as ``leaves`` to reuse the clustering across searches.
    """
    left, right = _bounding_factors(queries, points, side=-1)
    radii = radii.copy()
    empty_idx = np.empty(0, np.int64)
    parts = [(empty_idx, empty_idx, np.empty(0))]
    n_buffered = 0
    for leaf_queries, leaf in iter_candidate_leaves(queries, points, radii, leaves):
        factors, vectors = right[:, leaf], points[leaf]
        for rows in row_chunks(len(leaf_queries), len(leaf), CACHE_BLOCK_VALUES):
            chunk = leaf_queries[rows]
            lower_bounds = left[chunk] @ factors
            query_idx, point_idx = _indices_within_radii(lower_bounds, radii[chunk])
            if len(query_idx) > 4 * k * len(chunk):
                leaf_radii = enclosing_radii(queries[chunk], vectors, k)
                radii[chunk] = np.minimum(radii[chunk], leaf_radii)
                query_idx, point_idx = _indices_within_radii(lower_bounds, radii[chunk])
            query_idx, distances = chunk[query_idx], np.empty(len(query_idx))
            for pairs in row_chunks(
                len(query_idx), 4 * points.shape[1], CACHE_BLOCK_VALUES
            ):
                diffs = queries.take(query_idx[pairs], axis=0) - vectors.take(
                    point_idx[pairs], axis=0
                )
                distances[pairs] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            parts.append((query_idx, leaf[point_idx], distances))
            if (n_buffered := n_buffered + len(query_idx)) > max(
                2 * k * len(queries), CACHE_BLOCK_VALUES
            ):
                parts = [_merge_top_k_pairs(parts, k)]
                n_buffered = 0
    return _merge_top_k_pairs(parts, k)


def iter_candidate_leaves(
    queries: np.ndarray,
    points: np.ndarray,
    radii: np.ndarray,
    leaves: Groups | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each leaf cluster, yield the indices of queries that may be in range and of its points.

    Queries are clustered too. The distance from a query to a point is bounded below by its
    projection onto the line between their centroids. Unlike a bounding ball or box, this bound
    remains effective in high dimensions.
    """
    if min(len(queries), len(points)) < _MIN_LEAVES * _LEAF_ROWS:
        yield np.arange(len(queries)), np.arange(len(points))
        return
    (query_centres, query_labels), (leaf_centres, leaf_labels) = approximate_kmeans(
        queries
    ), leaves or approximate_kmeans(points)
    tolerance = FLOAT_TOLERANCE * max(
        np.einsum("ij,ij->i", rows, rows).max() for rows in (queries, points)
    )
    centre_distances = np.sqrt(
        squared_distances(leaf_centres, query_centres) + tolerance
    )
    projections = (
        np.einsum("ij,ij->i", queries, query_centres[query_labels])
        - leaf_centres @ queries.T
    )
    for index, centre in enumerate(leaf_centres):
        leaf = np.flatnonzero(leaf_labels == index)
        leaf_bounds = (points[leaf] @ (query_centres - centre).T).max(
            axis=0
        ) + tolerance
        in_range = (
            projections[index] - leaf_bounds[query_labels]
            <= radii * centre_distances[index, query_labels]
        )
        yield np.flatnonzero(in_range), leaf


def top_k_pair_indices(
    query_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs, ordered by query, distance and point."""
    order = np.argsort(distances)
    order = order[np.argsort(query_idx[order], kind="stable")]
    query_idx = query_idx[order]
    distances = distances[order]
    ties = (query_idx[1:] == query_idx[:-1]) & (distances[1:] == distances[:-1])
    if ties.any():
        tied = np.r_[ties, False] | np.r_[False, ties]
        order[tied] = order[tied][
            np.lexsort((point_idx[order[tied]], distances[tied], query_idx[tied]))
        ]
    is_top_k = np.ones(len(query_idx), bool)
    is_top_k[k:] = query_idx[k:] != query_idx[: max(len(query_idx) - k, 0)]
    return order[is_top_k]


def _merge_top_k_pairs(parts: list[Pairs], k: int) -> Pairs:
    """Merge results into the top ``k`` pairs per query, ranking only queries that exceed ``k``."""
    query_idx, point_idx, distances = map(np.concatenate, zip(*parts))
    # Downcast because narrow integer types sort fastest.
    sort_keys = query_idx.astype(np.min_scalar_type(query_idx.max(initial=0)))
    exceeds_k = (np.bincount(query_idx) > k)[query_idx]
    ranked = top_k_pair_indices(
        sort_keys[exceeds_k], point_idx[exceeds_k], distances[exceeds_k], k
    )
    selected = np.r_[np.flatnonzero(~exceeds_k), np.flatnonzero(exceeds_k)[ranked]]
    selected = selected[np.argsort(sort_keys[selected], kind="stable")]
    return query_idx[selected], point_idx[selected], distances[selected]


def approximate_kmeans(vectors: np.ndarray) -> Groups:
    """Form small clusters with two k-means iterations and return the centroids and labels."""
    centres = vectors[::_LEAF_ROWS]
    for _ in range(2):
        half_sq_norms = np.square(centres).sum(axis=1) / 2
        chunks = row_chunks(len(vectors), 2 * len(centres), CACHE_BLOCK_VALUES)
        labels = np.concatenate(
            [(vectors[r] @ centres.T - half_sq_norms).argmax(axis=1) for r in chunks]
        )
        used_labels = np.flatnonzero(np.bincount(labels))
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in used_labels]
        )
    return centres, np.searchsorted(used_labels, labels)


def _bounding_factors(
    queries: np.ndarray, points: np.ndarray, side: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product tightly bounds the pairwise squared distances.

    ``side`` is 1 for upper bounds and -1 for lower bounds. The margin covers the product's
    worst-case floating-point error. This allows single precision, which is twice as fast, whenever
    the values fit its range.
    """
    queries, points = queries - points[0], points - points[0]
    sq_norms = [np.square(rows).sum(axis=1) for rows in (queries, points)]
    finfo = np.finfo(np.float32 if max(map(np.max, sq_norms)) < 1e30 else np.float64)
    margin = side * 2 * (queries.shape[1] + 8)
    query_sq_norms, point_sq_norms = (
        x + margin * (x * finfo.eps + finfo.tiny) for x in sq_norms
    )
    left = np.column_stack([queries, query_sq_norms, np.ones(len(queries))])
    right = np.vstack([-2 * points.T, np.ones(len(points)), point_sq_norms])
    return left.astype(finfo.dtype), right.astype(finfo.dtype)


def _indices_within_radii(
    sq_dists: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of squared distances within their row's squared radius."""
    sq_radii = np.minimum(np.square(radii), np.finfo(sq_dists.dtype).max).astype(
        sq_dists.dtype
    )
    return np.divmod(np.flatnonzero(sq_dists <= sq_radii[:, None]), sq_dists.shape[1])
