from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from motivemap.llm import queries
from motivemap.llm.anchor_join import link_fingerprints
from motivemap.llm.covering_code import BLOCKS, Anchors
from motivemap.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import index_by_doc_id, documents, prose, read_texts


def simhash(text: str) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_edges(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng, fingerprints: np.ndarray, n_bits: int) -> np.ndarray:
    bit_positions = rng.random((len(fingerprints), 64)).argsort(axis=1)[:, :n_bits]
    return fingerprints ^ np.bitwise_or.reduce(1 << bit_positions, axis=1)


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in read_texts(corpus).items()
    }
    components = connected_components(fingerprints, brute_force_edges(fingerprints, 4))
    expected = {
        doc_id: (f"{fp:016x}", components[doc_id])
        for doc_id, fp in fingerprints.items()
    }
    assert (
        index_by_doc_id(
            queries.near_copies(spark, corpus), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("code", set(BLOCKS), ids=lambda code: str(code.length))
def test_each_block_code_is_perfect(code):
    words = np.arange(1 << code.length)
    syndromes = code.syndromes(words[np.bitwise_count(words) <= code.radius])
    assert sorted(syndromes) == list(range(1 << code.check_bits))


def test_fingerprints_at_hamming_distance_four_share_an_anchor():
    rng = np.random.default_rng(0)
    anchors = Anchors(reach=2)
    fingerprints = rng.integers(-(2**63), 2**63, 10_000)
    (idx_a, anchors_a), (idx_b, anchors_b) = anchors.around(
        fingerprints
    ), anchors.around(flip_random_bits(rng, fingerprints, 4))
    shared = np.intersect1d(
        idx_a << 36 | anchors_a, idx_b << 36 | anchors_b, assume_unique=True
    )
    assert len(set(shared >> 36)) == len(fingerprints)
    assert len(idx_a) / len(fingerprints) < 170


@pytest.mark.parametrize(
    "max_distance, settings",
    [
        *((max_distance, {}) for max_distance in (0, 3, 4, 5)),
        (4, {"reach": 4}),
        (4, {"slice_size": 8}),
        (4, {"slice_size": 4, "max_slices": 3}),
        *(
            (max_distance, {"slice_size": 1, "max_slices": 1})
            for max_distance in (1, 3, 4)
        ),
    ],
)
def test_preserves_connectivity_in_chains_and_dense_clusters(
    spark, max_distance, settings
):
    rng = np.random.default_rng(1)
    steps = [rng.integers(-(2**63), 2**63, 30)]
    for n_bits in (4, 1, 5, 3, 4, 2, 6):
        steps.append(flip_random_bits(rng, steps[-1], n_bits))
    fingerprints = np.unique(
        np.concatenate([*steps, flip_random_bits(rng, np.full(100, -1), 3)])
    )
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = link_fingerprints(df, max_distance, **settings).collect()
    nodes = {fp: fp for fp in fingerprints.tolist()}
    assert connected_components(nodes, edges) == connected_components(
        nodes, brute_force_edges(nodes, max_distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    df = spark.range(1024).selectExpr("id AS fingerprint")
    assert link_fingerprints(df, 4).count() < 20 * 1024


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    variants = [
        flip_random_bits(rng, np.full(150, -(2**40)), n_bits)
        for n_bits in (2, 3, 4, 5, 6)
    ]
    fingerprints = np.unique(np.concatenate(variants))
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4
    ).collect()
    nodes = {fp: fp for fp in fingerprints.tolist()}
    assert connected_components(nodes, edges) == connected_components(
        nodes, brute_force_edges(nodes, 4)
    )


def test_oversized_clusters_one_bit_beyond_max_distance_are_not_merged(
    spark, as_if_large
):
    df = spark.range(2048).selectExpr("id % 1024 + shiftleft(31 * (id div 1024), 59)")
    fingerprints = [row[0] for row in df.collect()]
    edges = link_fingerprints(
        df.toDF("fingerprint"), 4, slice_size=16, max_slices=4
    ).collect()
    assert connected_components(fingerprints, edges) == {
        fp: fp & ~1023 for fp in fingerprints
    }


def test_large_group_of_exact_and_near_duplicates_forms_one_component(
    spark, as_if_large
):
    original = prose(0, 2000)
    texts = [
        prose(1),
        *[original.upper()] * 600,
        *(f"{original} {n}" for n in range(50)),
    ]
    components = index_by_doc_id(
        near_duplicate_groups(documents(spark, texts)), "component_id"
    )
    assert components == {n: min(n, 1) for n in range(len(texts))}


def test_dedup_preserves_columns_of_edge_case_rows(unruly):
    deduped_df = drop_near_duplicates(unruly)
    assert deduped_df.dtypes == unruly.dtypes
    assert index_by_doc_id(deduped_df, "fingerprint") == {1: "extra", None: "extra"}
