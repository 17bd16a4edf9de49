import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motivemap.llm import queries
from motivemap.llm.best_fit import best_fit_decreasing
from motivemap.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from motivemap.llm.tokenization import CachedWordEncoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    prose,
    read_texts,
)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def brute_force_bin_loads(sizes, capacity) -> list[int]:
    """Return sorted best-fit decreasing bin loads, using a linear scan over the bins."""
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in loads if load + size <= capacity), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def get_bin_loads(placements) -> list[int]:
    """Return sorted bin loads from ``(bin, offset, size)`` tuples, asserting there are no gaps."""
    loads = defaultdict(int)
    for bin_id, offset, size in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += size
    return sorted(loads.values())


def test_layout_covers_all_tokens_and_matches_brute_force_best_fit(
    spark, corpus, ids_of
):
    expected = []
    for doc_id, text in read_texts(corpus).items():
        ids = np.array([*ids_of(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    rows = queries.packing_layout(spark, corpus).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = get_bin_loads((row.sequence_id, row.offset, row.length) for row in rows)
    assert loads == brute_force_bin_loads([row.length for row in rows], 4096)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_best_fit_decreasing_matches_brute_force(sizes, capacity):
    bins, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    assert get_bin_loads(zip(bins, offsets, sizes)) == brute_force_bin_loads(
        sizes, capacity
    )


def test_rejects_oversized_item():
    with pytest.raises(ValueError):
        best_fit_decreasing(np.array([9]), 8)


def test_grouped_packing_is_partition_independent_with_bounded_overhead(spark):
    length_expr = "1 + int(pow(pmod(hash(id), 100), 2) / 100) AS length"
    pieces_df = spark.range(8000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    baseline, repartitioned = (
        index_by_doc_id(pack_pieces(df, 128, 2000), "sequence_id", "offset", "length")
        for df in (pieces_df, pieces_df.repartition(5))
    )
    loads = get_bin_loads(baseline.values())
    assert (
        baseline == repartitioned
        and max(loads) <= 128
        and len(loads) <= ceil(sum(loads) / 128) + 4
    )


def test_splits_only_documents_exceeding_capacity(spark, path, ids_of):
    pieces_df = tokenize_and_split(
        documents(spark, ["a a a", "a a a a", None]), path, 1, capacity=4
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, capacity=4)).collect()
    (a_id,) = ids_of("a")
    assert sorted(
        (s.doc_ids, s.offsets, list(np.frombuffer(s.ids, "<u4"))) for s in sequences
    ) == [
        ([0], [0], [a_id, a_id, a_id, 1]),
        ([1], [0], [a_id, a_id, a_id, a_id]),
        ([1, 2], [0, 1], [1, 1]),
    ]


def test_cache_hits_and_evictions_do_not_affect_token_ids(path, ids_of):
    encoder = CachedWordEncoder(Tokenizer.from_file(path), remembered_bytes=3000)
    for seed in (0, 0, 1, 2, 1, 0):
        texts = [prose(seed), *EDGE_CASE_TEXTS[1:]]
        assert encoder(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_edge_case_rows_are_packed_once_per_doc_id(unruly, ids_of):
    texts = {1: prose(1), 2: prose(1), None: prose(2) + " CC BY-NC"}
    packed_df = pack_pieces(queries.training_pieces(unruly))
    assert index_by_doc_id(packed_df, "length") == {
        n: len(ids_of(text)) + 1 for n, text in texts.items()
    }
