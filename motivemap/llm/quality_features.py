"""Quality classifier features: structural statistics, hashed words and hashed metadata."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motivemap.llm.arrays import (
    build_list_array,
    count_items,
    list_lengths,
    dictionary_encode_lists,
    split_words,
)
from motivemap.llm.training import SparseRows

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&@^~=+_",
    b"|<>[]{}/\\",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_CLASS_TABLE = np.array(
    [[value in byte_class for byte_class in _BYTE_CLASSES] for value in range(256)],
    float,
)
_NUM_WORD_STATISTICS = 6
# Statistics occupy the first columns of each row, followed by the hashed features.
NUM_STATISTICS = len(_BYTE_CLASSES) + _NUM_WORD_STATISTICS


def extract_features(
    texts: pa.Array, metadata: pa.ListArray, buckets: int
) -> SparseRows:
    """Build a row of ``NUM_STATISTICS + buckets`` features from each text and its metadata hashes.

    Log-scaled word counts are L2-normalised so that long texts don't outweigh short ones.
    """
    vocabulary, word_ids = dictionary_encode_lists(split_words(texts))
    lowercased = (
        pc.utf8_lower(vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(zlib.crc32, lowercased), np.uint32)[
        word_ids.flatten().to_numpy()
    ]
    n_words = list_lengths(word_ids)
    doc_indices = np.arange(len(texts))
    rows, columns, counts = count_items(build_list_array(hashes % buckets, n_words))
    term_weights = np.log1p(counts)
    term_weights /= np.sqrt(np.bincount(rows, term_weights**2))[rows]
    statistics = np.column_stack(
        [
            _byte_class_features(texts),
            *_word_statistics(texts, hashes, n_words, rows, counts),
        ]
    )
    metadata_hashes = metadata.flatten().to_numpy()
    coo_parts = [
        (
            doc_indices.repeat(NUM_STATISTICS),
            np.tile(np.arange(NUM_STATISTICS), len(texts)),
            statistics.flat,
        ),
        (
            doc_indices.repeat(list_lengths(metadata)),
            NUM_STATISTICS + metadata_hashes % buckets,
            np.ones(len(metadata_hashes)),
        ),
        (rows, NUM_STATISTICS + columns, term_weights),
    ]
    rows, columns, values = map(np.concatenate, zip(*coo_parts))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows), columns[order], values[order].astype(np.float32)
    )


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return each byte class's fraction, square-rooted to better separate rare from absent."""
    byte_arrays = (
        np.frombuffer(text, np.uint8) for text in texts.cast(pa.binary()).to_pylist()
    )
    counts = np.array([np.bincount(values, minlength=256) for values in byte_arrays])
    return np.sqrt(
        counts @ _BYTE_CLASS_TABLE / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )


def _word_statistics(
    texts: pa.Array,
    hashes: np.ndarray,
    n_words: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
) -> list[np.ndarray]:
    """Compute log word count, log bytes per word, and four repetition metrics."""
    num_docs = len(texts)
    divisor = np.maximum(n_words, 1)
    doc_indices = np.arange(num_docs).repeat(n_words)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    trigram_hashes = (hashes[:-2] * np.uint32(31) + hashes[1:-1]) * np.uint32(
        31
    ) + hashes[2:]
    doc_trigrams = build_list_array(
        trigram_hashes[doc_indices[2:] == doc_indices[:-2]], np.maximum(n_words - 2, 0)
    )
    trigram_rows, _, trigram_counts = count_items(doc_trigrams)
    return [
        np.log1p(n_words),
        np.log1p(pc.binary_length(texts).to_numpy() / divisor),
        np.bincount(rows, counts - 1, num_docs) / divisor,
        np.sqrt(np.bincount(rows, counts * (counts - 1.0), num_docs)) / divisor,
        np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=num_docs) / divisor,
        np.bincount(trigram_rows, trigram_counts - 1, num_docs) / divisor,
    ]
