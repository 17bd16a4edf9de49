"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, so a large group of duplicates costs no more than
a single text. ``anchor_join`` finds matching pairs among the distinct fingerprints.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from motivemap.llm.anchor_join import link_fingerprints
from motivemap.llm.arrays import (
    build_list_array,
    split_batches,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from motivemap.llm.corpus import (
    select_id_and_text,
    join_document_lookup,
    deduplicate_by_id,
    exclude_documents,
)
from motivemap.operators.components import connected_components
from motivemap.sources.storage import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` per row, with the fingerprint as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    return select_id_and_text(documents).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept)`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long text is not
    truncated. Rows are deduplicated by ``doc_id``. A null id is kept only if it has no matches.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = checkpoint(
        compute_fingerprints(
            deduplicate_by_id(select_id_and_text(documents)), shingle_words
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        checkpoint(link_fingerprints(distinct_fingerprints, max_distance))
    )
    members = checkpoint(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = join_document_lookup(members, canonical_ids, "component").select(
        "fingerprint", "component_id"
    )
    return join_document_lookup(
        fingerprints, component_lookup, "fingerprint"
    ).selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns."""
    deduplicated = deduplicate_by_id(documents)
    groups = near_duplicate_groups(deduplicated, shingle_words, max_distance)
    return exclude_documents(deduplicated, groups.filter("NOT kept"))


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, shingle_counts = _shingle_hashes(batch["text"], shingle_words)
        fingerprints = _majority_bits(hashes, shingle_counts)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text."""
    words = split_words(pc.ascii_lower(texts))
    flat_words = words.flatten()
    n_words = list_lengths(words)
    # Join all words with single spaces so that every shingle is a slice of one buffer.
    buffer = pc.binary_join(
        build_list_array(flat_words.cast(pa.binary()), [len(flat_words)]), b" "
    )[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(flat_words).to_numpy() + 1)
    doc_offsets = lengths_to_offsets(n_words)
    shingle_counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(doc_offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, doc_offsets[1:].repeat(shingle_counts)
    )
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    return (
        np.array(
            [xxh64_intdigest(buffer[start:end], SEED) for start, end in spans], "<u8"
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes using a histogram per byte position."""
    histogram_offsets = np.arange(0, 256 * len(shingle_counts), 256).repeat(
        shingle_counts
    )
    bit_counts = [
        np.bincount(
            histogram_offsets + byte, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()
