"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into groups of bounded size, and each group is packed independently
with best-fit decreasing. Every group follows the corpus's length distribution, so the overhead
compared with global packing is about one partially filled sequence per group.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.llm.arrays import (
    build_list_array,
    split_batches,
    list_lengths,
    lengths_to_offsets,
    pack_ids,
    concat_ranges,
)
from motivemap.llm.best_fit import best_fit_decreasing
from motivemap.llm.corpus import select_id_and_text, join_on_id, deduplicate_by_id
from motivemap.llm.tokenization import SharedTokenizer
from motivemap.sources.storage import materialize

SEQUENCE_TOKENS = 4096
PIECES_PER_GROUP = 100_000

_TOKENIZE_BATCH_BYTES = 4 << 20
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split those longer than ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``start`` is the token offset within the
    document and ``ids`` are little-endian unsigned 32-bit integers.

    Null or empty text yields one piece containing only ``end_id``, and long text is not truncated.
    Rows are deduplicated by ``doc_id``, including null ids. Other columns are ignored, and empty
    input produces empty output.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    texts = deduplicate_by_id(select_id_and_text(documents))
    return texts.mapInArrow(
        partial(_tokenize_and_split_batches, tokenizer, end_id, capacity),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and contiguous ``offset``, overwriting those columns.

    Packing uses only ``doc_id``, ``piece`` and ``length``; other columns are joined back afterwards.
    Ties in length are broken by id and piece, so the result is independent of partitioning.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(1, ceil(materialized.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        placement_cols = {
            "sequence_id": bins * num_groups + group["group"].to_numpy(),
            "offset": offsets,
        }
        return pa.table(
            {"doc_id": group["doc_id"], "piece": group["piece"], **placement_cols}
        )

    lengths = materialized.selectExpr("bigint(doc_id)", "int(piece)", "bigint(length)")
    bucketed = lengths.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_groups))
    )
    placements = bucketed.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    # Use a shuffle hash join built on the narrow side to avoid sorting rows with token ids.
    return join_on_id(materialized, placements.hint("shuffle_hash"), also=["piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _TOKENIZE_BATCH_BYTES):
        encoded = tokenizer.encode(batch["text"])
        ids = np.insert(
            encoded.flatten().to_numpy(),
            lengths_to_offsets(list_lengths(encoded))[1:],
            end_id,
        )
        token_counts = list_lengths(encoded) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.arange(len(batch)).repeat(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pack_ids(build_list_array(ids, lengths)),
            }
        )
