"""Byte-level BPE encoding and decoding.

Merges are applied to the distinct words of the corpus rather than to each text (see
``merge_replay``). Texts are split into chunks of a word and its punctuation, and Spark counts the
document blocks that contain each chunk. Chunks shared between blocks are encoded once for the
whole corpus and form a lexicon. Each task then encodes only the chunks missing from the lexicon
and assembles its documents from both. No text is shuffled, and the ids don't depend on block
boundaries.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, which
``numpy.frombuffer(ids, "<u4")`` reads.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.llm.arrays import (
    build_list_array,
    block_slices,
    expand_indices,
    split_batches,
    rebatch_by_size,
    list_lengths,
    dictionary_encode_lists,
    pack_ids,
    unpack_ids,
)
from motivemap.llm.corpus import select_id_and_text, text_or_empty
from motivemap.llm.merge_replay import MergeTable
from motivemap.llm.tokenization import parse_ranks
from motivemap.llm.word_split import SPLIT_PATTERN, WordSplitter
from motivemap.operators.joins import shuffle_partitions
from motivemap.sources.storage import materialize

REPLAY_BYTES = 16 << 20
LEXICON_BYTES = 48 << 20

_LEXICON_BYTES_PER_TASK = 8 << 20


class Vocabulary:
    """Ranked byte tokens and a pre-tokenizer ``pattern`` whose matches are encoded separately."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merges = MergeTable.from_ranks(ranks)
        self.splitter = WordSplitter(pattern)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Its data ships with the job, so only the driver needs it."""
        return cls(parse_ranks(Path(path).read_bytes()), pattern)

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each splitter chunk, encoding each distinct word once."""
        words, word_indices = dictionary_encode_lists(self.splitter.words(chunks))
        return expand_indices(word_indices, self.encode_words(words.cast(pa.binary())))

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word, skipping merges for words that are already tokens."""
        indices = np.array(pc.index_in(words, self.tokens).fill_null(-1))
        merged = self.merges.encode(words.filter(indices < 0))
        indices[indices < 0] = len(self.tokens) + np.arange(len(merged))
        ids = np.arange(len(self.tokens), dtype=np.int32)
        return pa.concat_arrays(
            [build_list_array(ids, np.ones_like(ids)), merged]
        ).take(indices)

    def decode(self, packed: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each row of packed ids to bytes, or to null if it contains an unknown id."""
        ids = unpack_ids(packed)
        flat_ids = ids.flatten().to_numpy()
        tokens = self.tokens.take(pa.array(flat_ids, mask=flat_ids >= len(self.tokens)))
        return pc.binary_join(build_list_array(tokens, list_lengths(ids)), b"")


def build_corpus_lexicon(
    documents: DataFrame,
    vocabulary: Vocabulary,
    replay_bytes: int = REPLAY_BYTES,
    lexicon_bytes: int = LEXICON_BYTES,
) -> DataFrame:
    """Return ``(chunk, ids)`` for the chunks found in the most blocks, up to ``lexicon_bytes``.

    The size estimate assumes one token id per byte, so the bound holds for any vocabulary.
    """
    extract = partial(_distinct_chunks, vocabulary.splitter, replay_bytes)
    grouped = (
        documents.select(text_or_empty())
        .mapInArrow(extract, "chunk string")
        .groupBy("chunk")
    )
    shared_chunks = materialize(
        grouped.count()
        .filter("count > 1")
        .selectExpr("chunk", "int(8 * log2(count)) AS tier"),
        "shared-chunks",
    )
    # There are eight tiers per bit of the count, so at most 512 in total.
    tiers = shared_chunks.groupBy("tier").agg(
        F.expr("sum(5L * octet_length(chunk) + 8) AS size")
    )
    cumulative_sizes = tiers.selectExpr(
        "tier", "sum(size) OVER (ORDER BY tier DESC) AS size"
    )
    within_budget = cumulative_sizes.filter(F.col("size") <= lexicon_bytes)
    min_tier, size = within_budget.selectExpr(
        "min(tier)", "coalesce(max(size), 0)"
    ).first()
    num_tasks = min(
        size // _LEXICON_BYTES_PER_TASK + 1, shuffle_partitions(documents.sparkSession)
    )
    selected = shared_chunks.filter(F.col("tier") >= F.lit(min_tier)).repartition(
        num_tasks, "chunk"
    )
    return selected.mapInArrow(
        partial(_entries, vocabulary), "chunk string, ids array<int>"
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    decode_again: bool = False,
    replay_bytes: int = REPLAY_BYTES,
    lexicon_bytes: int = LEXICON_BYTES,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``, without special tokens.

    With ``decode_again``, a ``decoded`` column is added in the same pass for round-trip validation.
    ``replay_bytes`` sets the amount of text per block, which bounds task memory, and
    ``lexicon_bytes`` bounds the broadcast size. Neither affects the token ids.

    Null or empty text produces no ids, and long text is not truncated. Equal pairs are merged
    leftmost first. Null document ids and duplicate rows pass through, other columns are ignored,
    and empty input produces empty output.
    """
    entries = build_corpus_lexicon(
        documents, vocabulary, replay_bytes, lexicon_bytes
    ).toArrow()
    lexicon = documents.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in entries.columns]
    )
    encode_batches = partial(_encode, vocabulary, lexicon, decode_again, replay_bytes)
    schema = "doc_id bigint, ids binary" + (", decoded binary" if decode_again else "")
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, decoded)``.

    The result is binary, since a truncated id sequence may end mid-character. Null ids decode to
    empty bytes, and a row with an out-of-vocabulary id decodes to null.
    """
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    return df.mapInArrow(
        partial(_decode_batches, vocabulary), "doc_id bigint, decoded binary"
    )


def _distinct_chunks(
    splitter: WordSplitter, replay_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "text", replay_bytes):
        yield pa.record_batch(
            {"chunk": splitter.chunks(block["text"]).flatten().unique()}
        )


def _entries(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "chunk"):
        chunks = block["chunk"]
        yield pa.record_batch(
            {"chunk": chunks, "ids": vocabulary.encode_chunks(chunks)}
        )


def _encode_chunks(
    chunks: pa.Array,
    vocabulary: Vocabulary,
    lexicon_chunks: pa.Array,
    lexicon_ids: pa.ListArray,
) -> pa.ListArray:
    """Look up the token ids of distinct chunks in the lexicon, running BPE on any misses."""
    positions = pc.index_in(lexicon_chunks, chunks)
    hits = positions.drop_null().to_numpy()
    misses = np.delete(np.arange(len(chunks)), hits)
    computed_ids = vocabulary.encode_chunks(chunks.take(misses))
    cached_ids = lexicon_ids.filter(positions.is_valid()).cast(computed_ids.type)
    return pa.concat_arrays([cached_ids, computed_ids]).take(
        np.argsort(np.r_[hits, misses])
    )


def _encode(
    vocabulary: Vocabulary,
    lexicon: Broadcast,
    decode_again: bool,
    replay_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, "text", replay_bytes):
        chunks, chunk_indices = dictionary_encode_lists(
            vocabulary.splitter.chunks(block["text"])
        )
        chunk_token_ids = _encode_chunks(chunks, vocabulary, *lexicon.value)
        for row_slice in block_slices(block["text"]):
            ids = pack_ids(expand_indices(chunk_indices[row_slice], chunk_token_ids))
            extra_cols = {"decoded": vocabulary.decode(ids)} if decode_again else {}
            yield pa.record_batch(
                {"doc_id": block["doc_id"][row_slice], "ids": ids, **extra_cols}
            )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "ids"):
        decoded = vocabulary.decode(block["ids"])
        yield pa.record_batch({"doc_id": block["doc_id"], "decoded": decoded})
