"""Vectorized application of BPE merges to many words at once.

A typical encoder repeatedly scans a single word for its lowest-rank pair. Here all words share one
array-backed linked list, and an inverted index maps every mergeable token pair to its positions.
Merges are replayed in rank order. Each is applied at all of its positions at once, and only the
adjacent pairs are reindexed.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motivemap.errors import ConfigurationError
from motivemap.llm.arrays import build_list_array, lengths_to_offsets

# Sentinel for word boundaries and for tokens that were merged into their left neighbour.
_GAP = -1


@dataclass(frozen=True)
class MergeTable:
    """All token pairs that concatenate to another token, sorted by ``left << 32 | right``."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "MergeTable":
        """Build the table from a vocabulary in which each token's id is also its merge rank."""
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ConfigurationError(
                "A byte-level vocabulary needs a token for every byte."
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel that matches no pair, so binary searches stay in bounds.
        pairs, merge_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _GAP)]
        ).T.copy()
        return cls(np.array(byte_ids, np.int32), pairs, merge_ranks)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word."""
        sizes = pc.binary_length(words).to_numpy()
        word_offsets = lengths_to_offsets(sizes)
        byte_tokens = self.byte_ids[
            np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        ]
        tokens = _MergeState(self, np.insert(byte_tokens, word_offsets, _GAP)).run()
        positions = np.flatnonzero(tokens != _GAP)
        return build_list_array(
            tokens[positions],
            np.diff(np.searchsorted(positions, lengths_to_offsets(sizes + 1))),
        )


class _MergeState:
    """A doubly linked list of all words' tokens, with the positions of pending merges."""

    def __init__(self, table: MergeTable, tokens: np.ndarray):
        self.table, self.tokens = table, tokens
        indices = np.arange(len(tokens), dtype=np.int32)
        self.preceding = indices - 1
        self.following = indices + 1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.due: list[tuple[int, int]] = []
        self._index(indices[:-1])

    def run(self) -> np.ndarray:
        while self.due:
            rank, pair = heapq.heappop(self.due)
            indices = self._still_standing(pair)
            if len(indices):
                self._merge(indices, rank)
        return self.tokens

    def _index(self, indices: np.ndarray) -> None:
        """Index and enqueue the mergeable pairs that start at ``indices``."""
        pairs = (
            self.tokens[indices].astype(np.int64) << 32
            | self.tokens[self.following[indices]]
        )
        order = np.argsort(pairs)
        pairs, indices = pairs[order], indices[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=pairs[:1] - 1))
        entries = np.searchsorted(self.table.pairs, pairs[starts])
        is_mergeable = self.table.pairs[entries] == pairs[starts]
        ranks = np.where(is_mergeable, self.table.ranks[entries], _GAP)
        bounds = pairwise([*starts.tolist(), len(indices)])
        for pair, rank, (start, end) in zip(
            pairs[starts].tolist(), ranks.tolist(), bounds
        ):
            if rank == _GAP:
                continue
            if pair not in self.positions:
                heapq.heappush(self.due, (rank, pair))
            self.positions.setdefault(pair, []).append(indices[start:end])

    def _still_standing(self, pair: int) -> np.ndarray:
        """Pop a pair's positions from the index, dropping those invalidated by earlier merges."""
        left, right = divmod(pair, 1 << 32)
        indices = np.concatenate(self.positions.pop(pair))
        is_valid = (self.tokens[indices] == left) & (
            self.tokens[self.following[indices]] == right
        )
        indices = indices[is_valid]
        if left != right or len(indices) < 2:
            return indices
        # Pairs overlap in a run of identical tokens, so merge every other pair from the left.
        indices = np.unique(indices)
        ordinal = np.arange(len(indices))
        overlaps = np.r_[False, self.following[indices[:-1]] == indices[1:]]
        return indices[
            (ordinal - np.maximum.accumulate(np.where(overlaps, 0, ordinal))) % 2 == 0
        ]

    def _merge(self, indices: np.ndarray, token: int) -> None:
        right_indices = self.following[indices]
        next_indices = self.following[right_indices]
        self.tokens[indices], self.tokens[right_indices] = token, _GAP
        self.following[indices], self.preceding[next_indices] = next_indices, indices
        self._index(np.concatenate([self.preceding[indices], indices]))
