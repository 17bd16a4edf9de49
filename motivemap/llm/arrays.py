"""Steps on Arrow batches of texts and of lists, for use inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
ID_TYPE = np.dtype("<u4")


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Cut non-null texts into runs of about ``block_bytes``, never cutting a text itself."""
    sizes = pc.binary_length(values).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // block_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to bound the memory that working on one takes."""
    for batch in batches:
        for rows in block_slices(batch[column], block_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like ``in_blocks``, but small batches are joined, for work with a high cost per block."""
    held, size = [], 0
    for part in split_batches(batches, column, -(-block_bytes // 4)):
        held.append(part)
        size += part[column].nbytes
        if size >= block_bytes:
            block, held, size = pa.concat_batches(held), [], 0
            yield block
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The length of each list."""
    return lists.value_lengths().to_numpy()


def build_list_array(items: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Deal ``items`` out to lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )


def filter_list_items(lists: pa.ListArray, wanted: np.ndarray) -> pa.ListArray:
    """The lists without those items for which the flat mask ``wanted`` is false."""
    lengths = np.diff(
        lengths_to_offsets(wanted)[lengths_to_offsets(list_lengths(lists))]
    )
    return build_list_array(lists.flatten().filter(wanted), lengths)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of characters other than ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_list_items(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """The distinct items of all lists, and the lists as places among those."""
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, build_list_array(coded.indices, list_lengths(lists))


def expand_indices(picks: pa.ListArray, table: pa.ListArray) -> pa.ListArray:
    """Replace every number in ``picks`` by the items of that row of ``table``."""
    taken = table.take(picks.flatten())
    bounds = lengths_to_offsets(list_lengths(taken))[
        lengths_to_offsets(list_lengths(picks))
    ]
    return build_list_array(taken.flatten(), np.diff(bounds))


def count_items(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(list, item, count)`` for lists of numbers below 2**32, ordered by list and item."""
    owners = np.repeat(np.arange(len(lists)), list_lengths(lists))
    pairs, counts = np.unique(
        owners << 32 | lists.flatten().to_numpy(), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Each list of token ids as little-endian unsigned 32-bit integers."""
    offsets = pa.array(
        lengths_to_offsets(list_lengths(ids)) * ID_TYPE.itemsize, pa.int32()
    )
    data = pa.py_buffer(ids.flatten().to_numpy().astype(ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


def unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    """The reverse of ``pack_ids``."""
    lengths, left_over = np.divmod(
        pc.binary_length(packed).to_numpy(), ID_TYPE.itemsize
    )
    if left_over.any():
        raise ValueError(f"Packed token ids take {ID_TYPE.itemsize} bytes each.")
    return build_list_array(
        np.frombuffer(b"".join(packed.to_pylist()), ID_TYPE), lengths
    )
