"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes separately."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from motivemap.llm.arrays import build_list_array, block_slices, lengths_to_offsets

# The pre-tokenization pattern of GPT-2 style byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONCHARACTER = "\uffff"
# Lookup table of the bytes that may start a whitespace character in UTF-8.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class WordSplitter:
    """Splits text into matches of ``pattern``, using ``tiktoken``'s Unicode character classes.

    Letter and digit classes depend on the Unicode version. Characters that are too new for
    ``tiktoken`` are treated as unassigned here too, so both produce the same ids for any text.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = _unsupported_character_class()
        self._spaces_start_words = pattern == SPLIT_PATTERN

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each non-null text into short chunks that can be pre-tokenized independently.

        The default pattern needs no regex for this. With any other pattern, each word is a chunk.
        """
        split = _split_at_spaces if self._spaces_start_words else self._matches
        return pa.concat_arrays(
            [split(texts[rows]) for rows in block_slices(texts) or [slice(0)]]
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words."""
        if self._spaces_start_words:
            return self._matches(chunks)
        return build_list_array(chunks, np.ones(len(chunks), int))

    def _matches(self, texts: pa.Array) -> pa.ListArray:
        has_unsupported = pc.match_substring_regex(texts, self._too_new).to_pylist()
        words = (
            self._split_masked(text) if needs_masking else self._pattern.findall(text)
            for text, needs_masking in zip(
                texts.to_numpy(zero_copy_only=False), has_unsupported
            )
        )
        return pa.array(words, pa.list_(pa.string()))

    def _split_masked(self, text: str) -> list[str]:
        masked = regex.sub(self._too_new, _NONCHARACTER, text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]


def _split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Split before each space followed by a visible character, which is always a word boundary."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_MAY_START_WHITESPACE[data[spaces + 1]]
    # Don't split at a trailing space: the byte after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return build_list_array(chunks, np.diff(np.searchsorted(offsets, text_offsets)))


@cache
def _unsupported_character_class() -> str:
    """Build a character class of code points assigned in ``regex`` but not in ``tiktoken``."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    assigned = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    # With only single-byte tokens, an encoding returns the raw bytes of its pattern's matches.
    ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    codes = np.array(
        [*map(ord, _NONCHARACTER + bytes(probe.encode_ordinary(assigned)).decode())]
    )
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
