"""Vocabulary file loading and wrappers for using third-party tokenizers in Spark tasks."""

import base64
import hashlib
import os
from collections.abc import Callable
from functools import cache, partial
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from motivemap.errors import ConfigurationError
from motivemap.llm.arrays import (
    build_list_array,
    block_slices,
    expand_indices,
    dictionary_encode_lists,
    split_words,
)
from motivemap.llm.word_split import SPLIT_PATTERN

WORD_CACHE_BYTES = 48 << 20

_ID_LISTS = pa.list_(pa.uint32())
_BYTES_PER_CALL = 16 << 10
# A whitespace run that the split pattern treats as a single match. At ten times this length it
# overflows tiktoken's regex stack.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{100000,})(?!\S)")

Encoder = Callable[[pa.Array], pa.ListArray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a mapping from token to rank."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


class SharedTokenizer:
    """A ``.json``, ``.tiktoken`` or ``.model`` tokenizer, read on the driver and broadcast.

    ``version`` combines the file stem with a hash of the file's content.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(path)
        if file.suffix not in _LOADERS:
            raise ConfigurationError(
                f"{path} doesn't end in one of {', '.join(_LOADERS)}."
            )
        content = file.read_bytes()
        self.version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        self._load = _LOADERS[file.suffix]
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text, without adding special tokens."""
        # Workers reuse broadcast values across tasks, so cache the loaded tokenizer there.
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = self._load(worker_cache["content"])
        return worker_cache["encoder"](texts)


class CachedWordEncoder:
    """Caches token ids per distinct word, for tokenizers that drop whitespace between words."""

    def __init__(self, tokenizer: Tokenizer, remembered_bytes: int = WORD_CACHE_BYTES):
        self.tokenizer = tokenizer
        self.remembered_bytes = remembered_bytes
        # Words are encoded in batches, with a newline token as the separator.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.separator = tokenizer.token_to_id("\n")
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _ID_LISTS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_indices = dictionary_encode_lists(
            split_words(texts.cast(pa.string()))
        )
        return expand_indices(word_indices, self._ids_of(words))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        while self.words.nbytes + self.ids.nbytes > self.remembered_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self.words) // 2
            self.words, self.ids = self.words[:half], self.ids[:half]
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(uncached))
        encoded = [
            self._encode(uncached[rows])
            for rows in block_slices(uncached, _BYTES_PER_CALL)
        ]
        self.words = pa.concat_arrays([self.words, uncached])
        self.ids = pa.concat_arrays([self.ids, *encoded])
        return self.ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        lines = "\n".join(words.to_numpy(zero_copy_only=False)) + "\n"
        ids = np.array(_encode_text(self.tokenizer, lines), np.uint32)
        word_ends = np.flatnonzero(ids == self.separator)
        return build_list_array(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: pa.array(map(encode, texts.to_pylist()), _ID_LISTS)


def _load_json(content: bytes) -> Encoder:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode_text, tokenizer)
    probe = " One\ttwo,\n\n3  it's\r\n\v\f"
    drops_spaces = encode(probe) == [
        token for word in probe.split() for token in encode(word)
    ]
    if drops_spaces and getattr(tokenizer.model, "end_of_word_suffix", None):
        return CachedWordEncoder(tokenizer)
    return _make_batch_encoder(encode)


def _load_tiktoken(content: bytes) -> Encoder:
    ranks = parse_ranks(content)

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        ids = []
        for part, pattern in zip(
            _LONG_WHITESPACE_PATTERN.split(text), cycle([SPLIT_PATTERN, r"\s+"])
        ):
            ids += get_encoding(pattern).encode_ordinary(part)
        return ids

    return _make_batch_encoder(encode)


def _load_sentencepiece(content: bytes) -> Encoder:
    return _make_batch_encoder(
        sentencepiece.SentencePieceProcessor(model_proto=content).encode
    )


_LOADERS = {
    ".json": _load_json,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}
