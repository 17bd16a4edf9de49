from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from motivemap.errors import ConfigurationError
from motivemap.llm import queries
from motivemap.llm.arrays import expand_indices, dictionary_encode_lists
from motivemap.llm.byte_bpe import Vocabulary, build_corpus_lexicon, decode, encode
from motivemap.llm.tokenization import parse_ranks, vocabulary_path
from motivemap.llm.word_split import SPLIT_PATTERN
from tests.llm.support import index_by_doc_id, documents, prose, read_texts

SINGLE_BYTE_TOKENS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes())


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(vocabulary, texts) -> list[list[int]]:
    chunks, indices = dictionary_encode_lists(
        vocabulary.splitter.chunks(pa.array(texts, pa.string()))
    )
    return expand_indices(indices, vocabulary.encode_chunks(chunks)).to_pylist()


def test_digests_match_tiktoken(spark, corpus, library):
    def compute_expected_row(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    result_df = queries.byte_bpe_round_trip(spark, corpus)
    expected = {
        doc_id: compute_expected_row(text)
        for doc_id, text in read_texts(corpus).items()
    }
    assert (
        index_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("aahnest' .-0\né中😀", max_size=60), max_size=6))
def test_batch_encoding_matches_tiktoken(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text(" \t\n\x1c\x85\xa0\u1680\u2003\u3000as'.«", max_size=12), max_size=6
    )
)
def test_chunking_preserves_words_with_unicode_whitespace(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_custom_split_pattern_allows_spaces_within_words():
    line_vocab = Vocabulary(
        SINGLE_BYTE_TOKENS | {b"a ": 256, b"a b": 257}, r"[^\n]+|\n"
    )
    assert encode_texts(line_vocab, ["a b\na a", ""]) == [[257, 10, 256, 97], []]


def test_character_classes_match_tiktoken(vocabulary, library):
    # An apostrophe starts a word after a letter, digit or space, and joins any other character.
    code_points = np.r_[:0xD800, 0xE000:0x40000, 0xE0000:0xE1000].reshape(-1, 512)
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in row) for row in code_points
    ]
    encoded = zip(texts, encode_texts(vocabulary, texts))
    assert [
        text[0] for text, ids in encoded if ids != library.encode_ordinary(text)
    ] == []


def test_merges_rebuild_every_token_from_its_bytes(vocabulary, ranks):
    encoded = vocabulary.merges.encode(pa.array(list(ranks), pa.binary()))
    assert encoded.to_pylist() == [[rank] for rank in ranks.values()]


def test_merges_apply_lowest_rank_first_then_leftmost():
    small_vocab = Vocabulary(
        SINGLE_BYTE_TOKENS | {b"aa": 256, b"bc": 257, b"ab": 258, b"aaaa": 259}
    )
    assert encode_texts(small_vocab, ["aaa", "aaaaaaa", "abc", "aaab"]) == [
        [256, 97],
        [259, 256, 97],
        [97, 257],
        [256, 258],
    ]


def test_block_size_does_not_affect_token_ids(spark, vocabulary):
    docs_df = documents(spark, map(prose, range(30))).coalesce(1)
    small_df, large_df = (
        encode(docs_df, vocabulary, replay_bytes=size) for size in (1000, 1 << 20)
    )
    assert index_by_doc_id(small_df, "ids") == index_by_doc_id(large_df, "ids")


@pytest.mark.parametrize("lexicon_bytes", [0, 3000, 1 << 20])
def test_lexicon_size_does_not_affect_token_ids(
    spark, vocabulary, library, lexicon_bytes
):
    texts = [f"{prose(0, 20)} {prose(n % 7 + 1)} {prose(n + 10)}" for n in range(30)]
    encoded_df = encode(
        documents(spark, texts).coalesce(2), vocabulary, False, 4000, lexicon_bytes
    )
    actual = {
        n: np.frombuffer(ids, "<u4").tolist()
        for n, ids in index_by_doc_id(encoded_df, "ids").items()
    }
    assert actual == dict(enumerate(map(library.encode_ordinary, texts)))


def test_lexicon_selects_most_common_chunks_within_size_limit(spark):
    docs_df = documents(spark, [" a b c c", " a b", " a d"])
    byte_vocab = Vocabulary(SINGLE_BYTE_TOKENS)
    small, large = (
        dict(build_corpus_lexicon(docs_df, byte_vocab, 1, size).collect())
        for size in (20, 1000)
    )
    assert small == {" a": [32, 97]} and large == {" a": [32, 97], " b": [32, 98]}


def test_round_trip_preserves_edge_case_rows(unruly, vocabulary):
    decoded_rows = decode(encode(unruly, vocabulary), vocabulary).collect()
    expected = [(row.doc_id, (row.text or "").encode()) for row in unruly.collect()]
    assert list(map(tuple, decoded_rows)) == expected


def test_decode_handles_null_input_unknown_ids_and_partial_utf8(spark):
    packed_ids = [
        None,
        np.array([97, 999], "<u4").tobytes(),
        np.array([0xC3], "<u4").tobytes(),
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(packed_ids)), "doc_id int, ids binary"
    )
    decoded_df = decode(encoded_df, Vocabulary(SINGLE_BYTE_TOKENS))
    assert index_by_doc_id(decoded_df, "decoded") == {0: b"", 1: None, 2: b"\xc3"}


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ConfigurationError):
        Vocabulary({b"a": 0})
