import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from motivemap.errors import ConfigurationError
from motivemap.llm import byte_bpe, queries
from motivemap.llm.token_counts import TokenLedger, count_tokens
from motivemap.llm.tokenization import parse_ranks, vocabulary_path
from motivemap.llm.word_split import SPLIT_PATTERN
from motivemap.operators.versioned import VersionedTable
from motivemap.sources.tables import create_literal_table
from tests.llm.support import (
    index_by_doc_id,
    documents,
    make_documents_table,
    prose,
    write_corpus,
)

TOKEN_COUNT_SCHEMA = {
    "doc_id": "bigint",
    "tokenizer_version": "string",
    "source": "string",
    "lang": "string",
    "n_tokens": "bigint",
}


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"), compact_every=3)


def commit(ledger, batch_id, counts=(), deleted=()) -> bool:
    deleted_df = create_literal_table(
        ledger.spark, [(doc_id,) for doc_id in deleted], {"doc_id": "int"}
    )
    return ledger.commit(
        batch_id,
        create_literal_table(ledger.spark, counts, TOKEN_COUNT_SCHEMA),
        deleted_df,
    )


def totals(ledger) -> set[tuple]:
    return set(map(tuple, ledger.totals().collect()))


def compute_expected_totals(counts) -> set[tuple]:
    """Aggregate ``(source, lang, version, n_tokens)`` tuples into document and token totals."""
    doc_counts, token_counts = Counter(), Counter()
    for *group, n_tokens in counts:
        doc_counts[tuple(group)] += 1
        token_counts[tuple(group)] += n_tokens
    return {(*group, doc_counts[group], token_counts[group]) for group in doc_counts}


def test_totals_match_reference_tokenizers(spark, corpus):
    ranks = parse_ranks(Path(vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes())
    byte_tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    word_tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    encoders = {
        "byte_bpe_multi_50k": byte_tokenizer.encode_ordinary,
        "word_bpe_49k": word_tokenizer.encode,
    }
    expected = compute_expected_totals(
        (row["source"], row["lang"], name, len(encode(row["text"] or "")))
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
        for name, encode in encoders.items()
    )
    rows = queries.token_totals(spark, corpus).collect()
    assert {
        (*row[:2], row.tokenizer_version.split("@")[0], *row[3:]) for row in rows
    } == expected


def test_upserts_and_deletes_match_hand_computed_totals(ledger):
    commit(
        ledger,
        1,
        [(1, "v1", "a", "en", 10), (2, "v1", "a", "en", 5), (1, "v2", "a", "en", 8)],
    )
    assert totals(ledger) == {("a", "en", "v1", 2, 15), ("a", "en", "v2", 1, 8)}
    conflicting_updates = [(1, "v1", None, "de", 7), (1, "v1", "a", "en", 3)]
    commit(ledger, 2, [*conflicting_updates, (2, "v1", "a", "en", None)])
    assert totals(ledger) == {
        (None, "de", "v1", 1, 7),
        ("a", "en", "v1", 1, 0),
        ("a", "en", "v2", 1, 8),
    }
    commit(ledger, 5, [(3, "v1", "a", "en", 99)], deleted=[1, 1, 3, 404])
    assert totals(ledger) == {("a", "en", "v1", 1, 0)}
    with pytest.raises(ConfigurationError):
        commit(ledger, 4)


def test_random_batches_with_replays_match_full_recompute(ledger):
    rng, state, doc_ids = random.Random(0), {}, [None, *range(12)]
    for batch_id in range(5):
        keys = rng.sample(
            [(doc_id, version) for doc_id in doc_ids for version in "xy"], 10
        )
        counts = {
            key: (rng.choice(["a", None]), "en", rng.randrange(4)) for key in keys
        }
        deleted = rng.sample(doc_ids, 2)
        assert commit(
            ledger, batch_id, [key + value for key, value in counts.items()], deleted
        )
        assert not commit(ledger, rng.randint(0, batch_id), deleted=doc_ids)
        state = {
            key: value
            for key, value in (state | counts).items()
            if key[0] not in deleted
        }
        expected = [
            (source, lang, key[1], n) for key, (source, lang, n) in state.items()
        ]
        assert totals(ledger) == compute_expected_totals(expected)
    assert Counter(row[1:] for row in ledger.counts().collect()) == Counter(expected)


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(ledger, monkeypatch):
    def fail_commit(*_):
        raise OSError("made up for the test")

    commit(ledger, 1, [(1, "v", "a", "en", 10)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "commit", fail_commit)
        commit(ledger, 2, [(2, "v", "a", "en", 5)])
    assert totals(ledger) == {("a", "en", "v", 1, 10)}
    commit(ledger, 2, [(2, "v", "a", "en", 5)])
    assert totals(ledger) == {("a", "en", "v", 2, 15)}


def test_rerun_reflects_source_table_changes(spark, tmp_path):
    for texts in (["a", "a a", "a a a"], ["a a a a", "a a"]):
        data_dir = write_corpus(tmp_path, make_documents_table(texts))
        rows = queries.token_totals(spark, data_dir, str(tmp_path / "ledger")).collect()
    assert [(row.n_documents, row.n_tokens) for row in rows] == [(2, 6), (2, 6)]


def test_edge_case_rows_are_counted_once_by_huggingface_and_sentencepiece(unruly):
    paths = [
        vocabulary_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    encoders = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(
        paths[1]
    )
    texts = {1: prose(1), 2: prose(1), None: prose(2) + " CC BY-NC"}
    expected = [
        (n, len(encoder.encode(text)))
        for n, text in texts.items()
        for encoder in encoders
    ]
    rows = count_tokens(unruly, paths).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(expected)


def test_counts_tokens_in_whitespace_runs_over_a_million_chars(spark):
    path = vocabulary_path(queries.BYTE_VOCABULARY)
    docs_df = documents(
        spark, ["one" + " " * 1_100_000 + "two\n three", "end." + " \n" * 550_000]
    )
    encoded = index_by_doc_id(
        byte_bpe.encode(docs_df, byte_bpe.Vocabulary.read(path)), "ids"
    )
    expected = {doc_id: len(ids) // 4 for doc_id, ids in encoded.items()}
    assert index_by_doc_id(count_tokens(docs_df, [path]), "n_tokens") == expected
