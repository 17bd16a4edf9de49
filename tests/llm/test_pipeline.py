import random

import pytest

import corpus_pipeline
from motivemap.llm.corpus import read_documents
from motivemap.sources.storage import materialize
from tests.llm.support import make_documents_table, prose, write_corpus

LONG_TEXT = prose(1000, 6000)


# The toxic words and spam are synthetic test data.
def insulting(seed: int) -> str:
    return " ".join(
        [prose(seed), *random.Random(seed).choices(["zwyx", "qophz", "fjwpy"], k=4)]
    )


def spam(seed: int) -> str:
    return prose(seed).upper().replace(" ", "$$$ ")


@pytest.fixture
def planted(tmp_path):
    """Write a corpus of 300 labelled documents (every third is clean) and six unlabelled ones."""
    texts = [(prose, insulting, spam)[n % 3](n) for n in range(303)]
    labels = [
        {"doc_id": n, "toxic": int(n % 3 == 1), "quality": int(n % 3 != 2)}
        for n in range(300)
    ]
    texts += [LONG_TEXT, LONG_TEXT + "\n\n", LONG_TEXT + " afterword"]
    return write_corpus(tmp_path, make_documents_table(texts), labels)


def test_each_stage_drops_expected_documents(spark, planted):
    docs_df = input_df = read_documents(spark, planted)
    remaining_ids = set(range(306))
    dropped_by_stage = [range(1, 303, 3), range(2, 303, 3), [303], [305]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, planted), name
        ), remaining_ids - set(dropped_ids)
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
        assert docs_df.dtypes == input_df.dtypes
    pieces = corpus_pipeline.pack(spark, docs_df, planted).collect()
    assert {piece.doc_id for piece in pieces} == remaining_ids
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_edge_case_documents_are_packed_at_most_once(spark, odd_corpus):
    piece_keys = [
        (row.doc_id, row.piece)
        for row in corpus_pipeline.run(spark, odd_corpus).collect()
    ]
    assert len(piece_keys) == len(set(piece_keys))


def test_empty_corpus_yields_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
