import re

import pytest

from motivemap.errors import ConfigurationError
from motivemap.llm import queries
from motivemap.llm.license_scan import scan_licenses
from motivemap.llm.license_templates import NOTICES, Template
from tests.llm.support import (
    index_by_doc_id,
    documents,
    make_documents_table,
    prose,
    read_texts,
    write_corpus,
)

PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}
PHRASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def search_phrases(text: str) -> tuple:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_phrase_scan_matches_brute_force_search(spark, corpus):
    expected = {
        doc_id: search_phrases(text) for doc_id, text in read_texts(corpus).items()
    }
    assert (
        index_by_doc_id(queries.license_labels(spark, corpus), *PHRASE_COLUMNS)
        == expected
    )


def test_handles_adjacent_partial_and_repeated_phrases(spark, tmp_path):
    texts = [
        "CC BY-NC cc_by_nc CC\nBY\nNC",
        "cc cc by cc by nc nc",
        "under the mit, under the MIT License; Apache License, Version 2.0",
        "under the mit the mit license",
        "under the MİT license, apache license version 20, cc by ncé, cc\xa0by nc",
        "cc by nc " * 20_000,
    ]
    result_df = queries.license_labels(
        spark, write_corpus(tmp_path, make_documents_table(texts))
    )
    assert index_by_doc_id(result_df, *PHRASE_COLUMNS) == dict(
        enumerate(map(search_phrases, texts))
    )


def test_each_notice_gets_only_its_own_label(spark, tmp_path):
    texts = [
        f"{prose(n)}\n{notice.text.upper()}\n{prose(n)}"
        for n, notice in enumerate(NOTICES)
    ]
    data_dir = write_corpus(
        tmp_path, make_documents_table([*texts, "a license to fish in public"])
    )
    expected = [(notice.label, 1.0) for notice in NOTICES] + [("", 0.0)]
    result_df = queries.license_labels(spark, data_dir)
    assert index_by_doc_id(result_df, "labels", "score") == dict(enumerate(expected))


def test_edits_shift_alignment_and_reduce_similarity(spark):
    words = [f"w{n}" for n in range(20)]
    variants = [
        words[:6] + ["new"] + words[6:13] + words[14:],
        words[:8] + ["x", "w9", "y"] + words[11:],
        words[4:],
        words + words,
        words[5:],
        words[10:] + words[:10],
        words[:7] + ["x"] * 3 + words[7:14] + ["y"] * 3 + words[14:],
    ]
    docs_df = documents(
        spark, ["before it " + " ".join(variant) for variant in variants]
    )
    matches = index_by_doc_id(
        scan_licenses(docs_df, [Template("made-up", " ".join(words))]), "spans"
    )
    spans = [
        [(s.first_word, s.last_word, s.similarity) for s in matches[n]]
        for n in range(7)
    ]
    assert spans[:3] == [[(2, 21, 0.9)], [(2, 21, 0.9)], [(2, 17, 0.8)]]
    assert spans[3:] == [[(2, 21, 1.0), (22, 41, 1.0)], [], [], []]


def test_edge_case_rows_yield_one_result_per_doc_id(unruly):
    actual = index_by_doc_id(scan_licenses(unruly), "n_words", "spans.label")
    assert actual == {1: (120, []), 2: (120, []), None: (123, ["cc-by-nc"])}


def test_rejects_template_shorter_than_window(unruly):
    with pytest.raises(ConfigurationError):
        scan_licenses(unruly, [Template("short", "two words")])
