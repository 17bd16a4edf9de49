import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motivemap.llm import queries
from motivemap.llm.corpus import read_labels
from motivemap.llm.factorisation_machine import FactorisationMachine
from motivemap.llm.quality_classifier import QualityModel
from motivemap.llm.training import SampleLimits, SparseRows
from tests.llm.support import index_by_doc_id, documents, read_texts, write_corpus
from tests.support import sample_data_dir


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately(spark):
    data_dir = sample_data_dir("sf0.1")
    scores_df = queries.quality_scores(spark, data_dir).where("held_out")
    labelled_pdf = scores_df.join(read_labels(spark, data_dir), "doc_id").toPandas()
    positive_rate = labelled_pdf.groupby("quality").predicted.mean()
    assert positive_rate[0] < 0.03 and positive_rate[1] > 0.99


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, 4)))
    indices = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    pairs = combinations(zip(model.factors[indices], values), 2)
    interactions = sum(u @ v * x * y for (u, x), (v, y) in pairs)
    expected = 0.5 + model.weights[indices] @ values + interactions
    logits = model.logits(SparseRows(np.array([0, 4, 0]), indices, values))
    assert logits == pytest.approx([0.5, expected, 0.5])


def test_model_learns_word_metadata_interactions(spark):
    texts = ["gift", "gift", "kind", "kind"] * 50
    langs = ["en", "de", "en", "de"] * 50
    docs_df = documents(spark, texts, lang=langs)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 IN (0, 3)) AS quality")
    scores = index_by_doc_id(
        QualityModel.fit(docs_df, labels_df, metadata=["lang"]).score(docs_df), "score"
    )
    assert [scores[n] for n in range(4)] == pytest.approx([1, 0, 0, 1], abs=0.1)


def test_scores_ignore_held_out_labels_language_source_and_row_order(
    spark, sample, tmp_path
):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by(
        [("doc_id", "descending")]
    )
    for name in ("lang", "source"):
        table = table.drop_columns(name).append_column(
            name, pa.repeat("other", len(table))
        )
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    data_dirs = sample, write_corpus(tmp_path, table, flipped_labels)
    before, after = (
        index_by_doc_id(queries.quality_scores(spark, data_dir), "score")
        for data_dir in data_dirs
    )
    assert after == pytest.approx(before)


def test_all_documents_are_scored_and_identical_texts_score_equally(spark, corpus):
    texts, score_by_text = read_texts(corpus), {}
    results = index_by_doc_id(
        queries.quality_scores(spark, corpus), "held_out", "score", "predicted"
    )
    assert set(results) == set(texts)
    for doc_id, (held_out, score, predicted) in results.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
        assert score == pytest.approx(score_by_text.setdefault(texts[doc_id], score))


def test_sampling_respects_example_and_byte_limits(spark):
    docs_df = documents(spark, ["ten bytes."] * 100)
    labels_df = spark.range(-500, 100).selectExpr("id AS doc_id", "1 AS quality")
    assert SampleLimits(examples=30).draw(docs_df, labels_df, "quality").count() == 30
    assert SampleLimits(text_bytes=70).draw(docs_df, labels_df, "quality").count() == 7


def test_edge_case_rows_pass_through(spark, unruly):
    label_rows = [(1, 1), (1, 0), (2, None), (None, 0)]
    labels_df = spark.createDataFrame(label_rows, "doc_id int, quality int")
    model = QualityModel.fit(unruly, labels_df, metadata=["n_chars", "source", "facts"])
    assert model.drop_poor(unruly).collect() == unruly.collect()
    untrained_model = QualityModel.fit(unruly, labels_df.limit(0))
    assert [row.score for row in untrained_model.score(unruly).collect()] == [0.5] * 6
