"""Document toxicity scoring with ordinal regression on words and word stems.

There is no built-in word list. Spark selects the terms that are significantly more frequent in the
toxic documents of a labelled sample, the model is fitted on those terms, and each task scores its
own partition. Terms can only raise a score, so benign words can't offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.llm.arrays import (
    build_list_array,
    block_slices,
    count_items,
    expand_indices,
    split_batches,
    filter_list_items,
    list_lengths,
    dictionary_encode_lists,
    split_words,
)
from motivemap.llm.corpus import text_or_empty
from motivemap.llm.ordinal_regression import OrdinalModel
from motivemap.llm.training import (
    EXAMPLE_SCHEMA,
    SampleLimits,
    SparseRows,
    collect_examples,
)

MAX_TERMS = 20_000
TOXICITY_THRESHOLD = 0.5
STEM_LENGTHS = (4, 5)
# Minimum number of toxic examples and minimum G statistic (p = 0.001) for selecting a term.
MIN_SUPPORT, MIN_EVIDENCE = 3, 10.83

_PREDICTION_SCHEMA = "toxic_probability double, severity double, grade int"


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of selected ``terms`` and the ordinal regression fitted on them."""

    terms: pa.Array
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        n_grades: int = 3,
        limits: SampleLimits = SampleLimits(),
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityModel":
        """Fit the model on a sample bounded by ``limits``.

        ``label_col`` is 0 for non-toxic documents and increases with severity. If it is binary,
        the positive examples are binned into ``n_grades`` grades by toxic term density. Without
        labels, the model classifies nothing as toxic.
        """
        sample = limits.draw(documents, labels, label_col)
        terms, purity = _select_toxic_terms(sample, max_terms)
        examples = sample.mapInArrow(partial(_build_examples, terms), EXAMPLE_SCHEMA)
        features, grades = collect_examples(examples)
        if grades.max(initial=0) == 1:
            grades = _assign_severity_grades(features, grades > 0, purity, n_grades)
        return cls(terms, OrdinalModel.fit(features, grades, len(terms)))

    def score(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``(doc_id, toxic, toxic_probability, severity, grade)`` for each row.

        ``severity`` is the expected grade and ``grade`` is the median. A document is ``toxic`` if
        the probability of a grade above 0 is at least ``threshold``.

        Null or empty texts score the same as texts without toxic terms, and long texts are not
        truncated. Null ids and duplicate rows are preserved, and other columns are ignored. Empty
        input gives an empty result.
        """
        scored = documents.select("doc_id", self._rating().alias("rating"))
        is_toxic = F.col("rating.toxic_probability") >= threshold
        return scored.select("doc_id", is_toxic.alias("toxic"), "rating.*")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Drop rows that ``score`` flags as toxic, keeping all columns and avoiding a shuffle."""
        return documents.filter(self._rating()["toxic_probability"] < threshold)

    def _rating(self) -> Column:
        def predict(texts: pa.Array) -> pa.Array:
            blocks = (
                _extract_features(texts[rows], self.terms)
                for rows in block_slices(texts)
            )
            probs = np.concatenate(
                [self.regression.probabilities(block) for block in blocks]
            )
            grades = self.regression.grades.astype(np.int32)
            predictions = {
                "toxic_probability": np.clip(probs @ (grades > 0), 0, 1),
                "severity": probs @ grades,
                "grade": grades[np.argmax(probs.cumsum(axis=1) > 0.5, axis=1)],
            }
            return pa.record_batch(predictions).to_struct_array()

        return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())


def _select_toxic_terms(
    sample: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top toxic terms by G statistic and the toxic fraction of each one's documents."""
    n_total, n_toxic = sample.selectExpr("count(*)", "count_if(label > 0)").first()
    if not 0 < n_toxic < n_total:
        return pa.array([], pa.string()), np.zeros(0)

    def g_component(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, 2 * observed * F.ln(observed / expected)).otherwise(
            0
        )

    toxic_freq = F.col("hits")
    doc_freq = F.col("holders")
    prior = n_toxic / n_total
    g_stat = g_component(toxic_freq, doc_freq * prior) + g_component(
        doc_freq - toxic_freq, doc_freq * (1 - prior)
    )
    top_terms = (
        sample.mapInArrow(_count_terms, "term string, holders bigint, hits bigint")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"), F.sum("hits").alias("hits"))
        .filter(
            (toxic_freq >= MIN_SUPPORT)
            & (toxic_freq > doc_freq * prior)
            & (g_stat >= MIN_EVIDENCE)
        )
        .orderBy(g_stat.desc(), "term")
        .limit(max_terms)
        .select("term", (toxic_freq / doc_freq).alias("purity"))
        .toArrow()
    )
    return top_terms["term"].combine_chunks(), top_terms["purity"].to_numpy()


def _assign_severity_grades(
    features: SparseRows, is_toxic: np.ndarray, purity: np.ndarray, n_grades: int
) -> np.ndarray:
    """Grade toxic rows from 1 to ``n_grades`` by term density quantile. Other rows get 0."""
    density = features.sum_rows(features.values * purity[features.columns] ** 2)
    bin_edges = np.quantile(density[is_toxic], np.arange(1, n_grades) / n_grades)
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, density), 0)


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Return each word's lowercase alphanumeric tokens and their prefix stems."""
    parts = pc.split_pattern_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    tokens = filter_list_items(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)
    flat_tokens = tokens.flatten()
    stems = [pc.utf8_slice_codeunits(flat_tokens, 0, length) for length in STEM_LENGTHS]
    forms = [
        flat_tokens,
        *(pc.binary_join_element_wise(stem, "-", "") for stem in stems),
    ]
    token_order = (
        np.arange(len(forms) * len(flat_tokens)).reshape(len(forms), -1).T.ravel()
    )
    return build_list_array(
        pa.concat_arrays(forms).take(token_order), list_lengths(tokens) * len(forms)
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Return log-scaled counts of ``terms``, normalized by text length."""
    words, word_indices = dictionary_encode_lists(split_words(texts))
    word_terms = _extract_terms(words)
    term_ids = pc.index_in(word_terms.flatten(), terms).fill_null(-1).to_numpy()
    known_ids = filter_list_items(
        build_list_array(term_ids, list_lengths(word_terms)), term_ids >= 0
    )
    rows, columns, counts = count_items(expand_indices(word_indices, known_ids))
    values = np.log1p(counts) / np.sqrt(1 + list_lengths(word_indices)[rows] / 100)
    return SparseRows(np.bincount(rows, minlength=len(texts)), columns, values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, word_indices = dictionary_encode_lists(split_words(batch["text"]))
        terms, term_ids_by_word = dictionary_encode_lists(_extract_terms(words))
        rows, columns, _ = count_items(expand_indices(word_indices, term_ids_by_word))
        doc_freq = np.bincount(columns, minlength=len(terms))
        toxic_freq = np.bincount(
            columns[batch["label"].to_numpy()[rows] > 0], minlength=len(terms)
        )
        yield pa.record_batch({"term": terms, "holders": doc_freq, "hits": toxic_freq})


def _build_examples(
    terms: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield _extract_features(batch["text"], terms).as_examples(batch)
