"""Document quality scoring with a factorisation machine.

Pairwise terms capture feature interactions: for example, repetition is normal in a long text but
suspicious in a short one. Features are extracted on the executors, both for the bounded training
sample and for scoring. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from motivemap.llm.arrays import block_slices, split_batches
from motivemap.llm.corpus import text_or_empty
from motivemap.llm.factorisation_machine import FactorisationMachine
from motivemap.llm.quality_features import NUM_STATISTICS, extract_features
from motivemap.llm.training import (
    EXAMPLE_SCHEMA,
    SampleLimits,
    SparseRows,
    collect_examples,
    sigmoid,
)

BUCKETS = 1 << 16
RANK = 8
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class Scaling:
    """Centres the structural statistics and scales them to match the other features."""

    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, features: SparseRows) -> "Scaling":
        """Fit the scaling parameters on the training features."""
        values = features.values[features.columns < NUM_STATISTICS].reshape(
            -1, NUM_STATISTICS
        )
        if not len(values):
            return cls(np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS))
        return cls(values.mean(axis=0), 2 * np.maximum(values.std(axis=0), 0.02))

    def __call__(self, features: SparseRows) -> SparseRows:
        indices = np.flatnonzero(features.columns < NUM_STATISTICS)
        columns = features.columns[indices]
        values = features.values.copy()
        values[indices] = np.clip(
            (values[indices] - self.centres[columns]) / self.spreads[columns], -3, 3
        )
        return replace(features, values=values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and its feature extraction settings."""

    machine: FactorisationMachine
    scaling: Scaling
    metadata: tuple[str, ...]
    buckets: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        metadata: Sequence[str] = (),
        sample_limits: SampleLimits = SampleLimits(),
        buckets: int = BUCKETS,
        rank: int = RANK,
    ) -> "QualityModel":
        """Train on a sample capped by ``sample_limits``. ``label_col`` is 1 for good, 0 for bad.

        The only inputs are the text and the columns or SQL expressions in ``metadata``. Numeric
        metadata is bucketed by order of magnitude, other types are treated as categorical, and nulls
        are ignored. With no labels, every score is 0.5.
        """
        inputs = documents.select(
            "doc_id", "text", _hash_metadata(documents, metadata).alias("facts")
        )
        sample = sample_limits.draw(inputs, labels, label_col, also=["facts"])
        examples = sample.mapInArrow(partial(_build_examples, buckets), EXAMPLE_SCHEMA)
        features, targets = collect_examples(examples)
        scaling = Scaling.of(features)
        machine = FactorisationMachine.fit(
            scaling(features), targets > 0, NUM_STATISTICS + buckets, rank
        )
        return cls(machine, scaling, tuple(metadata), buckets)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per row, where ``score`` is the probability of good quality.

        Null text is treated as empty, long text is not truncated, and identical inputs get identical
        scores. Null ids and duplicate rows are preserved, other columns are ignored, and empty input
        produces empty output.
        """
        return documents.select("doc_id", self._score(documents).alias("score"))

    def drop_poor(
        self, documents: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring at least ``min_score``, preserving all columns."""
        return documents.filter(self._score(documents) >= min_score)

    def _score(self, documents: DataFrame) -> Column:
        def score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            feature_batches = (
                extract_features(texts[rows], metadata_hashes[rows], self.buckets)
                for rows in block_slices(texts)
            )
            logits = [
                self.machine.logits(self.scaling(features))
                for features in feature_batches
            ]
            return pa.array(sigmoid(np.concatenate(logits)))

        return F.arrow_udf(score, "double")(
            text_or_empty(), _hash_metadata(documents, self.metadata)
        )


def _hash_metadata(documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash the name and value of each non-null metadata field into an array column."""
    hashes = []
    for name in metadata:
        value = F.expr(name)
        if isinstance(documents.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        hashes.append(
            F.when(value.isNotNull(), F.xxhash64(F.lit(name), value.cast("string")))
        )
    return F.array_compact(F.array(*hashes).cast("array<bigint>"))


def _build_examples(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield extract_features(batch["text"], batch["facts"], buckets).as_examples(
            batch
        )
