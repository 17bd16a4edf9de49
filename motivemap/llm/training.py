"""Utilities shared by both classifiers: holdout split, bounded sampling and sparse features."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motivemap.llm.arrays import (
    build_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from motivemap.llm.corpus import select_id_and_text, deduplicate_by_id
from motivemap.sources.storage import materialize

EXAMPLE_SCHEMA = "doc_id bigint, label int, columns array<int>, values array<float>"

_BYTES_PER_TASK = 8 << 20


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the test fold, out of ``n_folds`` folds."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample.

    At most ``examples`` labelled documents are sampled in hash order, without truncation. Sampling
    also stops once their texts reach ``text_bytes``. Together, these limits bound all data that is
    broadcast or collected during training.
    """

    examples: int = 20_000
    text_bytes: int = 96 << 20

    def draw(
        self,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Return a sample with ``(doc_id, text, label)`` and the document columns in ``also``.

        Null labels and labels without a matching document are skipped. If a document has several
        labels, the highest is used.
        """
        hash_order = [F.xxhash64("doc_id"), "doc_id"]
        valid_labels = labels.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        ).dropna()
        matched_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "semi")
        max_labels = matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        sampled_labels = F.broadcast(
            max_labels.orderBy(*hash_order).limit(self.examples)
        )
        labelled = select_id_and_text(documents, *also).join(sampled_labels, "doc_id")
        sample = deduplicate_by_id(materialize(labelled, "examples"))
        byte_offset = F.sum("size").over(Window.orderBy(*hash_order)) - F.col("size")
        sizes = sample.select("doc_id", F.octet_length("text").alias("size"))
        in_budget = sizes.withColumn("before", byte_offset).filter(
            F.col("before") < self.text_bytes
        )
        bounded_sample = sample.join(F.broadcast(in_budget), "doc_id", "semi")
        return bounded_sample.repartition(
            ceil(self.text_bytes / _BYTES_PER_TASK), "doc_id"
        )


@dataclass(frozen=True)
class SparseRows:
    """A row-major sparse matrix. Row i has ``lengths[i]`` entries in ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.columns[indices], self.values[indices]
        )

    def sum_rows(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row. It must have one entry per stored value."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
        sums[non_empty] = np.add.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1][non_empty]
        )
        return sums

    def as_examples(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return these rows in ``EXAMPLE_SCHEMA``, with the ids and labels from ``batch``."""
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "columns": build_list_array(
                    self.columns.astype(np.int32), self.lengths
                ),
                "values": build_list_array(
                    self.values.astype(np.float32), self.lengths
                ),
            }
        )


def collect_examples(examples: DataFrame) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's features and labels, sorted so partitioning can't affect order."""
    table = examples.toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    flattened = (lists.flatten().to_numpy() for lists in (columns, values))
    return SparseRows(list_lengths(columns), *flattened), table["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
