"""Incremental exact deduplication of document batches against a persistent digest index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.llm.corpus import (
    select_id_and_text,
    join_document_lookup,
    deduplicate_by_id,
    exclude_documents,
)
from motivemap.llm.text_measures import WHITESPACE_PATTERN
from motivemap.sources.buckets import BucketedTable
from motivemap.sources.storage import checkpoint, materialize

_ENTRY_SCHEMA = {"digest": "binary", "keep_id": "bigint"}


class DigestIndex:
    """A Parquet table at ``path`` mapping the SHA-256 of every text seen to its canonical document.

    It is bucketed and sorted by digest, so each batch is merge-joined bucket by bucket and the
    index itself is never shuffled. The number of ``buckets`` is fixed when the index is created
    and defaults to the session's shuffle partitions. Only ``compact_into`` can change it.

    The index is append-only and inserts only missing digests, so rerunning a completed or
    interrupted batch is idempotent. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = BucketedTable(spark, path, _ENTRY_SCHEMA, "digest", buckets)

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return ``(doc_id, keep_id, group_size, kept, text_sha256)``.

        Texts are duplicates if they are identical after removing ASCII whitespace. An indexed text
        retains its ``keep_id``. Among new duplicates, the one with the most code points is kept,
        with ties broken by the smallest ``doc_id``. ``group_size`` counts only this batch.

        Null, empty and blank texts are equal, and long texts are compared in full. Rows are
        deduplicated by ``doc_id``, and a null id sorts first. Other columns are ignored, and empty
        input produces empty output.
        """
        digests = materialize(
            _compute_digests(deduplicate_by_id(select_id_and_text(documents))),
            "digests",
        )
        groups = checkpoint(
            digests.groupBy("digest").agg(
                F.expr("min_by(doc_id, struct(-length, doc_id)) AS keep_id"),
                F.expr("count(*) AS group_size"),
            )
        )
        self.table.append(self.unknown(groups))
        canonical_ids = self._merge_join(groups.drop("keep_id"), "inner")
        return join_document_lookup(digests, canonical_ids, "digest").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return the deduplicated documents with all their columns."""
        unique_by_id = deduplicate_by_id(documents)
        return exclude_documents(
            unique_by_id, self.add(unique_by_id).filter("NOT kept")
        )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy of the index to ``path``, by default with the same bucket count.

        Every batch adds a file to each bucket, whereas the copy has one file per bucket. Pass
        ``buckets`` to rebucket an index that has outgrown its bucket count. An interrupted
        compaction can be retried, and the source index is not modified.
        """
        compacted = DigestIndex(self.table.spark, path, buckets or self.table.buckets)
        compacted.table.append(compacted.unknown(self.table.read()))
        return compacted

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` isn't in the index, using a sort-merge anti-join."""
        return self._merge_join(df, "anti")

    def _merge_join(self, df: DataFrame, how: str) -> DataFrame:
        return self.table.aligned(df).join(
            self.table.read().hint("merge"), "digest", how
        )


def _compute_digests(texts: DataFrame) -> DataFrame:
    digest = F.unhex(
        F.sha2(F.regexp_replace("text", f"{WHITESPACE_PATTERN}+", ""), 256)
    )
    return texts.select(
        "doc_id", digest.alias("digest"), F.length("text").alias("length")
    )
