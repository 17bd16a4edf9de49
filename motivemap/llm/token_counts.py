"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.errors import ConfigurationError
from motivemap.llm.arrays import split_batches, list_lengths
from motivemap.llm.corpus import select_id_and_text, join_on_id, deduplicate_by_id
from motivemap.llm.tokenization import SharedTokenizer
from motivemap.operators.versioned import VersionedTable
from motivemap.sources.schemas import to_ddl
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import checkpoint

GROUP = ("source", "lang", "tokenizer_version")

_COUNT_SCHEMA = {
    "doc_id": "bigint",
    **dict.fromkeys(GROUP, "string"),
    "n_tokens": "bigint",
}
_ENTRY_SCHEMA = {**_COUNT_SCHEMA, "n_documents": "bigint"}


def count_tokens(documents: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer_version, n_tokens)`` per document and tokenizer.

    Null or empty texts have 0 tokens, and long texts are not truncated. Rows are deduplicated by
    ``doc_id``, including null ids. Other columns are ignored. Empty input gives an empty result.
    """
    tokenizers = [
        SharedTokenizer(documents.sparkSession, path) for path in tokenizer_paths
    ]
    texts = deduplicate_by_id(select_id_and_text(documents, "source", "lang"))
    return texts.mapInArrow(partial(_counts, tokenizers), to_ddl(_COUNT_SCHEMA))


class TokenLedger:
    """A ledger of signed per-document entries and their totals, stored in ``folder``.

    An insert adds a positive entry, a delete negates the stored entry, and an update does both.
    Each batch adds its delta to the previous totals, so old texts and totals are never recomputed.
    The totals are written first and the entries last. Only the second write commits the batch, so
    a crash in between leaves the ledger unchanged. Entries are compacted per document every
    ``compact_every`` batches. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 16):
        self.spark, self.folder = spark, folder
        path = f"{folder}/entries"
        self._entries = VersionedTable(
            spark, path, ("doc_id",), _document_balances, compact_every
        )

    @property
    def last_batch(self) -> int | None:
        """The id of the latest committed batch, or None if nothing has been committed."""
        return self._entries.latest_version()

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply one batch idempotently. Return False if ``batch_id`` was already committed.

        ``counts`` has the schema of ``count_tokens``. Each row upserts the count, source and
        language for its document and tokenizer version. ``deleted`` lists the ``doc_id`` values to
        delete across all versions. Batch ids must increase, as in a stream's ``foreachBatch``.

        Null is a valid id, source or language, and a null count is treated as 0. If a document and
        version have several counts, the largest is used. A delete takes precedence over an upsert
        in the same batch. Deletes of unknown documents and empty batches don't change the counts.
        """
        if self._entries.latest_version(before=batch_id + 1) == batch_id:
            return False
        if batch_id < (self.last_batch or 0):
            raise ConfigurationError(
                f"Batch {batch_id} can't follow batch {self.last_batch}."
            )
        empty_df = self._nothing()
        upserts = empty_df if counts is None else checkpoint(_to_ledger_entries(counts))
        deletes = empty_df if deleted is None else checkpoint(_distinct_ids(deleted))
        inserts = join_on_id(upserts, deletes.select("doc_id"), "anti")
        reversals = self._reversals(batch_id, upserts, deletes)
        delta = checkpoint(_document_balances(inserts.unionByName(reversals)))
        totals = _sum_entries(self.totals().unionByName(delta.drop("doc_id")), GROUP)
        replace_table(totals, self._totals_path(batch_id))
        self._entries.commit(batch_id, delta)
        return True

    def totals(self) -> DataFrame:
        """Return the current ``n_documents`` and ``n_tokens`` for each non-empty group."""
        batch_id = self.last_batch
        read_parquet = self.spark.read.parquet
        df = (
            self._nothing()
            if batch_id is None
            else read_parquet(self._totals_path(batch_id))
        )
        return df.select(*GROUP, "n_documents", "n_tokens")

    def counts(self) -> DataFrame:
        """Return the current per-document counts, with the schema of ``count_tokens``."""
        entries = self._nothing() if self.last_batch is None else self._entries.read()
        return entries.select(*_COUNT_SCHEMA)

    def _reversals(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame
    ) -> DataFrame:
        """Return entries that negate the stored counts of updated or deleted documents."""
        if self.last_batch is None:
            return self._nothing()
        changes = upserts.unionByName(deletes, allowMissingColumns=True)
        existing = checkpoint(self._entries.read_around(changes, before=batch_id))
        updated = join_on_id(existing, upserts, "semi", also=["tokenizer_version"])
        stale = updated.union(join_on_id(existing, deletes, "semi")).distinct()
        return stale.withColumns(
            {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        )

    def _totals_path(self, batch_id: int) -> str:
        return f"{self.folder}/totals/{batch_id:012d}"

    def _nothing(self) -> DataFrame:
        columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in _ENTRY_SCHEMA.items()
        ]
        return self.spark.range(1).select(*columns).limit(0)


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    typed = counts.select(
        *[F.col(name).cast(dtype) for name, dtype in _COUNT_SCHEMA.items()]
    )
    largest = F.expr(
        "max(struct(coalesce(n_tokens, 0) AS n_tokens, source, lang)) AS largest"
    )
    deduplicated = typed.groupBy("doc_id", "tokenizer_version").agg(largest)
    return deduplicated.selectExpr("*", "largest.*", "1L AS n_documents").select(
        *_ENTRY_SCHEMA
    )


def _distinct_ids(df: DataFrame) -> DataFrame:
    return df.select(F.col("doc_id").cast(_COUNT_SCHEMA["doc_id"])).distinct()


def _document_balances(entries: DataFrame) -> DataFrame:
    return _sum_entries(entries, ("doc_id", *GROUP))


def _sum_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_documents")]
    return entries.groupBy(*keys).agg(*sums).filter("n_tokens != 0 OR n_documents != 0")


def _counts(
    tokenizers: Sequence[SharedTokenizer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for tokenizer in tokenizers:
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "source", "lang")},
                    "tokenizer_version": pa.repeat(tokenizer.version, len(batch)),
                    "n_tokens": list_lengths(tokenizer.encode(batch["text"])).astype(
                        np.int64
                    ),
                }
            )
