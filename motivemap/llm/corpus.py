"""Text corpus schemas and readers, and the row conventions shared by all operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    lookup_join,
)
from motivemap.sources.schemas import Schema
from motivemap.sources.storage import checkpoint
from motivemap.sources.tables import require_columns, table_path

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Lookup rows hold only a few numbers, so replicating them across many slices is cheap.
_ROWS_PER_SLICE = 250


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, including any extra columns.

    Also caps the size of the Arrow batches sent to Python, unless the session already sets a limit.
    With Spark's default, every task would buffer several copies of a whole file split.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return _read_table(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table of quality and toxicity labels for a subset of the documents."""
    return _read_table(spark, table_path(data_dir, "labels"), LABELS_SCHEMA)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(documents: DataFrame, *also: str) -> DataFrame:
    """Select only ``doc_id``, null-filled ``text`` and the ``also`` columns to avoid conflicts."""
    return documents.select(F.col("doc_id").cast("bigint"), text_or_empty(), *also)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, treating null as a single id.

    The row with the longest text is kept, with ties broken by row content. Only ids are shuffled
    to find duplicates, and only duplicate rows are shuffled in full.
    """
    duplicate_ids = documents.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return documents
    ids = _prepare_join_ids(duplicate_ids)
    row = F.struct("*")
    longest_row = F.max_by("row", F.struct(F.length("row.text"), F.to_json("row")))
    duplicates = _join_ids_null_safe(documents, ids, "semi").select(
        "doc_id", row.alias("row")
    )
    deduplicated = (
        duplicates.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )
    return _join_ids_null_safe(documents, ids, "anti").union(deduplicated)


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose id is in ``excluded``, broadcasting small id sets to avoid a shuffle."""
    return _join_ids_null_safe(documents, _prepare_join_ids(excluded), "anti")


def join_on_id(
    left: DataFrame, right: DataFrame, how: str = "inner", also: Sequence[str] = ()
) -> DataFrame:
    """Join on ``doc_id`` and the extra join keys in ``also``, using null-safe equality."""
    aliases = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in ("doc_id", *also)}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_document_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow lookup with one row per ``key``, spreading hot keys over tasks."""
    return lookup_join(df, lookup, [key], "doc_id", how, _ROWS_PER_SLICE)


def _read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, schema, path)
    return df


def _prepare_join_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(checkpoint(df.select("doc_id")), MAX_BROADCAST_KEYS)


def _join_ids_null_safe(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)
