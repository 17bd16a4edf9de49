"""Jobs that run the corpus operators on a directory of tables with production settings.

Vocabulary files are loaded from the directory specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.llm import byte_bpe
from motivemap.llm.corpus import (
    select_id_and_text,
    join_on_id,
    read_documents,
    read_labels,
)
from motivemap.llm.exact_dedup import DigestIndex
from motivemap.llm.license_scan import scan_licenses
from motivemap.llm.packing import tokenize_and_split, pack_pieces
from motivemap.llm.quality_classifier import QUALITY_THRESHOLD, QualityModel
from motivemap.llm.quality_rules import apply_quality_rules
from motivemap.llm.sharding import assign_shards
from motivemap.llm.simhash import near_duplicate_groups
from motivemap.llm.token_counts import TokenLedger, count_tokens
from motivemap.llm.tokenization import vocabulary_path
from motivemap.llm.toxicity import ToxicityModel
from motivemap.llm.training import is_held_out
from motivemap.sources.storage import resolve_output_dir

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Build a manifest assigning documents to shards whose row counts differ by at most one.

    The hash ring is keyed on text, so identical texts share a shard as far as its capacity allows.
    The balancing strategy (``law``) is ``rows``. A document's shard therefore depends on the other
    documents, so ``grown_shard``, its shard on a larger ring, is left null.
    """
    records = select_id_and_text(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"bigint(octet_length(text)) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "xxhash64(text) AS text_key",
    )
    sharded = assign_shards(records, num_shards, key="text_key").drop("text_key")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(vocabulary_path(BYTE_VOCABULARY))
    encoded = byte_bpe.encode(
        read_documents(spark, data_dir), vocabulary, decode_again=True
    )
    return encoded.selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("clean_text")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise exact phrase matches and
    their start positions. ``labels`` also includes notice matches, and ``score`` is the highest
    similarity, or 0 if there is no match.
    """

    def concat_labels(spans: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(spans["label"])))

    phrases = F.filter("spans", lambda span: span["is_phrase"])
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        concat_labels(phrases).alias("base_labels"),
        concat_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to a digest index (new by default) and report which duplicate to keep."""
    index = DigestIndex(spark, resolve_output_dir(spark, index_dir, "digest-index"))
    return index.add(read_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, excluding held-out labels."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return ToxicityModel.fit(read_documents(spark, data_dir), labels)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic and its expected severity from 0 to 3."""
    grades = toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    return grades.withColumn("held_out", is_held_out())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a training sequence."""
    return tokenize_and_split(
        documents, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = training_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model, excluding held-out labels.

    Declared length is the only metadata feature, to avoid directly favouring a language or source.
    """
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    length_expr = "coalesce(n_chars, length(text), 0)"
    return QualityModel.fit(
        read_documents(spark, data_dir), labels, metadata=[length_expr]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    scores = quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_totals(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Sync a token ledger (new by default) with the full documents table and return its totals.

    A single batch upserts new and changed documents and deletes those no longer in the table.
    """
    ledger = TokenLedger(spark, resolve_output_dir(spark, ledger_dir, "token-ledger"))
    documents = read_documents(spark, data_dir)
    paths = [vocabulary_path(name) for name in (BYTE_VOCABULARY, WORD_VOCABULARY)]
    deleted = join_on_id(ledger.counts(), documents.select("doc_id"), "anti")
    ledger.commit((ledger.last_batch or 0) + 1, count_tokens(documents, paths), deleted)
    return ledger.totals()
