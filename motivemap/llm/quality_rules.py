"""Rule-based boilerplate removal using each line's document frequency per host.

Menus, footers and notices recur across the pages of a site, while content doesn't. Lines are
normalised and hashed, and each hash is counted over the distinct documents of its host. Lines above
the thresholds are removed, and documents with too little remaining text are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.llm.corpus import (
    join_on_id,
    join_document_lookup,
    deduplicate_by_id,
    text_or_empty,
)
from motivemap.llm.text_measures import (
    duplicate_line_count,
    let,
    symbol_count,
    window_starts,
    word_metrics,
    words,
)
from motivemap.sources.storage import checkpoint, materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_line_documents`` of its host's documents. To
    cover small hosts, it is also removed if it appears in more than ``max_line_share`` of them and
    in at least ``min_line_documents``. A document is rejected if less than ``min_kept_share`` of its
    words remain. Regardless of host, it also fails if it has fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of its words are in repeated trigrams.
    """

    max_line_documents: int = 10
    max_line_share: float = 0.3
    min_line_documents: int = 3
    min_kept_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return one row per document with its metrics, a ``kept`` flag and its ``clean_text``.

    Line comparison ignores case, digit values and spacing. Exact duplicate texts count as one
    document; otherwise every copy would be emptied, leaving none for deduplication to keep. Only
    hashes and counts are shuffled unless ``clean_text`` is selected.

    Null text is treated as empty and fails, long text is not truncated, and blank lines are never
    removed. Null hosts are grouped as one host. A count equal to its threshold passes. Rows are
    deduplicated by ``doc_id``, other columns are ignored, and empty input produces empty output.
    """
    pages = deduplicate_by_id(
        documents.select("doc_id", text_or_empty(), F.col(host_col).alias("host"))
    )
    lines = materialize(_hash_lines(pages), "lines")
    removals = (
        join_document_lookup(
            lines, checkpoint(_find_frequent_lines(lines, thresholds)), "line_key"
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list("line_no").alias("removed"),
            F.sum("n_words").alias("removed_words"),
        )
    )
    text = F.col("text")
    metrics = pages.select(
        "doc_id",
        "text",
        word_metrics(text).alias("of_words"),
        symbol_count(text).alias("n_symbols"),
        duplicate_line_count(text).alias("n_dup_lines"),
    ).select("*", "of_words.*")
    n_words = F.col("n_words")
    removed_lines = F.coalesce("removed", F.array())
    n_kept_words = n_words - F.coalesce("removed_words", F.lit(0))
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    too_much_boilerplate = n_kept_words < thresholds.min_kept_share * n_words
    return join_on_id(metrics, removals, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_much_boilerplate).alias("kept"),
        F.size(removed_lines).cast("bigint").alias("n_removed_lines"),
        n_kept_words.alias("n_kept_words"),
        _remove_lines(text, removed_lines).alias("clean_text"),
    )


def _hash_lines(pages: DataFrame) -> DataFrame:
    """Return a narrow row per non-blank line. ``line_key`` hashes the host and normalised line."""
    hashed = pages.select(
        "doc_id",
        "text",
        F.xxhash64("host").alias("host_key"),
        F.xxhash64("text").alias("text_key"),
    )
    key_cols = ["doc_id", "host_key", "text_key"]
    lines = hashed.select(
        *key_cols, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "words", words(F.col("line"))
    )
    normalised = F.regexp_replace(F.lower(F.concat_ws(" ", "words")), "[0-9]+", "0")
    return tokenized.select(
        *key_cols,
        "line_no",
        F.xxhash64("host_key", normalised).alias("line_key"),
        F.size("words").alias("n_words"),
    )


def _find_frequent_lines(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the keys of lines whose document frequency exceeds the thresholds.

    A distinct count first shuffles by both key and document, so a hot line or host is spread across
    all tasks and only the partial counts are merged.
    """
    host_counts = lines.groupBy("host_key").agg(
        F.count_distinct("text_key").alias("on_host")
    )
    candidates = checkpoint(
        lines.groupBy("host_key", "line_key")
        .agg(
            F.count_distinct("text_key").alias("holders"),
            F.min("doc_id").alias("doc_id"),
        )
        .filter(
            F.col("holders")
            >= min(thresholds.min_line_documents, thresholds.max_line_documents + 1)
        )
    )
    max_doc_freq = F.least(
        F.lit(thresholds.max_line_documents),
        thresholds.max_line_share * F.col("on_host"),
    )
    return (
        join_document_lookup(candidates, host_counts, "host_key")
        .filter(F.col("holders") > max_doc_freq)
        .select("line_key")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(window_starts(lines, 1), line_numbers)
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
