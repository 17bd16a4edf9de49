"""Column expressions for per-document text metrics."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline it into a higher-order function and recompute it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``; by default, words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def window_starts(items: Column, window_size: int) -> Column:
    """Return the zero-based start index of each sliding window of ``window_size`` items."""
    last_start = F.size(items) - window_size
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def window_hash(items: Column, start: Column, window_size: int) -> Column:
    """Return a 64-bit hash of the ``window_size`` items beginning at ``start``."""
    return F.xxhash64(*[F.get(items, start + offset) for offset in range(window_size)])


def word_metrics(text: Column, ngram_size: int = 3) -> Column:
    """Return a struct of ``n_words``, ``word_chars`` (in code points) and ``n_repeat_words``.

    ``n_repeat_words`` counts the words covered by any repeated n-gram of ``ngram_size`` words.
    """
    return let(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", tokens)).cast("bigint").alias("word_chars"),
            _count_repeated_ngram_words(tokens, ngram_size)
            .cast("bigint")
            .alias("n_repeat_words"),
        ),
    )


def symbol_count(text: Column) -> Column:
    """Count the characters that are typical of markup and spam."""
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint")


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    num_duplicates = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return num_duplicates.cast("bigint")


def _count_repeated_ngram_words(tokens: Column, ngram_size: int) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.struct(
            window_hash(tokens, start, ngram_size).alias("hash"), start.alias("start")
        )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, index: (
                F.get(sorted_ngrams, index - 1)["hash"] == ngram["hash"]
            )
            | (F.get(sorted_ngrams, index + 1)["hash"] == ngram["hash"]),
        )

    repeated_ngrams = let(
        F.sort_array(F.transform(window_starts(tokens, ngram_size), build_ngram)),
        find_duplicates,
    )
    covered_positions = F.transform(
        repeated_ngrams["start"],
        lambda start: F.sequence(start, start + ngram_size - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
