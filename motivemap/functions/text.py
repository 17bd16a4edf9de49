"""Helpers for trimming, tokenizing and formatting text."""

import re
from collections.abc import Iterable, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\v\f\r"
# Every character with the Unicode property White_Space.
UNICODE_SPACE = (
    ASCII_SPACE
    + "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The dollar sign is escaped because Spark substitutes ${variables} in SQL text.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return f"'{text.translate(_SQL_ESCAPES)}'"


def sql_strings(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated Spark SQL string literals."""
    return ", ".join(map(sql_string, values))


def sql_contains_any(column: str, substrings: Sequence[str]) -> str:
    """Build a SQL predicate for whether ``column`` contains any non-empty literal ``substrings``.

    Chaining ``contains`` calls would quickly generate a method too large for the JVM to compile.
    This uses a single regex instead, with a two-character lookahead that rejects most positions.
    """
    prefix_chars = list(zip(*substrings))[:2]
    lookahead = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in prefix_chars
    )
    pattern = f"(?={lookahead})(?:{'|'.join(map(re.escape, substrings))})"
    return f"{column} RLIKE {sql_string(pattern)}"


def strip(text: Column | str, characters: str) -> Column:
    """Trim any of ``characters`` from both ends of ``text``."""
    return F.btrim(text, F.lit(characters))


def fill_template(template: str, null_text: str) -> Column:
    """Replace ``{name}`` placeholders with full, unescaped column values. Never returns null."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column is not None:
            parts.append(F.coalesce(column, F.lit(null_text)))
    return F.concat(*parts)


def terms(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters and digits."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )


def extract_distinct_words(text: Column | str) -> Column:
    """Extract the distinct runs of three or more letters (a-z) from the lowercased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), 0))


def parse_tags(text: Column | str) -> Column:
    """Parse a comma-separated list into distinct, trimmed, lowercase tags."""
    tags = F.transform(F.split(F.lower(text), ","), lambda tag: F.trim(tag))
    return F.array_remove(F.array_distinct(tags), "")


def contains_word_prefix(text: Column | str, prefix: Column | str) -> Column:
    """Check whether ``prefix`` occurs in ``text`` without a letter (a-z) directly before it."""
    escaped = F.regexp_replace(prefix, r"\p{Punct}", r"\\$0")
    return F.regexp_like(text, F.concat(F.lit("(?<![a-z])"), escaped))
