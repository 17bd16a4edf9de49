"""Parse the LLM judge's free-text replies. Malformed replies are kept as ``ERROR`` rows."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.functions.labels import is_driver
from motivemap.functions.text import ASCII_SPACE, strip
from motivemap.operators.dedupe import keep_last

_VERDICT_KEYS = ("psychographic", "motivational_driver", "reasoning")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
# Maximum length of the excerpt logged for a reply without braces.
_MAX_EXCERPT_CHARS = 100


def with_verdicts(replies: DataFrame) -> DataFrame:
    """Replace ``response`` with ``status`` and the judge's class, driver and reasoning.

    Models wrap their answer in prose and code fences, so only the text from the first opening
    brace to the last closing brace is parsed. The status is ``unparseable`` if either brace is
    missing, ``invalid`` unless that text is a single JSON object whose class is a string, and
    ``parsed`` otherwise.
    """
    status_expr = """
        CASE WHEN NOT (contains(_text, '{') AND contains(_text, '}')) THEN 'unparseable'
             WHEN _values[0] IS NULL THEN 'invalid'
             ELSE 'parsed' END
    """
    reasoning_expr = f"""
        CASE WHEN status = 'parsed' THEN _values[2]
             WHEN status = 'unparseable'
                  THEN 'Unparseable response: ' || left(_text, {_MAX_EXCERPT_CHARS})
             WHEN _values IS NULL THEN 'Exception: invalid JSON'
             ELSE 'Exception: bad verdict' END
    """
    verdict_cols = {
        "llm_psychographic": F.expr(
            "if(status = 'parsed', upper(_values[0]), 'ERROR')"
        ),
        "llm_driver": F.expr("if(status = 'parsed', _values[1], 'ERROR')"),
        "llm_reasoning": F.expr(reasoning_expr),
    }
    json_text = F.regexp_extract(
        F.expr("coalesce(response, '')"), r"(?s)^[^{]*+(\{.*\})", 1
    )
    return (
        replies.withColumn(
            "_text", strip(F.expr("coalesce(response, '')"), ASCII_SPACE)
        )
        .withColumn("_values", F.arrow_udf(_decode_batch, "array<string>")(json_text))
        .withColumn("status", F.expr(status_expr))
        .withColumns(verdict_cols)
        .drop("response", "_text", "_values")
    )


def get_latest_replies(judge_replies: DataFrame) -> DataFrame:
    """Return the latest ``response`` for each app, even if only an earlier one is well formed."""
    return keep_last(
        judge_replies.select("original_id", "reply_id", "response"), "reply_id"
    )


def verdict_matches() -> Column:
    """Return whether the judge's class and driver both match the row's labels. Never null."""
    return F.expr(
        "llm_psychographic <=> psychographic_class AND llm_driver <=> motivational_driver"
    )


def judged_driver() -> Column:
    """Return the judge's driver, ``ERROR`` if parsing failed, or ``OTHER`` for an unknown label."""
    return (
        F.when(F.expr("status != 'parsed'"), "ERROR")
        .when(is_driver("llm_driver"), F.col("llm_driver"))
        .otherwise("OTHER")
    )


def _decode_batch(texts: pa.Array) -> pa.Array:
    """Decode in Python, because Spark's JSON functions ignore text after the first object."""
    # Numbers are never used, and parsing them as floats avoids Python's limit on integer digits.
    decoder = json.JSONDecoder(parse_int=float)
    return pa.array(
        [_decode_verdict(decoder, text) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _decode_verdict(decoder: json.JSONDecoder, text: str) -> list[str | None] | None:
    """Return the values of ``_VERDICT_KEYS``, or None if the JSON is invalid.

    Missing keys become empty strings, and non-string values become None.
    """
    try:
        verdict = decoder.decode(text)
    except (ValueError, RecursionError):
        return None
    values = (verdict.get(key, "") for key in _VERDICT_KEYS)
    return [
        _sanitize_surrogates(value) if isinstance(value, str) else None
        for value in values
    ]


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON can escape but UTF-8 cannot encode, with U+FFFD."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)
