"""Parsing raw CSV records into typed listings.

Spark's CSV parser repairs broken quoting and trims numbers, which would silently accept malformed
records. This parser requires each record to match the RFC 4180 grammar exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.sources.schemas import LISTING

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = (
    rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(LISTING) - 1}}}(?:{_FIELD_PATTERN})\z"
)
_REVIEWS_PATTERN = r"\A-?[0-9]{1,18}(\.0)?\z"
_SCORE_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed listing fields to ``(line_id, raw_line)``.

    The status is ``malformed``, ``header``, ``bad_number`` or ``ok``, whichever applies first.
    Fields are populated only for ``ok`` records; empty fields become null and nothing is trimmed.
    """
    raw_fields = F.regexp_extract_all(
        F.expr("raw_line || ','"), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(
        F.col("raw_line").rlike(_RECORD_PATTERN),
        F.transform(raw_fields, _unquote_field),
    )
    string_cols = {
        name: F.expr(f"fields[{index}]") for index, name in enumerate(LISTING)
    }
    status = (
        F.when(F.isnull("fields"), "malformed")
        .when(string_cols["original_id"] == "original_id", "header")
        .when(
            ~string_cols["reviews"].rlike(_REVIEWS_PATTERN)
            | ~string_cols["score"].rlike(_SCORE_PATTERN),
            "bad_number",
        )
        .otherwise("ok")
    )
    typed_cols = {
        **string_cols,
        "reviews": F.substring_index(string_cols["reviews"], ".", 1).try_cast("bigint"),
        "score": string_cols["score"].try_cast("double"),
    }
    is_ok = F.expr("status = 'ok'")
    return (
        lines.withColumn("fields", fields)
        .withColumn("status", status)
        .withColumns({name: F.when(is_ok, value) for name, value in typed_cols.items()})
        .drop("fields")
    )


def accepted_listings(parsed_df: DataFrame) -> DataFrame:
    """Return the typed listings that passed validation."""
    return parsed_df.filter("status = 'ok'").select("line_id", *LISTING)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason in ``status``."""
    return parsed_df.filter("status != 'ok'").select("line_id", "raw_line", "status")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
