"""Multi-pattern substring search using an equi-join.

Each text is expanded into candidate substrings that have the same prefix and length as some search
pattern (needle). The cost grows with the length of the texts, and no text is ever joined to a
needle that it doesn't contain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PREFIX_BYTES = 4
_MAX_FILTER_ROWS = 2**21


def find_candidate_substrings(
    df: DataFrame, text_col: str, needles: DataFrame
) -> DataFrame:
    """Explode each row into one row per candidate ``needle`` in its ``text_col`` column.

    ``needles`` has a ``needle`` column of non-empty UTF-8 bytes; bytes, unlike characters, can be
    sliced from a long text in constant time. The result has every match but also false positives,
    so the caller must finish with a join on ``needle``, ideally after aggregating.
    """
    lengths = [
        row[0] for row in needles.select(F.length("needle")).distinct().collect()
    ]
    prefix_lengths = sorted({min(length, _PREFIX_BYTES) for length in lengths}) or [
        _PREFIX_BYTES
    ]
    # Hash prefixes into a fixed number of buckets to bound the size of the broadcast table.
    # Collisions add false positives but never drop a match.
    n_buckets = _MAX_FILTER_ROWS // max(len(lengths), 1)
    lengths_by_prefix = needles.selectExpr(
        f"pmod(xxhash64(substring(needle, 1, {_PREFIX_BYTES})), {n_buckets}) AS _slot",
        "length(needle) AS _length",
    ).distinct()
    return (
        df.withColumn("_bytes", F.expr(f"binary({text_col})"))
        .withColumn("_start", F.expr("explode(sequence(1, nullif(length(_bytes), 0)))"))
        .withColumn("_head", F.explode(F.lit(prefix_lengths)))
        .withColumn(
            "_slot",
            F.expr(f"pmod(xxhash64(substring(_bytes, _start, _head)), {n_buckets})"),
        )
        .join(F.broadcast(lengths_by_prefix), "_slot")
        .filter(
            f"_head = least(_length, {_PREFIX_BYTES}) AND _start + _length <= length(_bytes) + 1"
        )
        .select(*df.columns, F.expr("substring(_bytes, _start, _length) AS needle"))
    )
