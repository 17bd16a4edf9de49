"""Ordered processing of each app's records without sending its whole history to one task.

Records are compared with their predecessors within small slices, and only a summary of each
slice is compared with the previous slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.operators.ranking import range_partition
from motivemap.sources.storage import checkpoint

# Slices of 2**16, then 2**40 consecutive positions: no step sees more than 2**24 rows of an app.
_POSITION_SHIFTS = (16, 24)


def label_periods(initial_labels: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each app's consecutive states with the same label into numbered validity periods.

    ``initial_labels`` has at most one ``(original_id, label)`` per app, valid from the beginning.
    ``changes`` has one ``(original_id, valid_from, label)`` per app and time, without nulls. Each
    period gets a 1-based ``period_no`` and a ``valid_to``, which is null for the current period.
    """
    slice_window = "PARTITION BY original_id, slice ORDER BY valid_from"
    full_slice_window = (
        f"{slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    period_starts = (
        range_partition(changes, ["original_id", "valid_from"])
        .selectExpr(*changes.columns, "_range AS slice")
        .selectExpr("*", f"lag(label) OVER ({slice_window}) <=> label AS repeats")
        .filter("NOT repeats")
        .selectExpr(
            "*",
            f"row_number() OVER ({slice_window}) AS place",
            f"lead(valid_from) OVER ({slice_window}) AS next_inside",
            f"count(*) OVER ({full_slice_window}) AS n_starts",
            f"last(label) OVER ({full_slice_window}) AS last_label",
        )
    )
    initial_periods = initial_labels.selectExpr(
        "*", "-1 AS slice", "1 AS place", "1 AS n_starts", "label AS last_label"
    )
    # A slice's first state does not start a period if the previous slice ended with the same label.
    app_window = "PARTITION BY original_id ORDER BY slice"
    following_window = f"{app_window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    slice_heads = checkpoint(
        period_starts.filter("place = 1")
        .unionByName(initial_periods, allowMissingColumns=True)
        .selectExpr("*", f"lag(last_label) OVER ({app_window}) <=> label AS continues")
        .selectExpr(
            "*",
            f"sum(n_starts - int(continues)) OVER ({app_window}) - n_starts AS shift",
            f"min(if(continues, next_inside, valid_from)) OVER ({following_window}) AS next_outside",
        )
    )
    slice_offsets = slice_heads.filter("n_starts > 1").select(
        "original_id", "slice", "shift", "next_outside"
    )
    slice_tails = period_starts.filter("place > 1").join(
        slice_offsets, ["original_id", "slice"]
    )
    period_exprs = (
        "original_id",
        "int(place + shift) AS period_no",
        "label",
        "valid_from",
        "coalesce(next_inside, next_outside) AS valid_to",
    )
    return (
        slice_heads.filter("NOT continues")
        .selectExpr(*period_exprs)
        .union(slice_tails.selectExpr(*period_exprs))
    )


def count_flips(
    df: DataFrame,
    order_col: str,
    value_col: str,
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Count changes between successive non-null values per ``original_id``, as ``n_flips``.

    ``order_col`` is a unique integer that orders the records. The columns in ``sums`` and
    ``maxima`` are aggregated at the same time, which saves a second pass and a join.
    """
    summaries = df.selectExpr(
        "*",
        f"{order_col} AS slice",
        f"{value_col} AS opening",
        f"{value_col} AS closing",
        "0 AS n_flips",
    )
    previous_value_sql = """
        lag(closing) IGNORE NULLS OVER (PARTITION BY original_id, slice ORDER BY part) AS previous
    """
    agg_exprs = [
        F.expr(agg_sql)
        for agg_sql in (
            "sum(n_flips) + count_if(opening != previous) AS n_flips",
            "min_by(opening, part) FILTER (WHERE opening IS NOT NULL) AS opening",
            "max_by(closing, part) FILTER (WHERE closing IS NOT NULL) AS closing",
            *(f"sum({name}) AS {name}" for name in sums),
            *(f"max({name}) AS {name}" for name in maxima),
        )
    ]
    for parent_slice_sql in (
        *(f"shiftright(part, {bits})" for bits in _POSITION_SHIFTS),
        "0",
    ):
        summaries = (
            summaries.withColumnRenamed("slice", "part")
            .selectExpr("*", f"{parent_slice_sql} AS slice")
            .selectExpr("*", previous_value_sql)
            .groupBy("original_id", "slice")
            .agg(*agg_exprs)
        )
    return summaries.drop("slice", "opening", "closing")
