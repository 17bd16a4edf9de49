"""Mergeable sketches for approximate distinct counts.

Theta sketches are exact up to 16,384 values and have a standard error below 0.8% beyond that.
Their estimate depends only on the set of values, not on duplicates, order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LG_NOMINAL_ENTRIES = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of ``column`` into a sketch."""
    # Values are hashed first because the sketch itself would skip empty strings.
    hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return F.expr(f"theta_sketch_agg({hashed}, {_LG_NOMINAL_ENTRIES})")


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _LG_NOMINAL_ENTRIES))
