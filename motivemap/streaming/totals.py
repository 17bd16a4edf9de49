"""Running totals that are updated exactly once per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.versioned import VersionedTable


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*sum_exprs)


def get_totals_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> VersionedTable:
    """Return a small table of running totals. Each commit of increments writes a full snapshot.

    Totals are never finalized, so late records are always counted.
    """
    return VersionedTable(
        spark, path, tuple(keys), lambda df: sum_by_keys(df, keys), snapshot_every=1
    )
