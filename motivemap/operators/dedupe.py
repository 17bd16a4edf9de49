"""Deduplication to one row per app.

``keep_first`` and ``keep_last`` use aggregations rather than window functions. Partial aggregation
removes duplicates within each task before the shuffle, so a hot key costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.operators.app_keys import APP_KEY, aggregate_by_app, with_app_key
from motivemap.operators.joins import ROWS_PER_TASK, HotKeys, estimate_num_tasks


def keep_first(df: DataFrame, order_by: str = "seq", **aggregates: Column) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each ``original_id``.

    ``order_by`` is a SQL expression that must be non-null and may tie only for identical rows.
    ``aggregates`` maps output column names to extra aggregations over all rows of each id.
    """
    return _deduplicate("min_by", df, order_by, aggregates)


def keep_last(df: DataFrame, order_by: str, **aggregates: Column) -> DataFrame:
    """Like ``keep_first``, but return the row with the highest ``order_by`` value."""
    return _deduplicate("max_by", df, order_by, aggregates)


def spread_listings(
    listings: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition ``listings`` into partitions of bounded size ahead of ``keep_first``.

    Aggregating string columns requires a sort, which would otherwise buffer everything a task
    reads from compressed files. Only hot keys too large for one task are still deduplicated before
    the shuffle. ``listings`` should be cheap to scan.
    """
    n_rows = listings.count()
    if n_rows <= rows_per_task:
        return listings
    hot_df, other_df = HotKeys.of(listings, ["original_id"], rows_per_task).split(
        listings
    )
    df = with_app_key(other_df).unionByName(keep_first(hot_df))
    return df.repartition(
        estimate_num_tasks(listings.sparkSession, n_rows, rows_per_task), APP_KEY
    )


def _deduplicate(
    agg_func: str, df: DataFrame, order_by: str, aggregates: dict[str, Column]
) -> DataFrame:
    # Aggregate each column separately, not as a struct, so Spark can prune unused columns.
    value_cols = [
        name for name in df.columns if name not in (APP_KEY, "original_id", *aggregates)
    ]
    return aggregate_by_app(
        df,
        *[
            F.expr(f"{agg_func}(`{name}`, {order_by}) AS `{name}`")
            for name in value_cols
        ],
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
