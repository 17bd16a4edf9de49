"""Top-N ranking, row numbering and medians that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from motivemap.sources.storage import checkpoint

Order = Sequence[Column | str]

_SALTS_PER_GROUP = 1024


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``place``. Only those are ranked in one task."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, groups: Order, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based rank in ``place``.

    For a small ``n``, Spark applies the group limit within each partition before the shuffle.
    For a larger ``n``, a separate salted top-N pass reduces each group first.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = df.withColumn("_share", F.spark_partition_id() % _SALTS_PER_GROUP)
        df = _rank_and_limit(salted_df, [*groups, "_share"], order, n).drop("_share")
    return _rank_and_limit(df, groups, order, n)


def prefilter_top_n(
    df: DataFrame, group_col: str, values: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Keep the top ``n`` rows for each of a few ``values`` of ``group_col``, and all other groups.

    A single pass must sort all of a task's rows by group; a pass per value holds only about ``n``.
    """
    result = df.filter(F.col(group_col).isNull() | ~F.col(group_col).isin(*values))
    for value in values:
        result = result.union(
            df.filter(F.col(group_col) == value).orderBy(*order).limit(n)
        )
    return result


def _rank_and_limit(df: DataFrame, groups: Order, order: Order, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {n}")


def range_partition(
    df: DataFrame, order: Order, n_partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` into range partitions of similar size. ``order`` must have no ties.

    Adds ``_range``, the partition id in sort order, and ``_row``, consecutive within a partition.
    Range boundaries come from sampling, so the result is checkpointed to keep them stable.
    Spark chooses ``n_partitions`` unless it is given.
    """
    partitioned = (
        df.repartitionByRange(n_partitions, *order)
        if n_partitions
        else df.repartitionByRange(*order)
    )
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _row",
    )
    return checkpoint(
        partitioned.sortWithinPartitions(*order).selectExpr("*", *position_exprs)
    )


def number_rows(
    df: DataFrame, order: Order, output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, globally or within low-cardinality, non-null ``groups``.

    Rows are range-partitioned and sorted by ``order``, which must have no ties. Each partition's
    row numbers are then offset by the row count of the preceding partitions.
    """
    partitioned = range_partition(df, [*groups, *order])
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*groups).orderBy("_range")
    )
    # At most one row per partition plus one per group, regardless of table size.
    offsets = (
        partitioned.groupBy("_range", *groups)
        .agg(F.expr("count(*) AS _size"), F.expr("max(_row) AS _last_row"))
        .select(
            "_range", *groups, (cumulative_count - F.col("_last_row")).alias("_shift")
        )
    )
    return (
        partitioned.join(F.broadcast(offsets), ["_range", *groups])
        .withColumn(output_col, F.expr("_row + _shift"))
        .drop("_range", "_row", "_shift")
    )


def with_preceding_max(partitioned: DataFrame, **values: Column) -> DataFrame:
    """Add the maximum of each of ``values`` over all preceding rows to ``range_partition`` output.

    For a struct that starts with the sort columns, this is the last preceding non-null value.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    global_window = preceding_rows(Window.orderBy("_range"))
    local_window = preceding_rows(Window.partitionBy("_range").orderBy("_row"))
    # One row per partition, regardless of table size.
    preceding_maxima = (
        partitioned.groupBy("_range")
        .agg(*[F.max(value).alias(name) for name, value in values.items()])
        .select(
            "_range", *[F.max(name).over(global_window).alias(name) for name in values]
        )
    )
    running_maxima = {
        name: F.greatest(name, F.max(value).over(local_window))
        for name, value in values.items()
    }
    # Repartition by id, since hash partitioning would put several ranges in the same task.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_range"
    )
    return repartitioned.join(F.broadcast(preceding_maxima), "_range").withColumns(
        running_maxima
    )


def exact_medians(histogram: DataFrame) -> DataFrame:
    """Compute the exact ``median`` per ``group`` from a ``(group, value, frequency)`` histogram.

    Values are non-negative integers, bucketed by their square root. The first pass finds the
    bucket containing the median, and the second searches only that bucket. For values of up
    to twelve digits, neither pass processes more than two million rows per group.
    """
    bucketed = (
        histogram.groupBy("group", "value")
        .agg(F.expr("sum(frequency) AS frequency"))
        .withColumn("bucket", F.expr("floor(sqrt(value))"))
    )
    median_buckets = (
        bucketed.groupBy("group", "bucket")
        .agg(F.expr("sum(frequency) AS size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY group ORDER BY bucket) - size AS before",
            "(sum(size) OVER (PARTITION BY group) + 1) div 2 AS lower_middle",
            "sum(size) OVER (PARTITION BY group) div 2 + 1 AS upper_middle",
        )
        .filter("before < upper_middle AND before + size >= lower_middle")
    )
    return (
        bucketed.join(median_buckets, ["group", "bucket"])
        .selectExpr(
            "*",
            "before + sum(frequency) OVER (PARTITION BY group, bucket ORDER BY value) AS last",
        )
        .filter("last - frequency < upper_middle AND last >= lower_middle")
        .groupBy("group")
        .agg(F.expr("avg(value) AS median"))
    )
