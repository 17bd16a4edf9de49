"""Sweep-line range counting: count the points in many boxes without joining points to boxes.

By inclusion-exclusion, a box's count is the signed sum, over its four corners, of the points to
the lower left of each corner. Points and corners are the sweep events (``marks``), which are
range-partitioned into balanced slabs along x and bands along y. The region to the lower left of a
corner has three parts: its own slab, earlier slabs of its own band, and earlier slabs of earlier
bands. Per-partition sweeps compute the first two, and a 2D prefix sum over the grid gives the
third. The cost is that of a sort, regardless of point density or box size.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.sources.storage import checkpoint

EVENTS_PER_TASK = 1_000_000


def count_in_boxes(
    points: DataFrame, boxes: DataFrame, marks_per_task: int = EVENTS_PER_TASK
) -> DataFrame:
    """Return ``(box, layer, n_points)``, counting same-layer points in each box, edges included.

    ``points`` has ``(layer, x, y)`` and ``boxes`` has ``(box, layer, min_x, max_x, min_y, max_y)``
    with an integer ``box``. Events are sorted by layer before x, so one sweep covers all layers.
    """
    marks = checkpoint(_build_sweep_events(points, boxes))
    parallelism = marks.sparkSession.sparkContext.defaultParallelism
    n_marks = marks.count()
    n_partitions = max(
        ceil(n_marks / marks_per_task), min(parallelism, ceil(n_marks**0.5)), 1
    )
    x_order = ["layer", "x", "x_side"]
    y_order = ["y", "y_side"]
    by_slab = _sweep(marks, n_partitions, [*x_order, *y_order, "box"], "slab", _y_ranks)
    by_band = _sweep(
        by_slab, n_partitions, [*y_order, *x_order, "box"], "band", _slab_ids
    )
    return (
        by_band.filter("box IS NOT NULL")
        .join(_grid_prefix_sums(by_band, n_partitions), ["slab", "band"])
        .groupBy("box", "layer")
        .agg(F.expr("sum(x_side * y_side * (swept + in_grid)) AS n_points"))
    )


def _build_sweep_events(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return distinct points weighted by count, and box corners with zero weight.

    ``x_side`` and ``y_side`` break ties so that each corner sorts just outside its box.
    """
    counts = points.groupBy("layer", "x", "y").agg(F.expr("count(*) AS weight"))
    corners = (
        boxes.selectExpr("*", "stack(2, min_x, -1, max_x, 1) AS (x, x_side)")
        .selectExpr("*", "stack(2, min_y, -1, max_y, 1) AS (y, y_side)")
        .selectExpr("layer", "x", "y", "0L AS weight", "x_side", "y_side", "box")
    )
    marks = counts.selectExpr("*", "0 AS x_side", "0 AS y_side", "NULL AS box").union(
        corners
    )
    return marks.selectExpr("*", "0L AS swept")


def _sweep(
    marks: DataFrame,
    n_partitions: int,
    sort_cols: list[str],
    partition_col: str,
    key: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Range-partition by ``sort_cols`` and add each partition's dominance sums to ``swept``."""

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            local_sums = _dominance_sums(key(table), table["weight"].to_numpy())
            swept_index = table.schema.get_field_index("swept")
            total = pc.add(table["swept"], local_sums)
            yield from table.set_column(
                swept_index, table.field(swept_index), total
            ).to_batches()

    sorted_df = marks.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df = sorted_df.withColumn(partition_col, F.spark_partition_id())
    return checkpoint(sorted_df.mapInArrow(sweep_partition, sorted_df.schema))


def _y_ranks(marks: pa.Table) -> np.ndarray:
    _, ranks = np.unique(marks["y"].to_numpy(), return_inverse=True)
    return 3 * ranks + 1 + marks["y_side"].to_numpy()


def _slab_ids(marks: pa.Table) -> np.ndarray:
    return marks["slab"].to_numpy()


def _dominance_sums(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each entry, sum the weights of the preceding entries that have a lower key.

    Two keys are ordered by their highest differing bit, so each bit needs one prefix sum within
    each group of entries that share all higher bits.
    """
    totals = np.zeros(len(keys), dtype=np.int64)
    order = np.arange(len(keys))
    for bit in reversed(range(int(keys.max()).bit_length())):
        high_bits = keys[order] >> bit
        is_set = (high_bits & 1).astype(bool)
        prefix_sums = np.r_[0, np.cumsum(np.where(is_set, 0, weights[order]))]
        group_start = np.searchsorted(high_bits >> 1, high_bits >> 1)
        totals[order] += np.where(
            is_set, prefix_sums[:-1] - prefix_sums[group_start], 0
        )
        order = order[np.argsort(high_bits, kind="stable")]
    return totals


def _grid_prefix_sums(marks: DataFrame, grid_size: int) -> DataFrame:
    """Compute ``in_grid`` per slab and band: the total weight in earlier slabs of earlier bands."""
    grid = marks.sparkSession.range(grid_size * grid_size).selectExpr(
        f"int(id div {grid_size}) AS slab",
        f"int(id % {grid_size}) AS band",
        "0L AS weight",
    )
    # Shift the weights by one slab and one band to make the prefix sums exclusive.
    shifted = marks.selectExpr("slab + 1", "band + 1", "weight")
    return (
        grid.union(shifted)
        .groupBy("slab", "band")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr(
            "slab",
            "band",
            "sum(weight) OVER (PARTITION BY slab ORDER BY band) AS weight",
        )
        .selectExpr(
            "slab",
            "band",
            "sum(weight) OVER (PARTITION BY band ORDER BY slab) AS in_grid",
        )
    )
