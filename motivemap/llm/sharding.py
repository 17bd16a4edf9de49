"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring of 64-bit hashes. A row maps to the first node at or
after the hash of its key, and overflows clockwise if that node's shard is full.

Rows are not moved between nodes individually. They are numbered once in ring order, so the rows
queued at each node form a contiguous range. Overflow is resolved on those ranges in a table with
one row per node, and each row then looks up its assignment by row number.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.errors import ConfigurationError
from motivemap.llm.corpus import join_on_id, deduplicate_by_id
from motivemap.operators.ranking import number_rows
from motivemap.sources.storage import checkpoint

VIRTUAL_NODES = 128
# Caps the data that is broadcast or processed in a single task, which is a few rows per node.
MAX_RING_NODES = 500_000

_RING_START, _RING_END = -(2**63), 2**63 - 1
_BUCKET_SHIFT = 64 - 14


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, counts
    differ by at most one; with it, fewer rows move when shards or rows are added. Rows with the same
    ``key`` share a shard until it is full and then overflow, so skewed keys are supported.

    Null keys are hashed like any other, and ties on the ring are broken by ``doc_id``. Every row
    gets its own slot, including duplicates, and empty input produces empty output. Existing
    ``shard`` and ``slot`` columns are overwritten. All other columns are shuffled, so drop wide ones
    first or use ``write_shards``.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ConfigurationError(
            f"A ring has 1 to {MAX_RING_NODES} virtual nodes, and slack can't be negative."
        )
    ring = _build_hash_ring(df.sparkSession, num_shards, virtual_nodes)
    hashed = df.select(
        F.xxhash64(key).alias("position"), "doc_id", F.struct("*").alias("row")
    )
    hashed = checkpoint(hashed.withColumn("content", F.xxhash64(F.to_json("row"))))
    with_nodes = _with_primary_node(
        number_rows(hashed, ["position", "doc_id", "content"], "number"), ring
    )
    queues = with_nodes.groupBy("node").agg(
        F.expr("min(number) AS head"), F.expr("count(*) AS waiting")
    )
    shard_ranges = _assign_overflow(
        _with_capacity(ring, hashed.count(), num_shards, slack), queues
    )
    sharded = with_nodes.join(F.broadcast(shard_ranges), "node").filter(
        "number BETWEEN head AND head + taken - 1"
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        "shard",
        F.expr("first_slot + number - head AS slot"),
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with files sorted by ``slot``.

    Text is shuffled only after shards are assigned, and a large shard is written by multiple tasks.
    Rows are deduplicated by ``doc_id``.
    """
    deduplicated = deduplicate_by_id(documents)
    keys = deduplicated.select("doc_id", F.xxhash64(key).alias("key_hash"))
    assignments = assign_shards(keys, num_shards, "key_hash", slack).drop("key_hash")
    sharded = join_on_id(deduplicated.drop("shard", "slot"), assignments)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard")


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Build the ``(node, shard)`` ring, ending with a sentinel that wraps to the first node."""
    nodes = spark.range(0, num_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"xxhash64(id div {virtual_nodes}, id % {virtual_nodes}) AS node",
        f"int(id div {virtual_nodes}) AS shard",
    )
    return nodes.union(nodes.select(F.lit(_RING_END), F.min_by("shard", "node")))


def _with_capacity(
    ring: DataFrame, num_rows: int, num_shards: int, slack: float
) -> DataFrame:
    if slack:
        capacity = F.lit(ceil((1 + slack) * num_rows / num_shards))
    else:
        capacity = num_rows // num_shards + (
            F.col("shard") < num_rows % num_shards
        ).cast("int")
    return ring.withColumn("capacity", capacity.cast("bigint"))


def _with_primary_node(df: DataFrame, ring: DataFrame) -> DataFrame:
    """Add the first ``node`` at or after ``position``, using an equi-join on ring buckets."""
    arcs = ring.selectExpr(
        "node",
        f"coalesce(lag(node) OVER (ORDER BY node) + 1, {_RING_START}L) AS arc_start",
    )
    first_bucket, last_bucket = (
        F.shiftright(bound, _BUCKET_SHIFT) for bound in ("arc_start", "node")
    )
    bucketed_arcs = arcs.withColumn(
        "sector", F.explode(F.sequence(first_bucket, last_bucket))
    )
    return (
        df.withColumn("sector", F.shiftright("position", _BUCKET_SHIFT))
        .join(F.broadcast(bucketed_arcs), "sector")
        .filter("position BETWEEN arc_start AND node")
    )


def _assign_overflow(ring: DataFrame, queues: DataFrame) -> DataFrame:
    """Return ranges ``(node, head, taken, shard, first_slot)`` that assign every queued row.

    Each iteration either assigns all remaining rows or fills a shard. A shard splits at most one
    queue, so the number of ranges is at most the number of nodes plus the number of shards.
    """
    ranges_type = (
        "array<struct<head: bigint, taken: bigint, shard: int, first_slot: bigint>>"
    )
    state = ring.join(queues, "node", "left").withColumns(
        {
            "waiting": F.expr("coalesce(waiting, 0)"),
            "room": F.col("capacity"),
            "runs": F.array().cast(ranges_type),
        }
    )
    while True:
        state = checkpoint(_forward_overflow(state.coalesce(1)))
        if state.filter("waiting > 0").isEmpty():
            return state.select("node", F.inline("runs"))


def _forward_overflow(state: DataFrame) -> DataFrame:
    """Route each queue to the next node whose shard has capacity, filling shards in ring order."""
    available_node_expr = "if(room > 0, struct(node, shard, room, capacity), NULL)"
    next_available_expr = f"last({available_node_expr}, true) OVER (ORDER BY node DESC)"
    range_expr = "struct(head, taken, target.shard, target.capacity - target.room + ahead AS first_slot)"
    return (
        state.selectExpr(
            "*",
            f"coalesce({next_available_expr}, min({available_node_expr}) OVER ()) AS target",
        )
        .selectExpr(
            "*",
            "sum(waiting) OVER (PARTITION BY target.shard ORDER BY node) - waiting AS ahead",
        )
        .selectExpr("*", "greatest(0, least(waiting, target.room - ahead)) AS taken")
        .selectExpr(
            "*",
            "if(room > 0, sum(taken) OVER (PARTITION BY target.node), 0) AS received",
        )
        .selectExpr(
            "node",
            "shard",
            "capacity",
            "room - sum(received) OVER (PARTITION BY shard) AS room",
            "head + taken AS head",
            "waiting - taken AS waiting",
            f"if(taken > 0, array_append(runs, {range_expr}), runs) AS runs",
        )
    )
