"""Join utilities for handling data skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.ranking import Order, top_n_per_group
from motivemap.sources.storage import cached
from motivemap.sources.tables import create_literal_table

ROWS_PER_SALT = 20_000
SAMPLES_PER_SALT = 10
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_KEYS = 1_000_000
ROWS_PER_TASK = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a task count that uses every core and caps each task at about ``rows_per_task``.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory a sort needs.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(n_rows / rows_per_task))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. It should be narrow and cheap to count."""
    return F.broadcast(df) if df.count() <= max_rows else df


def split_by_keys(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``other_df`` and rows that cannot.

    This lets the unmatched rows skip a shuffle. ``other_df`` is counted, so it should be cheap to
    read. If it has at most ``max_keys`` rows, its keys are broadcast as 8-byte hashes. Otherwise
    all rows are returned as possible matches.
    """
    if other_df.count() > max_keys:
        return df, df.filter("false")
    key_hashes = F.broadcast(other_df.select(F.xxhash64(*on).alias("_key_hash")))
    hash_matches = F.xxhash64(*on) == F.col("_key_hash")
    return df.join(key_hashes, hash_matches, "semi"), df.join(
        key_hashes, hash_matches, "anti"
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys too frequent for one task, and the number of salt buckets (slices) for each.

    Detection shuffles only a small sample of the keys and can be reused across joins. It affects
    only partitioning, so it can run on any table with a similar key distribution.
    """

    on: tuple[str, ...]
    slices: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], rows_per_slice: int = ROWS_PER_SALT
    ) -> "HotKeys":
        """Detect hot keys by sampling the join columns ``on`` of ``df``."""
        # Caps both the number of hot keys and the salt buckets per key. Any less frequent key fills
        # under a quarter of an average task, as does one bucket of a key salted this many ways.
        limit = 4 * shuffle_partitions(df.sparkSession)
        samples_per_salt = min(SAMPLES_PER_SALT, rows_per_slice)
        keys = df.select(F.xxhash64(*on).alias("_key_hash"))
        counts = (
            keys.sample(samples_per_salt / rows_per_slice, seed=0)
            .groupBy("_key_hash")
            .count()
        )
        hot_keys = (
            counts.filter(f"count > {samples_per_salt}")
            .orderBy(F.desc("count"))
            .take(limit)
        )
        if not hot_keys:
            return cls(tuple(on), None)
        salt_counts = [
            (key, min(ceil(count / samples_per_salt), limit)) for key, count in hot_keys
        ]
        schema = {"_key_hash": "bigint", "_slices": "int"}
        return cls(
            tuple(on), create_literal_table(df.sparkSession, salt_counts, schema)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all remaining rows."""
        if self.slices is None:
            return df.filter("false"), df
        key_hashes = F.broadcast(self.slices)
        is_hot = F.xxhash64(*self.on) == F.col("_key_hash")
        return df.join(key_hashes, is_hot, "semi"), df.join(key_hashes, is_hot, "anti")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        spread_by: str,
        how: str = "left",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join ``df`` to a ``lookup`` with few rows per key; ``how`` is left or inner.

        Rows with a hot key are salted by a hash of the ``spread_by`` column, and the key's lookup
        rows are replicated to every salt bucket. Hashing keeps task retries deterministic.
        Spark chooses the number of ``tasks`` unless it is given.
        """
        salted_df = self._deal(df, spread_by)
        if tasks:
            salted_df = salted_df.repartition(tasks, *self._keys)
        return self._meet(salted_df, lookup, how)

    def join_first(
        self, df: DataFrame, lookup: DataFrame, order: Order, spread_by: str, tasks: int
    ) -> DataFrame:
        """Left-join ``df`` to the first lookup row per key, using ``tasks`` partitions.

        Deduplication and the join share one shuffle and one sort, which matters for a wide lookup.
        """
        salted_df = self._deal(df, spread_by).repartition(tasks, *self._keys)
        replicated_lookup = self._copy(lookup).repartition(tasks, *self._keys)
        deduped_lookup = top_n_per_group(replicated_lookup, self._keys, order, 1).drop(
            "place"
        )
        # Force a sort-merge join: a wide table can compress enough to trigger an auto-broadcast.
        return salted_df.join(deduped_lookup.hint("merge"), self._keys, "left").drop(
            "_salt"
        )

    @contextmanager
    def repeated_join(
        self, df: DataFrame, spread_by: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable function that inner-joins ``df`` to a lookup.

        ``df`` is shuffled, sorted and cached once, so each join shuffles only its lookup.
        Checkpoint the results before the context exits to benefit from the cache.
        """
        tasks = shuffle_partitions(df.sparkSession)
        salted_df = self._deal(df, spread_by).repartition(tasks, *self._keys)
        with cached(salted_df.sortWithinPartitions(*self._keys)) as cached_df:
            yield lambda lookup: self._meet(cached_df, lookup, "inner")

    @property
    def _keys(self) -> list[str]:
        return [*self.on] if self.slices is None else [*self.on, "_salt"]

    def _deal(self, df: DataFrame, spread_by: str) -> DataFrame:
        return self._salted(
            df, f"int(pmod(xxhash64({spread_by}), coalesce(_slices, 1)))"
        )

    def _meet(self, salted_df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return salted_df.join(self._copy(lookup), self._keys, how).drop("_salt")

    def _copy(self, lookup: DataFrame) -> DataFrame:
        return self._salted(lookup, "explode(sequence(0, coalesce(_slices, 1) - 1))")

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        if self.slices is None:
            return df
        return (
            df.withColumn("_key_hash", F.xxhash64(*self.on))
            .join(F.broadcast(self.slices), "_key_hash", "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_key_hash", "_slices")
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Detect hot keys in ``df`` and run one salted join. Key types must match on both sides."""
    return HotKeys.of(df, on, rows_per_slice).join(df, lookup, spread_by, how)
