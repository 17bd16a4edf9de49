"""Null-safe aggregations and joins by package id.

A null-safe join makes Spark shuffle both sides again even when they were just grouped by the
same id. These helpers group and join on ``app_key`` instead, a non-null encoding of
``original_id``, so both steps share one shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.errors import DuplicateKeyError
from motivemap.operators.joins import split_by_keys, estimate_num_tasks

APP_KEY = "app_key"

# The hash goes first because package ids share long prefixes, which makes sorting them slow.
# A null id is encoded as the hash alone, without the colon.
_ID_TO_KEY_SQL = "concat_ws(':', string(hash(original_id)), original_id)"
_KEY_TO_ID_SQL = f"if(contains({APP_KEY}, ':'), substring({APP_KEY}, instr({APP_KEY}, ':') + 1), NULL)"
_HASH_OF_ID = "xxhash64(original_id)"


def with_app_key(df: DataFrame) -> DataFrame:
    """Add the ``app_key`` column if it is missing."""
    return (
        df if APP_KEY in df.columns else df.withColumn(APP_KEY, F.expr(_ID_TO_KEY_SQL))
    )


def aggregate_by_app(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per id with ``app_key``, the ``aggregates`` and ``original_id``."""
    grouped = with_app_key(df).groupBy(APP_KEY).agg(*aggregates)
    return grouped.withColumn("original_id", F.expr(_KEY_TO_ID_SQL))


def join_on_app(apps: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Null-safe join two tables with few rows per id, keeping the left ``original_id``."""
    return with_app_key(apps).join(
        with_app_key(other).drop("original_id"), APP_KEY, how
    )


def prefilter_by_apps(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Filter ``df`` to the ids in ``apps``, if there are few enough to do so without a shuffle.

    This is only an optimization ahead of a join with ``apps``, and doesn't replace that join.
    """
    return split_by_keys(df, apps, ["original_id"])[0]


def require_unique_ids(apps: DataFrame) -> DataFrame:
    """Return ``apps``, or raise ``DuplicateKeyError`` if it has duplicate non-null ids.

    Call this before writing, so that a failed check leaves the existing table intact. ``apps``
    should be cheap to scan. Only its ids are read, and they are shuffled as 8-byte hashes. Ids that
    share a hash are then compared in full to rule out collisions.
    """
    ids = apps.select("original_id").dropna()
    n_tasks = estimate_num_tasks(apps.sparkSession, apps.count())
    hashes = ids.selectExpr(f"{_HASH_OF_ID} AS _id_hash").repartition(
        n_tasks, "_id_hash"
    )
    duplicate_hashes = hashes.groupBy("_id_hash").count().filter("count > 1")
    if duplicate_hashes.isEmpty():
        return apps
    candidates = ids.join(duplicate_hashes, F.expr(f"{_HASH_OF_ID} = _id_hash"), "semi")
    duplicates = aggregate_by_app(candidates, F.expr("count(*) AS n")).filter("n > 1")
    if examples := [
        row.original_id for row in duplicates.orderBy("original_id").take(3)
    ]:
        raise DuplicateKeyError(
            f"Refusing to write a table in which these ids repeat: {examples}."
        )
    return apps
