"""Write output tables and read them back."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from motivemap.errors import MissingTableError
from motivemap.sources.storage import exists, move, resolve_output_dir


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table_if_valid(
    df: DataFrame, path: str, validate: Callable[[DataFrame], object]
) -> DataFrame:
    """Overwrite the table at ``path`` unless ``validate`` raises. ``df`` is computed only once.

    The data is written to a staging directory and validated there. It is then renamed into place
    if the table is new, or copied over the existing table otherwise.
    """
    spark = df.sparkSession
    is_new = not exists(spark, path)
    staging_dir = (
        f"{path}-{uuid.uuid4().hex}"
        if is_new
        else resolve_output_dir(spark, None, "staged")
    )
    staged = replace_table(df, staging_dir)
    validate(staged)
    if not is_new:
        return replace_table(staged, path)
    move(spark, staging_dir, path)
    return spark.read.schema(df.schema).parquet(path)


def replace_date_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    dates_to_truncate: Iterable[str | None],
) -> DataFrame:
    """Truncate the partitions for ``dates_to_truncate``, then overwrite those present in ``df``."""
    for date in dates_to_truncate:
        if exists(
            df.sparkSession, date_path := date_partition_path(path, partition_col, date)
        ):
            replace_table(df.drop(partition_col).limit(0), date_path)
    return replace_partitions(df, path, partition_col)


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[str | None]:
    """Collect the distinct dates as strings. Dates are low-cardinality, so the result is small."""
    dates = df.select(date_col).distinct().selectExpr(f"string({date_col})")
    return [date for (date,) in dates.collect()]


def date_partition_path(path: str, partition_col: str, date: str | None) -> str:
    """Return the Hive-style partition directory for ``date``."""
    return f"{path}/{partition_col}={date or '__HIVE_DEFAULT_PARTITION__'}"


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Dynamically overwrite the partitions present in ``df``, leaving the others unchanged.

    Rebalancing limits the files per partition while still splitting large partitions across tasks.
    Returns the full table, read back from storage.
    """
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``replace_table``, raising if it is missing or incomplete."""
    if not is_write_complete(spark, path):
        raise MissingTableError(
            f"There is no finished table at {path}. Build the catalogue first."
        )
    return spark.read.parquet(path)
