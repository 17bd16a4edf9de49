"""Run streaming jobs and backfill them from stored tables."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from motivemap.errors import ConfigurationError
from motivemap.sources import storage
from motivemap.sources.schemas import INPUT_TABLES, to_ddl
from motivemap.sources.tables import DataDir, read_table, table_path

NUM_REPLAY_BATCHES = 3
BYTES_PER_BATCH = 64 * 2**30


class StreamJob(Protocol):
    """A streaming job that stores its tables and its checkpoint under ``folder``."""

    spark: SparkSession
    folder: str
    source_table: str

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a ``source_table`` stream, ready for a trigger and ``start()``."""

    def result(self) -> DataFrame:
        """Return the output published so far."""


def read_file_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def for_each_batch(
    stream_df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``process_batch`` on each micro-batch.

    After a failure, Spark retries the last batch with the same batch ID. Every job here keys its
    writes by that ID, so retries are idempotent.
    """
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )


def catch_up(job: StreamJob, path: str) -> None:
    """Resume ``job`` from its checkpoint, process all available data at ``path``, and stop."""
    stream_df = read_file_stream(job.spark, path, job.source_table)
    job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()


def replay(
    job: StreamJob, data_dir: DataDir, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Backfill ``job`` from its entire source table and return the published output.

    Rows are replayed unchanged in several batches, in no particular order. The job restarts for
    each batch, as it would under a scheduler. Calling this again for the same job resumes the
    backfill without reprocessing any rows. Raises ``ConfigurationError`` if the source table has
    changed in the meantime, because the new rows can't be identified.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/outbox"
    landing_dir = f"{job.folder}/inbox"
    source_path = table_path(data_dir, job.source_table)
    marker_path = (
        f"{staging_dir}/_SOURCE_{storage.fingerprint_files(spark, [source_path])}"
    )
    if not storage.exists(spark, landing_dir):
        _write_replay_batches(
            read_table(spark, data_dir, job.source_table), staging_dir, num_batches
        )
        storage.create_marker(spark, marker_path)
    elif not storage.exists(spark, marker_path):
        raise ConfigurationError(
            f"{source_path} has changed since {job.folder} was filled from it. Backfill a new folder,"
            f" or put the new rows in a folder under {landing_dir} and call catch_up."
        )
    for index in range(num_batches):
        if storage.exists(spark, f"{staging_dir}/delivery={index}"):
            storage.move(
                spark, f"{staging_dir}/delivery={index}", f"{landing_dir}/{index}"
            )
        catch_up(job, f"{landing_dir}/*")
    return job.result()


def _write_replay_batches(df: DataFrame, staging_dir: str, num_batches: int) -> None:
    """Partition ``df`` into replay batches. Empty input still yields one, so the job publishes."""
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.parquet(staging_dir, mode="overwrite", partitionBy="delivery")
    if not storage.exists(df.sparkSession, f"{staging_dir}/delivery=0"):
        df.filter("false").write.parquet(f"{staging_dir}/delivery=0")
