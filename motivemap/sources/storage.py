"""Shared cluster storage and file system helpers that Spark's writers don't provide."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from motivemap.errors import ConfigurationError

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    The directory is set by ``spark.checkpoint.dir``. The setting is optional only in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="motivemap-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if set, otherwise a unique path under the shared directory."""
    return chosen or f"{get_shared_dir(spark)}/motivemap/{job}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    # New attribute IDs avoid ambiguous columns when the result is joined back to its sources.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Unlike ``checkpoint``, allows column pruning."""
    path = resolve_output_dir(rows.sparkSession, None, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``absolute_path`` as a URI, for libraries other than Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Hash the path, size and modification time of all files at or under ``paths``."""
    existing_paths = [path for path in paths if exists(spark, path)]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not exist, creating its parent directories."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which support every scheme Spark can read."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
