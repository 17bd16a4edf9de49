"""Appendable bucketed Parquet tables that can be joined on the bucket key without a shuffle."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from motivemap.functions.text import sql_string
from motivemap.sources.schemas import Schema, to_ddl
from motivemap.sources.storage import absolute_path, list_child_names, create_marker

_BUCKET_MARKER = re.compile(r"_(\d+)_BUCKETS")


class BucketedTable:
    """A Parquet table stored in ``folder``, bucketed and sorted by ``key``.

    The number of ``buckets`` is fixed when the folder is first used, and defaults to the session's
    shuffle partition count. Choose it based on the table's expected final size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        key: str,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        markers = filter(
            None, map(_BUCKET_MARKER.fullmatch, list_child_names(spark, folder))
        )
        if marker := next(markers, None):
            self.buckets = int(marker[1])
        else:
            self.buckets = buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            create_marker(spark, f"{folder}/_{self.buckets}_BUCKETS")

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so a join does not shuffle the table."""
        return df.repartition(self.buckets, self.key)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as one sorted file per bucket."""
        with self._in_catalog() as table_name:
            self.aligned(df.select(*self.schema)).write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the table, as Spark only reads bucket metadata from the catalog."""
        table_name = f"buckets_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(self.schema)}) USING parquet"
            f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
            f" LOCATION {sql_string(absolute_path(self.spark, self.folder))}"
        )
        try:
            yield table_name
        finally:
            # The table is external, so dropping it does not delete the data files.
            self.spark.sql(f"DROP TABLE {table_name}")
