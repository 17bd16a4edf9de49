"""Upsert a stream of crawl updates into the stored catalog."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from motivemap.operators import updates
from motivemap.operators.labelling import RuleSet
from motivemap.operators.versioned import VersionedTable
from motivemap.plans.dataset import Dataset
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import resolve_output_dir
from motivemap.sources.tables import DataDir
from motivemap.streaming.runner import for_each_batch, replay


def stream_catalog_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Store the classified catalog, then replay the crawl updates through ``CatalogUpsertJob``."""
    data = Dataset(spark, data_dir)
    job = CatalogUpsertJob(
        spark, resolve_output_dir(spark, output_dir, "stream-upsert"), data.rules
    )
    job.start_from(data.classified)
    return replay(job, data_dir)


@dataclass(frozen=True)
class CatalogUpsertJob:
    """Upsert each batch of crawls into ``catalog`` and write invalid rows to ``quarantine``.

    The latest crawl takes precedence regardless of arrival order, and delistings are kept as
    tombstones, so a late or duplicate update can't overwrite a newer one or restore a delisted app.
    """

    spark: SparkSession
    folder: str
    rules: RuleSet
    source_table: ClassVar[str] = "app_updates"

    def start_from(self, classified_df: DataFrame) -> None:
        """Make ``classified`` version 0 of the table, unless that exists already."""
        self._table.replace(0, updates.build_initial_versions(classified_df))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        replace_table(
            updates.filter_invalid_updates(batch_df),
            f"{self.folder}/quarantine/batch={batch_id}",
        )
        self._table.commit(
            batch_id + 1, updates.build_crawled_versions(batch_df, self.rules)
        )

    def result(self) -> DataFrame:
        return updates.filter_listed_apps(self._table.read())

    @property
    def _table(self) -> VersionedTable:
        return updates.get_catalog_table(self.spark, f"{self.folder}/catalog")
