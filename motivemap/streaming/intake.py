"""Streaming jobs for listings that may arrive out of order or contain duplicates."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from motivemap.operators.app_keys import APP_KEY
from motivemap.operators.dedupe import keep_first
from motivemap.operators.labelling import RuleSet
from motivemap.operators.listing_records import (
    accepted_listings,
    parse_listing_lines,
    rejected_lines,
)
from motivemap.operators.selection import driver_leaders, with_lenient_installs
from motivemap.operators.versioned import VersionedTable
from motivemap.plans.dataset import Dataset
from motivemap.sources.buckets import BucketedTable
from motivemap.sources.schemas import LABELS, LISTING
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import cached, checkpoint, resolve_output_dir
from motivemap.sources.tables import DataDir
from motivemap.streaming.runner import for_each_batch, replay
from motivemap.streaming.totals import sum_by_keys, get_totals_table


def stream_classify_listings(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored raw records through ``ListingIngestionJob`` to parse and label them."""
    job_dir = resolve_output_dir(spark, output_dir, "stream-intake")
    return replay(
        ListingIngestionJob(spark, job_dir, Dataset(spark, data_dir).rules), data_dir
    )


def stream_dedupe_first(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored listings through ``ListingDeduplicationJob`` to keep the first per ID."""
    return replay(
        ListingDeduplicationJob(
            spark, resolve_output_dir(spark, output_dir, "stream-first")
        ),
        data_dir,
    )


def stream_driver_counts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored listings through ``DriverCountsJob`` for live dashboard counts."""
    job_dir = resolve_output_dir(spark, output_dir, "stream-counts")
    return replay(
        DriverCountsJob(spark, job_dir, Dataset(spark, data_dir).rules), data_dir
    )


def stream_top_five_per_driver(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored listings through ``TopAppsPerDriverJob`` for live dashboard rankings."""
    job_dir = resolve_output_dir(spark, output_dir, "stream-leaders")
    return replay(
        TopAppsPerDriverJob(spark, job_dir, Dataset(spark, data_dir).rules), data_dir
    )


@dataclass(frozen=True)
class ListingIngestionJob:
    """Parse and label raw records into ``listings`` and write rejected ones to ``quarantine``."""

    spark: SparkSession
    folder: str
    rules: RuleSet
    source_table: ClassVar[str] = "listing_lines"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(parse_listing_lines(stream_df), self.folder, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            labelled_df = self.rules.label(accepted_listings(parsed_df))
            replace_table(labelled_df, f"{self.folder}/listings/batch={batch_id}")
            replace_table(
                rejected_lines(parsed_df), f"{self.folder}/quarantine/batch={batch_id}"
            )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/listings").select(
            "line_id", *LISTING, *LABELS
        )


@dataclass(frozen=True)
class ListingDeduplicationJob:
    """Deduplicate into ``first_listings``, keeping each ID's lowest-``seq`` row and row count.

    IDs can never expire, so the state is as large as the catalog. It is therefore stored in the
    table itself rather than in Spark's state store, and each batch writes only its own IDs.
    """

    spark: SparkSession
    folder: str
    source_table: ClassVar[str] = "apps"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.commit(batch_id, keep_first(batch_df, n_rows=F.count("*")))

    def result(self) -> DataFrame:
        return self._table.read().select("seq", *LISTING, "n_rows")

    @property
    def _table(self) -> VersionedTable:
        path = f"{self.folder}/first_listings"
        return VersionedTable(
            self.spark,
            path,
            (APP_KEY,),
            lambda df: keep_first(df, n_rows=F.sum("n_rows")),
        )


@dataclass(frozen=True)
class _IncrementalCatalogJob(ABC):
    """Maintain a narrow classified catalog and pass each batch's changes to ``publish``.

    The catalog is bucketed by app, so the join shuffles only the batch. Each batch appends its
    inserted rows, and every ``compact_every`` batches compaction removes the superseded ones.
    """

    spark: SparkSession
    folder: str
    rules: RuleSet
    compact_every: int = 16
    source_table: ClassVar[str] = "apps"
    columns: ClassVar[tuple[str, ...]]

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self.folder, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table(batch_id)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            table.append(
                self.catalog(after=batch_id - 1).withColumn(
                    "batch", F.lit(batch_id - 1)
                )
            )
        incoming_df = self.rules.classify(batch_df).select(
            APP_KEY, "original_id", "seq", *self.columns
        )
        changes_df = checkpoint(
            self.moves(checkpoint(incoming_df) if batch_id else incoming_df, batch_id)
        )
        table.append(
            changes_df.filter("change = 1").withColumn("batch", F.lit(batch_id))
        )
        self.publish(changes_df, batch_id)

    @abstractmethod
    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update the output from the inserted (``change`` 1) and superseded (-1) catalog rows."""

    def catalog(self, after: int) -> DataFrame:
        """Return the catalog as of the end of batch ``after``."""
        return keep_first(
            self._table(after).read().filter(f"batch <= {after}").drop("batch")
        )

    def moves(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the catalog changes caused by the deduplicated listings in ``incoming_df``.

        A retried batch ignores the rows written by its earlier attempts.
        """
        inserts_df = incoming_df.selectExpr("*", "1 AS change")
        table = self._table(batch_id)
        if batch_id == 0:
            return inserts_df
        stored_df = table.read().filter(f"batch < {batch_id}").drop("batch")
        keys_df = table.aligned(incoming_df.select(APP_KEY)).hint("shuffle_hash")
        existing_df = keep_first(stored_df.join(keys_df, APP_KEY, "semi"))
        # Each ID has at most two rows here, existing and incoming. Ties keep the existing row.
        return (
            inserts_df.unionByName(existing_df.selectExpr("*", "-1 AS change"))
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {APP_KEY} ORDER BY seq, change) AS place",
            )
            .filter("(place = 1) = (change = 1)")
            .drop("place")
        )

    def _table(self, batch_id: int) -> BucketedTable:
        schema = dict.fromkeys((APP_KEY, *self.columns), "string")
        schema |= {"seq": "bigint", "batch": "bigint"}
        path = f"{self.folder}/catalog/{batch_id // self.compact_every}"
        return BucketedTable(self.spark, path, schema, APP_KEY)


class DriverCountsJob(_IncrementalCatalogJob):
    """Publish the number of apps per class and driver to the ``counts`` table after each batch.

    A late listing with a lower ``seq`` moves its app from the old driver's count to the new one's.
    """

    columns = tuple(LABELS)

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        self._counts.commit(
            batch_id,
            sum_by_keys(changes_df.selectExpr(*LABELS, "change AS n_apps"), LABELS),
        )

    def result(self) -> DataFrame:
        counts_df = self._counts.read().filter("n_apps > 0")
        return counts_df.selectExpr(
            "*", "100 * n_apps / sum(n_apps) OVER () AS share_percent"
        )

    @property
    def _counts(self) -> VersionedTable:
        return get_totals_table(self.spark, f"{self.folder}/counts", tuple(LABELS))


class TopAppsPerDriverJob(_IncrementalCatalogJob):
    """Publish each driver's five most installed apps to the ``leaders`` table after each batch.

    Usually only the previous top apps and the newly inserted rows are ranked. The full catalog is
    scanned only when a top app is superseded by a late listing with the same ID.
    """

    columns = ("motivational_driver", "title", "real_installs")

    def publish(self, changes_df: DataFrame, batch_id: int) -> None:
        candidates_df = changes_df.filter("change = 1").drop("change")
        if batch_id > 0:
            top_apps_df = self._leaders.read(before=batch_id).drop("installs", "place")
            if (
                changes_df.filter("change = -1")
                .join(F.broadcast(top_apps_df), "seq", "left_semi")
                .isEmpty()
            ):
                candidates_df = candidates_df.unionByName(top_apps_df)
            else:
                candidates_df = self.catalog(after=batch_id)
        self._leaders.replace(
            batch_id, driver_leaders(with_lenient_installs(candidates_df))
        )

    def result(self) -> DataFrame:
        return self._leaders.read().select(
            "motivational_driver", "place", "seq", "title", "installs"
        )

    @property
    def _leaders(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/leaders",
            ("motivational_driver", "place"),
            driver_leaders,
        )
