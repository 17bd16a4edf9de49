"""Streaming jobs that maintain per-driver metrics for already classified apps."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from motivemap.functions.times import utc_date, utc_hour
from motivemap.operators.app_keys import APP_KEY, join_on_app, prefilter_by_apps
from motivemap.operators.usage import filter_valid_logs, with_app_labels
from motivemap.operators.verdicts import verdict_matches, with_verdicts
from motivemap.operators.versioned import VersionedTable
from motivemap.plans.dataset import Dataset
from motivemap.sources.schemas import LABELS
from motivemap.sources.sinks import (
    date_partition_path,
    collect_distinct_dates,
    replace_table,
)
from motivemap.sources.storage import checkpoint, exists, resolve_output_dir
from motivemap.sources.tables import DataDir
from motivemap.streaming.runner import for_each_batch, replay
from motivemap.streaming.totals import sum_by_keys, get_totals_table


def stream_audit_agreement(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored judge replies through ``DailyAgreementJob`` to monitor agreement drift."""
    job_dir = resolve_output_dir(spark, output_dir, "stream-agreement")
    return replay(
        DailyAgreementJob(
            spark, job_dir, _materialize_labels(spark, data_dir, job_dir)
        ),
        data_dir,
    )


def stream_attention_hourly(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored usage logs through ``HourlyAttentionJob`` for hourly time per driver."""
    job_dir = resolve_output_dir(spark, output_dir, "stream-attention")
    return replay(
        HourlyAttentionJob(
            spark, job_dir, _materialize_labels(spark, data_dir, job_dir)
        ),
        data_dir,
    )


@dataclass(frozen=True)
class DailyAgreementJob:
    """Publish the judge's agreement per UTC day and driver to the ``agreement`` table."""

    spark: SparkSession
    folder: str
    classified: DataFrame
    source_table: ClassVar[str] = "judge_replies"
    keys: ClassVar[tuple[str, ...]] = ("reply_date", "motivational_driver")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        verdicts_df = with_verdicts(stream_df.filter("replied_at IS NOT NULL"))
        dated_df = verdicts_df.withColumn("reply_date", utc_date("replied_at"))
        return for_each_batch(dated_df, self.folder, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate identical verdicts so that frequently judged apps don't skew the join.
        verdict_cols = ("status", "llm_psychographic", "llm_driver")
        counts_df = checkpoint(
            batch_df.groupBy("original_id", "reply_date", *verdict_cols).count()
        )
        joined_df = join_on_app(
            counts_df, prefilter_by_apps(self.classified, counts_df)
        )
        metrics_df = joined_df.withColumn("matches", verdict_matches()).selectExpr(
            *self.keys,
            "count AS n_replies",
            "if(status = 'parsed', 0, count) AS n_errors",
            "if(matches, count, 0) AS n_matched",
        )
        self._totals.commit(batch_id, sum_by_keys(metrics_df, self.keys))

    def result(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "*", "100 * n_matched / n_replies AS agreement_percent"
        )

    @property
    def _totals(self) -> VersionedTable:
        return get_totals_table(self.spark, f"{self.folder}/agreement", self.keys)


@dataclass(frozen=True)
class HourlyAttentionJob:
    """Publish the active time per UTC hour and driver to the ``attention`` table.

    To deduplicate resent records without dropping late data, the ``seen`` table stores every
    ``log_id``, partitioned by day. Each batch reads only the partitions for the days it contains.
    """

    spark: SparkSession
    folder: str
    classified: DataFrame
    source_table: ClassVar[str] = "usage_logs"
    keys: ClassVar[tuple[str, ...]] = ("hour_start", "motivational_driver")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        logs_df = (
            filter_valid_logs(stream_df)
            .drop("user_id")
            .withColumn("day", utc_date("started_at"))
        )
        return for_each_batch(logs_df, self.folder, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_logs_df = checkpoint(
            batch_df.distinct().join(
                self._seen_before(batch_df, batch_id), "log_id", "anti"
            )
        )
        log_ids_df = new_logs_df.select(
            "log_id", F.lit(batch_id).cast("bigint").alias("batch"), "day"
        )
        log_ids_df.hint("rebalance", "day").write.parquet(
            f"{self.folder}/seen", "append", "day"
        )
        # Pre-aggregate to one row per app and hour so that heavily used apps don't skew the join.
        per_app_df = new_logs_df.groupBy(
            "original_id", utc_hour("started_at").alias("hour_start")
        ).agg(
            F.expr("count(*) AS n_logs"), F.expr("sum(active_seconds) AS total_seconds")
        )
        labelled_df = with_app_labels(
            per_app_df, prefilter_by_apps(self.classified, new_logs_df)
        )
        metrics_df = labelled_df.select(*self.keys, "n_logs", "total_seconds")
        self._totals.commit(batch_id, sum_by_keys(metrics_df, self.keys))

    def result(self) -> DataFrame:
        return self._totals.read()

    @property
    def _totals(self) -> VersionedTable:
        return get_totals_table(self.spark, f"{self.folder}/attention", self.keys)

    def _seen_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' log IDs for this batch's days. A retry ignores its own writes."""
        paths = (
            date_partition_path(f"{self.folder}/seen", "day", day)
            for day in collect_distinct_dates(batch_df, "day")
        )
        existing_paths = [path for path in paths if exists(self.spark, path)]
        seen_df = self.spark.read.schema("log_id bigint, batch bigint").parquet(
            *existing_paths
        )
        return seen_df.filter(f"batch < {batch_id}")


def _materialize_labels(
    spark: SparkSession, data_dir: DataDir, job_dir: str
) -> DataFrame:
    """Write the catalog's labels to a narrow table to avoid reclassifying it in every batch."""
    labels_df = Dataset(spark, data_dir).classified.select(
        APP_KEY, "original_id", *LABELS
    )
    return replace_table(labels_df, f"{job_dir}/labels")
