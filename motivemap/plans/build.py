"""End-to-end batch job that builds the catalogue, audit log and CSV exports from raw listings."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.labels import count_per_driver
from motivemap.functions.vectors import STORED_WIDTH
from motivemap.operators.affinities import PERPLEXITY
from motivemap.operators.app_keys import require_unique_ids
from motivemap.operators.joins import broadcast_if_small
from motivemap.operators.layout import LayoutSettings
from motivemap.operators.selection import (
    AUDITS_PER_DRIVER,
    MAP_SIZE,
    SEED,
    head_sample,
    most_installed,
    random_sample,
    with_strict_installs,
)
from motivemap.operators.service_calls import (
    Embedder,
    Judge,
    StoredService,
    model_name,
    stored_embedder,
    stored_judge,
)
from motivemap.plans.audit import (
    agreement_percent,
    call_judge,
    evaluate_sample,
    load_stored_replies,
)
from motivemap.plans.dataset import HAS_POSITION, Dataset, read_published_apps
from motivemap.plans.embedding import embed_apps
from motivemap.plans.exports import JOINT_FOLDER, SPLITS_FOLDER
from motivemap.plans.semantic_map import place_apps, with_stored_vectors
from motivemap.session import run_concurrently
from motivemap.sources import csv_export, storage
from motivemap.sources.builtin_rules import BUILTIN_TABLES
from motivemap.sources.schemas import AUDIT_LOG, CLASSIFIED_APPS, COORDINATES, LABELS
from motivemap.sources.sinks import read_output, replace_table
from motivemap.sources.tables import DataDir, create_literal_table, table_path
from motivemap.taxonomy import DRIVERS

_INPUTS = ("apps", *BUILTIN_TABLES, "app_vectors", "judge_replies")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildSettings:
    """Configuration for a catalogue build."""

    map_size: int = MAP_SIZE
    vector_width: int = STORED_WIDTH
    perplexity: int = PERPLEXITY
    audits_per_driver: int = AUDITS_PER_DRIVER
    random_audit: bool = False
    builtin_rules: bool = False
    seed: int = SEED
    landmark_fan_out: int = LayoutSettings.fan_out
    layout_tolerance: float = LayoutSettings.tolerance

    @property
    def layout(self) -> LayoutSettings:
        """The map layout settings."""
        fan_out = self.landmark_fan_out
        tolerance = self.layout_tolerance
        return LayoutSettings(self.perplexity, self.seed, fan_out, tolerance)


@dataclass(frozen=True)
class BuildReport:
    """Summary metrics for a completed build."""

    n_loaded: int
    n_unique: int
    n_embedded: int
    apps_per_driver: dict[str, int]
    agreement_percent: float | None
    n_texts_sent: int
    n_apps_asked: int


@dataclass(frozen=True)
class CatalogBuild:
    """A resumable run of the batch job that writes to ``output_dir``.

    Each stage is materialized under ``stages`` on first access. Later runs in the same directory
    reuse completed stages if the inputs and settings are unchanged. If ``embed`` or ``judge`` is
    provided, the job calls that service; otherwise it reads the tables of stored responses.
    Failed calls are retried only with ``retry_failed``, which also recomputes downstream stages.
    """

    spark: SparkSession
    data_dir: DataDir
    output_dir: str
    settings: BuildSettings = BuildSettings()
    embed: Embedder | None = None
    judge: Judge | None = None
    retry_failed: bool = False

    def run(self) -> BuildReport:
        """Complete all stages before overwriting the two output tables and seven CSV exports."""
        labels, output_path = self.labels, self.output_dir
        # Coordinates have one row per seq, so the join preserves the labels' ID uniqueness.
        coordinates, audits, _, n_loaded = run_concurrently(
            self.spark,
            lambda: broadcast_if_small(self.coordinates),
            lambda: require_unique_ids(self.audits),
            lambda: require_unique_ids(labels),
            self._data.listings.count,
        )
        apps = replace_table(
            labels.join(coordinates, "seq", "left"), f"{output_path}/classified_apps"
        )
        counts, agreement, *_ = run_concurrently(
            self.spark,
            apps.agg(F.count("*"), F.count("embedding_x"), *count_per_driver()).first,
            lambda: agreement_percent(
                replace_table(audits, f"{output_path}/audit_log")
            ),
            lambda: csv_export.write_joint(apps, f"{output_path}/{JOINT_FOLDER}"),
            lambda: csv_export.write_stored_splits(
                apps, f"{output_path}/{SPLITS_FOLDER}"
            ),
        )
        report = BuildReport(
            n_loaded=n_loaded,
            n_unique=counts[0],
            n_embedded=counts[1],
            apps_per_driver={driver: counts[driver] for driver in DRIVERS},
            agreement_percent=agreement,
            n_texts_sent=self._embedder.traffic.n_texts if self.embed else 0,
            n_apps_asked=self._judge.traffic.n_rows if self.judge else 0,
        )
        logger.info("Published %s: %s", self.output_dir, report)
        return report

    @cached_property
    def labels(self) -> DataFrame:
        """The deduplicated apps with their labels."""
        return self._stage("labels", lambda: self._data.labelled)

    @cached_property
    def vectors(self) -> DataFrame:
        """The most installed apps with their embeddings (null if missing)."""
        return self._stage("vectors", self._embed_most_installed, self.embed)

    @cached_property
    def coordinates(self) -> DataFrame:
        """The 2D map coordinates, keyed by ``seq``."""
        return self._stage("coordinates", self._lay_out, self.embed)

    @cached_property
    def audits(self) -> DataFrame:
        """The audit sample with the judge's verdicts."""
        return self._stage("audits", self._audit, self.judge)

    def _embed_most_installed(self) -> DataFrame:
        top_apps = most_installed(
            with_strict_installs(self.labels), self.settings.map_size
        )
        if self.embed is None:
            return with_stored_vectors(top_apps, self._data).select("seq", "embedding")
        # Checkpoint first: with texts and hashes in the same plan, Spark does a full sort for top-N.
        top_apps = storage.checkpoint(
            top_apps.select("seq", "original_id", "title", "genre")
        )
        return embed_apps(top_apps, self._embedder).select("seq", "embedding")

    def _lay_out(self) -> DataFrame:
        return place_apps(self.vectors, self.settings.layout).select(
            "seq", *COORDINATES
        )

    def _audit(self) -> DataFrame:
        apps = self.labels.select("seq", "original_id", "title", "genre", *LABELS)
        n = self.settings.audits_per_driver
        if self.settings.random_audit:
            sample = random_sample(apps, n, self.settings.seed, stored=True)
        else:
            sample = head_sample(apps, n, stored=True)
        sample = storage.checkpoint(sample)
        if self.judge is None:
            replies = load_stored_replies(sample, self._data)
        else:
            replies = call_judge(sample, self._judge)
        return evaluate_sample(sample, replies).select(*AUDIT_LOG)

    def _stage(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        service: Callable | None = None,
    ) -> DataFrame:
        """Load a completed stage, or compute and write it.

        The completion marker is written last, so a partial or stale stage is recomputed.
        """
        path = f"{self.output_dir}/stages/{name}"
        marker_path = f"{path}/_FINISHED_{self._fingerprint}"
        if not (service and self.retry_failed) and storage.exists(
            self.spark, marker_path
        ):
            logger.info("Reusing the finished stage %s", name)
            return read_output(self.spark, path)
        stage_output = replace_table(compute(), path)
        storage.create_marker(self.spark, marker_path)
        return stage_output

    @cached_property
    def _data(self) -> Dataset:
        """The input dataset. Only non-default build settings override its configuration."""
        options = {
            name: getattr(self.settings, name)
            for name in ("builtin_rules", "vector_width")
        }
        overrides = {
            name: value
            for name, value in options.items()
            if value != getattr(BuildSettings, name)
        }
        return Dataset(self.spark, self.data_dir, **overrides)

    @cached_property
    def _embedder(self) -> StoredService:
        width = self._data.vector_width
        return stored_embedder(
            self.embed, self.output_dir, width, retry_failed=self.retry_failed
        )

    @cached_property
    def _judge(self) -> StoredService:
        return stored_judge(self.judge, self.output_dir, retry_failed=self.retry_failed)

    @cached_property
    def _fingerprint(self) -> str:
        input_fingerprint = storage.fingerprint_files(
            self.spark, [table_path(self.data_dir, t) for t in _INPUTS]
        )
        model_names = [
            service and model_name(service) for service in (self.embed, self.judge)
        ]
        cache_key = (input_fingerprint, self._data.inputs, self.settings, model_names)
        return hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]


def catalog_build(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: BuildSettings = BuildSettings(),
) -> DataFrame:
    """Run the full build on stored vectors and replies, and return the published catalogue."""
    output_path = storage.resolve_output_dir(spark, output_dir, "build")
    CatalogBuild(spark, data_dir, output_path, settings).run()
    return read_published_apps(spark, output_path).select(*CLASSIFIED_APPS)


def catalog_build_resume(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: BuildSettings = BuildSettings(),
) -> DataFrame:
    """Run a partial build, resume it, and return the ``output_inventory``.

    The first run stops after writing the labels and vectors stages, before anything is published.
    The second run resumes using only the state persisted in the output directory.
    """
    output_path = storage.resolve_output_dir(spark, output_dir, "build")
    vectors = CatalogBuild(spark, data_dir, output_path, settings).vectors
    logger.info(
        "Stopped with %d apps chosen for the map and nothing published", vectors.count()
    )
    CatalogBuild(spark, data_dir, output_path, settings).run()
    return output_inventory(spark, output_path)


def output_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all nine build outputs and count their rows, mapped apps and audit matches."""
    unsplit_outputs = {
        "classified_apps": read_published_apps(spark, output_dir),
        "audit_log": read_output(spark, f"{output_dir}/audit_log"),
        "joint_apps": csv_export.read_joint(spark, f"{output_dir}/{JOINT_FOLDER}"),
    }
    records = csv_export.read_splits(spark, f"{output_dir}/{SPLITS_FOLDER}")
    for name, output in unsplit_outputs.items():
        tagged_output = output.withColumn("output_name", F.lit(name))
        records = records.unionByName(tagged_output, allowMissingColumns=True)
    counts = records.groupBy("output_name").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({HAS_POSITION}) AS n_mapped"),
        F.expr("count_if(audit_matched = 1) AS n_matched"),
    )
    output_names = create_literal_table(
        spark,
        zip([*unsplit_outputs, *csv_export.SPLIT_NAMES]),
        {"output_name": "string"},
    )
    zero_filled_counts = output_names.join(counts, "output_name", "left").fillna(0)
    return zero_filled_counts.selectExpr(
        "output_name",
        "n_rows",
        "if(output_name = 'audit_log', NULL, n_mapped) AS n_mapped",
        "if(output_name = 'audit_log', n_matched, NULL) AS n_matched",
    )
