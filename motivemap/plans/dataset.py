"""Input tables from a data directory and the derived views shared by most jobs."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from motivemap.functions.vectors import vector_status
from motivemap.operators.app_keys import (
    APP_KEY,
    join_on_app,
    prefilter_by_apps,
    with_app_key,
)
from motivemap.operators.dedupe import keep_first, spread_listings
from motivemap.operators.embeddings import get_latest_valid_embeddings
from motivemap.operators.joins import broadcast_if_small
from motivemap.operators.labelling import RuleSet, with_driver_details
from motivemap.operators.selection import most_installed, with_strict_installs
from motivemap.operators.verdicts import get_latest_replies, with_verdicts
from motivemap.sources.builtin_rules import BUILTIN_TABLES
from motivemap.sources.schemas import COORDINATES, DETAILS, LABELLED_APPS, LISTING
from motivemap.sources.sinks import read_output
from motivemap.sources.storage import checkpoint
from motivemap.sources.tables import DataDir, Inputs, read_table

HAS_POSITION = "embedding_x IS NOT NULL AND embedding_y IS NOT NULL"

logger = logging.getLogger(__name__)


def read_published_apps(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a build's ``classified_apps`` table, including its ``seq`` sort key."""
    return read_output(spark, f"{output_dir}/classified_apps")


class Dataset:
    """A job's inputs. Each view is built lazily and reads only the tables it needs.

    If the inputs specify a build directory, the catalogue, labels and map coordinates are read
    from its published output instead of being computed from the listings.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir, **changes):
        self.spark = spark
        self.inputs = Inputs.of(data_dir, **changes)
        self._tables: dict[str, DataFrame] = {}
        build_dir = self.inputs.build_dir
        self._published = (
            with_app_key(read_published_apps(spark, build_dir)) if build_dir else None
        )

    @classmethod
    def of(cls, spark: SparkSession, data: "DataDir | Dataset") -> "Dataset":
        """Coerce ``data`` to a dataset. Jobs given the same instance share its cached views."""
        return data if isinstance(data, cls) else cls(spark, data)

    def table(self, name: str) -> DataFrame:
        """Return an input table with its declared schema."""
        if self.inputs.builtin_rules and name in BUILTIN_TABLES:
            return BUILTIN_TABLES[name](self.spark)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.inputs, name)
        return self._tables[name]

    @property
    def vector_width(self) -> int:
        """The expected embedding dimension."""
        return self.inputs.vector_width

    @property
    def listings(self) -> DataFrame:
        """The raw listings, including duplicate ids."""
        return self.table("apps")

    def listings_in(self, table_name: str) -> DataFrame:
        """Prefilter the raw listings for an inner join with ``table_name``."""
        return prefilter_by_apps(self.listings, self.table(table_name))

    @cached_property
    def rules(self) -> RuleSet:
        """The genre and keyword rules."""
        return RuleSet(self.table("genre_rules"), self.table("keyword_rules"))

    @cached_property
    def catalog(self) -> DataFrame:
        """The deduplicated listings, keeping the first for each app."""
        if self._published is not None:
            return self._published.select(APP_KEY, "seq", *LISTING)
        return keep_first(self.listings)

    @cached_property
    def classified(self) -> DataFrame:
        """The catalogue with class, driver and classification method."""
        if self._published is not None:
            return self.detailed.drop(*DETAILS)
        return self.rules.classify(self.listings)

    def classified_in(self, table_name: str) -> DataFrame:
        """Return ``classified``, prefiltered for an inner join with ``table_name``."""
        if self._published is not None:
            return prefilter_by_apps(self.classified, self.table(table_name))
        return self.rules.classify(self.listings_in(table_name))

    @cached_property
    def detailed(self) -> DataFrame:
        """The classified catalogue enriched with driver profile columns."""
        if self._published is not None:
            return self._published.drop(*COORDINATES)
        return with_driver_details(self.classified, self.table("driver_profiles"))

    @cached_property
    def labelled(self) -> DataFrame:
        """Like ``detailed``, with partitions sized by rows for jobs that store all text columns."""
        apps = self._published
        if apps is None:
            classified = self.rules.classify(spread_listings(self.listings))
            apps = with_driver_details(classified, self.table("driver_profiles"))
        return apps.select("seq", *LABELLED_APPS)

    def most_installed(self, n: int) -> DataFrame:
        """Return the top ``n`` apps by installs, parsed first to avoid shuffling strings."""
        return most_installed(keep_first(with_strict_installs(self.listings)), n)

    def with_texts(self, selected_apps: DataFrame, *names: str) -> DataFrame:
        """Join listing columns onto a small set of ``selected_apps`` by ``seq``.

        A second scan is cheaper than shuffling every app's text columns to keep only a few rows.
        """
        return self.listings.select("seq", *names).join(
            broadcast_if_small(checkpoint(selected_apps)), "seq"
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """The latest valid ``embedding`` and its ``call_id`` per id, including uncatalogued ids.

        Logs a warning with counts of the dropped calls, since a misconfigured width drops them all.
        """
        calls = self.table("app_vectors")
        width = self.vector_width
        counts = dict(
            calls.groupBy(vector_status("embedding", width)).count().collect()
        )
        n_valid = counts.pop("ok", 0)
        if counts:
            logger.warning(
                "%d vectors of width %d are sound; left out: %s", n_valid, width, counts
            )
        return get_latest_valid_embeddings(calls, width)

    @cached_property
    def points(self) -> DataFrame:
        """The vectors as ``(id, original_id, vector)``, checkpointed for multi-pass algorithms."""
        points = self.vectors.selectExpr(
            "call_id AS id", "original_id", "embedding AS vector"
        )
        return checkpoint(points)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The latest LLM judge verdict per id, parsed once and checkpointed without reasoning."""
        parsed = with_verdicts(get_latest_replies(self.table("judge_replies")))
        return checkpoint(parsed.drop(APP_KEY, "llm_reasoning"))

    @cached_property
    def positions(self) -> DataFrame:
        """The precomputed map positions. Either coordinate may be null.

        Deduplicated to the first row per id to prevent join fan-out.
        """
        if self._published is not None:
            return self._published.select(APP_KEY, *COORDINATES, "original_id")
        return keep_first(self.table("map_positions"), "point_id").drop("point_id")

    @cached_property
    def mapped(self) -> DataFrame:
        """The classified apps that are on the map, with their coordinates."""
        if self._published is not None:
            return self._published.filter(HAS_POSITION).drop(*DETAILS)
        return self.on_map(self.classified_in("map_positions"))

    @cached_property
    def mapped_listings(self) -> DataFrame:
        """Like ``mapped``, for jobs that need no labels and can skip loading the rules."""
        if self._published is not None:
            return self.mapped
        return self.on_map(keep_first(self.listings_in("map_positions")))

    @cached_property
    def mapped_details(self) -> DataFrame:
        """Like ``mapped``, enriched with driver profile columns."""
        if self._published is not None:
            return self._published.filter(HAS_POSITION)
        return with_driver_details(self.mapped, self.table("driver_profiles"))

    def with_positions(self, apps: DataFrame) -> DataFrame:
        """Left join ``apps`` with their map coordinates, which may be null."""
        return join_on_app(apps, self.positions, "left")

    def on_map(self, apps: DataFrame) -> DataFrame:
        """Inner join ``apps`` with the map positions where both coordinates are non-null."""
        return join_on_app(apps, self.positions.filter(HAS_POSITION))

    def embedded(self, apps: DataFrame) -> DataFrame:
        """Inner join ``apps`` with their valid embeddings."""
        return join_on_app(apps, self.vectors)
