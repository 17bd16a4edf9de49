"""Catalogue upserts and change history from incremental crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.app_keys import APP_KEY, require_unique_ids, with_app_key
from motivemap.operators.sequences import label_periods
from motivemap.operators.updates import (
    get_catalog_table,
    build_crawled_versions,
    build_initial_versions,
    filter_invalid_updates,
    filter_listed_apps,
    filter_valid_updates,
)
from motivemap.plans.dataset import Dataset
from motivemap.sources.schemas import LISTING_ATTRIBUTES
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import checkpoint, resolve_output_dir
from motivemap.sources.tables import DataDir


def catalog_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert crawl updates into the stored catalogue and return the apps that are still listed.

    The ``catalog`` table is created on the first run. Each run commits its changes as a new
    version and writes updates missing an id or timestamp to ``quarantine`` under that version.
    """
    data = Dataset(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "upsert")
    updates = data.table("app_updates")
    target = get_catalog_table(spark, f"{base_dir}/catalog")
    if target.latest_version() is None:
        target.replace(0, build_initial_versions(data.classified))
    version = target.latest_version() + 1
    replace_table(
        filter_invalid_updates(updates), f"{base_dir}/quarantine/version={version}"
    )
    target.commit(
        version,
        require_unique_ids(checkpoint(build_crawled_versions(updates, data.rules))),
    )
    return filter_listed_apps(target.read())


def driver_history(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``driver_history``, the SCD Type 2 table of each app's labels over time.

    It supports point-in-time label lookups for historical telemetry. ``valid_from`` is null for
    the period starting with the original catalogue, and ``valid_to`` is null for the current one.
    """
    base_dir = resolve_output_dir(spark, output_dir, "history")
    return replace_table(
        build_driver_periods(Dataset(spark, data_dir)), f"{base_dir}/driver_history"
    )


def build_driver_periods(data: Dataset) -> DataFrame:
    """Build the validity periods for ``driver_history``. Each label is a driver or ``Delisted``."""
    label_expr = "if(delisted, 'Delisted', motivational_driver)"
    crawled_labels = (
        data.rules.label(filter_valid_updates(data.table("app_updates")))
        .groupBy("original_id", F.expr("crawled_at AS valid_from"))
        .agg(F.expr(f"max_by({label_expr}, update_id) AS label"))
    )
    initial_labels = data.classified.selectExpr(
        "original_id", "motivational_driver AS label"
    )
    return label_periods(initial_labels, crawled_labels)


def driver_migration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the apps that the crawls add, remove, edit or move from one driver to another."""
    data = Dataset(spark, data_dir)
    listing_expr = f"struct({', '.join(LISTING_ATTRIBUTES)})"
    initial = data.classified.selectExpr(
        APP_KEY, "motivational_driver AS was", f"{listing_expr} AS old"
    )
    crawled = with_app_key(
        build_crawled_versions(data.table("app_updates"), data.rules)
    ).selectExpr(
        APP_KEY,
        "if(delisted, 'Absent', motivational_driver) AS becomes",
        f"if(delisted, NULL, {listing_expr}) AS new",
    )
    return (
        initial.join(crawled, APP_KEY, "full")
        .groupBy(
            F.expr("nvl(was, 'Absent') AS old_driver"),
            F.expr("nvl(becomes, was) AS new_driver"),
        )
        .agg(F.expr("count(*) AS n_apps"), F.expr("count_if(old != new) AS n_edited"))
        .filter("old_driver != 'Absent' OR new_driver != 'Absent'")
    )
