"""Upsert incremental crawls into the classified catalogue.

Every row carries its crawl timestamp and update id, and a delisted app keeps a tombstone row.
Merging keeps the latest row per id, so it is idempotent and unaffected by late or out-of-order
updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.app_keys import APP_KEY
from motivemap.operators.dedupe import keep_last
from motivemap.operators.labelling import RuleSet
from motivemap.operators.versioned import VersionedTable
from motivemap.sources.schemas import LABELS, LISTING

_CRAWL_SCHEMA = {
    "update_id": "bigint",
    "crawled_at": "timestamp",
    "delisted": "boolean",
}
_COLUMNS = (*LISTING, *LABELS, *_CRAWL_SCHEMA)
_IS_VALID = "original_id IS NOT NULL AND crawled_at IS NOT NULL"


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have both an app id and a crawl timestamp."""
    return updates.filter(_IS_VALID)


def filter_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates to quarantine: those missing an app id or a crawl timestamp."""
    return updates.filter(f"NOT ({_IS_VALID})")


def build_initial_versions(classified: DataFrame) -> DataFrame:
    """Convert the catalogue to versions with null crawl metadata, which any update supersedes."""
    null_cols = {
        name: F.expr(f"CAST(NULL AS {dtype})") for name, dtype in _CRAWL_SCHEMA.items()
    }
    return classified.withColumns(null_cols).select(*_COLUMNS)


def build_crawled_versions(updates: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the latest valid update for each app, relabelled with ``rules``."""
    return newest_versions(rules.label(filter_valid_updates(updates))).select(*_COLUMNS)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each app's latest version by ``crawled_at``, breaking ties by highest update id."""
    return keep_last(versions, "struct(crawled_at, update_id)").drop(APP_KEY)


def filter_listed_apps(versions: DataFrame) -> DataFrame:
    """Return the apps that are not delisted, each with its most recent ``update_id``."""
    return versions.filter("delisted IS NOT TRUE").select(
        *LISTING, *LABELS, "update_id"
    )


def get_catalog_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned catalogue table at ``path``."""
    return VersionedTable(spark, path, key=("original_id",), merge=newest_versions)
