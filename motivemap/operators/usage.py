"""Validate usage telemetry and enrich it with app labels."""

from pyspark.sql import DataFrame

from motivemap.functions.times import SECONDS_PER_DAY
from motivemap.operators.app_keys import APP_KEY, with_app_key
from motivemap.operators.joins import HotKeys
from motivemap.sources.schemas import LABELS

UNKNOWN = "Unknown"

_IS_VALID = f"started_at IS NOT NULL AND active_seconds BETWEEN 0 AND {SECONDS_PER_DAY}"


def filter_valid_logs(logs: DataFrame) -> DataFrame:
    """Return the records with a timestamp and an in-range duration. Duplicates are not removed."""
    return logs.filter(_IS_VALID)


def filter_invalid_logs(logs: DataFrame) -> DataFrame:
    """Return the records to quarantine: those missing a timestamp or an in-range duration."""
    return logs.filter(f"({_IS_VALID}) IS NOT TRUE")


def find_hot_apps(logs: DataFrame) -> HotKeys:
    """Find the skewed app keys whose records must be spread across several tasks in a join."""
    return HotKeys.of(with_app_key(logs), [APP_KEY])


def with_app_labels(
    usage: DataFrame, classified: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the class and driver of each row's app, or ``Unknown`` for a null or unmatched id.

    Pass ``hot_keys`` to handle skew unless ``usage`` is already aggregated to a few rows per app.
    """
    labels = (
        with_app_key(classified)
        .filter("original_id IS NOT NULL")
        .select(APP_KEY, *LABELS)
    )
    if hot_keys is None:
        labelled = with_app_key(usage).join(labels, APP_KEY, "left")
    else:
        labelled = hot_keys.join(with_app_key(usage), labels, spread_by="log_id")
    return labelled.drop(APP_KEY).fillna(UNKNOWN, list(LABELS))
