"""Classify the catalogue and compute summary statistics on the labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.operators.app_keys import require_unique_ids
from motivemap.operators.labelling import RuleSet
from motivemap.plans.dataset import Dataset
from motivemap.sources import builtin_rules
from motivemap.sources.schemas import DETAILS, LABELS
from motivemap.sources.sinks import replace_table_if_valid
from motivemap.sources.storage import resolve_output_dir
from motivemap.sources.tables import DataDir


def classify_catalog(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate listings by app, classify them, and overwrite the ``labelled_apps`` table."""
    apps = Dataset(spark, data_dir).labelled
    output_path = resolve_output_dir(spark, output_dir, "classify")
    return replace_table_if_valid(
        apps, f"{output_path}/labelled_apps", require_unique_ids
    )


def classify_builtin_keywords(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify the catalogue with user-supplied genre rules and the built-in keyword rules."""
    dataset = Dataset(spark, data_dir)
    rules = RuleSet(dataset.table("genre_rules"), builtin_rules.keyword_rules(spark))
    return rules.classify(dataset.listings).select(
        "seq", "original_id", *LABELS, "classification_method"
    )


def classify_builtin_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify the catalogue with the built-in rules; listings are the only required input."""
    apps = Dataset(spark, data_dir, builtin_rules=True).detailed
    return apps.select("seq", "original_id", *LABELS, *DETAILS, "classification_method")


def method_distribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the count and percentage of apps for each of the six classification methods."""
    counts = (
        Dataset(spark, data_dir).classified.groupBy("classification_method").count()
    )
    return counts.selectExpr(
        "classification_method",
        "count AS n_apps",
        "100 * count / sum(count) OVER () AS share_percent",
    )


def class_driver_shares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank classes and drivers by app count, with percentages rounded to two decimal places."""
    # Round half up with integer arithmetic, since a double can fall just below an exact half.
    basis_points_expr = "(20000 * n_apps + total) div (2 * total)"
    return (
        _count_apps_by_label(Dataset(spark, data_dir).classified)
        .selectExpr("*", "sum(n_apps) OVER (PARTITION BY level) AS total")
        .selectExpr(
            "level",
            "label",
            "n_apps",
            f"({basis_points_expr}) / 100 AS share_percent",
            "row_number() OVER (PARTITION BY level ORDER BY n_apps DESC, label) AS place",
        )
    )


def _count_apps_by_label(classified_apps: DataFrame) -> DataFrame:
    """Count apps by ``level`` (class or driver) and ``label``."""
    labels = classified_apps.selectExpr(
        "psychographic_class AS class", "motivational_driver AS driver"
    )
    unpivoted = labels.unpivot([], ["class", "driver"], "level", "label")
    return unpivoted.groupBy("level", "label").agg(F.expr("count(*) AS n_apps"))
