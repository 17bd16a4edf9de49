"""Build the dashboard datasets: statistics, the map feed and formatted display text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions import display
from motivemap.functions.labels import count_per_driver
from motivemap.operators.app_keys import APP_KEY
from motivemap.operators.selection import driver_leaders, with_lenient_installs
from motivemap.plans.dataset import HAS_POSITION, Dataset
from motivemap.sources.schemas import COORDINATES, DETAILS, LABELS
from motivemap.sources.sinks import read_output, replace_table
from motivemap.sources.storage import resolve_output_dir
from motivemap.sources.tables import DataDir
from motivemap.taxonomy import CLASSES, DRIVERS

_FEED_COLUMNS = (
    *("original_id", "title", "genre", "real_installs", "reviews", "score"),
    *LABELS,
    *DETAILS,
    *COORDINATES,
)


def dashboard_stats(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the classified catalogue with its coordinates and compute its statistics."""
    dataset = Dataset(spark, data_dir)
    return compute_statistics(
        _write_and_reload(dataset.with_positions(dataset.classified), output_dir)
    )


def dashboard_map_points(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the classified catalogue with its coordinates and return its map feed."""
    dataset = Dataset(spark, data_dir)
    return build_map_feed(
        _write_and_reload(dataset.with_positions(dataset.detailed), output_dir)
    )


def dashboard_payload(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the statistics as a single nested JSON document for the front end."""
    dataset = Dataset(spark, data_dir)
    return build_json_payload(
        compute_statistics(dataset.with_positions(dataset.classified))
    )


def attach_coords(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join map coordinates to the catalogue, retaining apps without coordinates."""
    dataset = Dataset(spark, data_dir)
    return dataset.with_positions(dataset.catalog).select(
        "seq", "original_id", "title", *COORDINATES
    )


def kpi_cards(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the six KPI counts, both as numbers and as text with thousands separators."""
    dataset = Dataset(spark, data_dir)
    counts = _compute_kpi_counts(dataset.with_positions(dataset.classified))
    cards = counts.unpivot([], ["total", "visualized", *DRIVERS], "card", "n_apps")
    return cards.withColumn("display", display.with_thousands("n_apps"))


def hover_points(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the coordinates, colour and hover text for each scatter plot point."""
    return build_scatter_points(Dataset(spark, data_dir).mapped)


def detail_cards(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the detail card fields displayed when an app is clicked on the map."""
    return build_detail_cards(Dataset(spark, data_dir).mapped_details)


def compute_statistics(classified_apps: DataFrame) -> DataFrame:
    """Compute totals, label counts and each driver's most installed apps, tagged by ``section``."""
    stack_rows = [
        "'total_apps', 'ALL', total",
        "'visualized_apps', 'ALL', visualized",
        *(f"'class_distribution', '{label}', {label}" for label in CLASSES),
        *(f"'driver_distribution', '{label}', {label}" for label in DRIVERS),
    ]
    counts = (
        _compute_kpi_counts(classified_apps)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (section, label, n_apps)"
        )
        .filter("label = 'ALL' OR n_apps > 0")
        .selectExpr("section", "label", "0 AS place", "n_apps")
    )
    top_apps = driver_leaders(with_lenient_installs(classified_apps)).selectExpr(
        "'top_apps' AS section",
        "motivational_driver AS label",
        "place",
        "title",
        "genre",
        "real_installs",
    )
    return counts.unionByName(top_apps, allowMissingColumns=True)


def build_json_payload(stats: DataFrame) -> DataFrame:
    """Aggregate the ``compute_statistics`` rows (at most 28) into one nested JSON ``payload``."""
    count_expr = "max(n_apps) FILTER (WHERE section = '{0}') AS {0}".format
    map_expr = """
        map_from_entries(sort_array(
            collect_list(struct(label, {1})) FILTER (WHERE section = '{0}'))) AS {0}
    """.format
    top_apps_expr = """
        transform(sort_array(collect_list(struct(place, title, genre, real_installs))),
                  app -> struct(app.title, app.genre, app.real_installs)) AS apps
    """
    return (
        stats.groupBy("section", "label", "n_apps")
        .agg(F.expr(top_apps_expr))
        .selectExpr(
            count_expr("total_apps"),
            count_expr("visualized_apps"),
            map_expr("class_distribution", "n_apps"),
            map_expr("driver_distribution", "n_apps"),
            map_expr("top_apps", "apps"),
        )
        .select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload")
        )
    )


def build_map_feed(classified_apps: DataFrame) -> DataFrame:
    """Filter to apps with coordinates and select the columns displayed on the map."""
    return classified_apps.filter(HAS_POSITION).select(*_FEED_COLUMNS)


def build_scatter_points(mapped_apps: DataFrame) -> DataFrame:
    """Select the scatter plot coordinates, colour and hover text for ``mapped_apps``."""
    return mapped_apps.select(
        "seq",
        *COORDINATES,
        display.driver_colour().alias("colour"),
        display.hover_text().alias("hover_text"),
    )


def build_detail_cards(apps: DataFrame) -> DataFrame:
    """Build detail cards for ``apps``, formatting numbers and filling missing values."""
    return apps.select(
        "seq",
        "original_id",
        "title",
        "genre",
        *LABELS,
        display.fill_null_or_empty("real_installs", "Unknown").alias("installs_text"),
        display.with_thousands("reviews").alias("reviews_text"),
        display.two_decimals("score").alias("score_text"),
        F.expr("'badge-' || lower(motivational_driver) AS badge"),
        *[display.fill_null_or_empty(column, "-").alias(column) for column in DETAILS],
        display.theory_text().alias("theory_text"),
    )


def _compute_kpi_counts(apps: DataFrame) -> DataFrame:
    """Return a single row of app counts: total, visualized, per class and per driver."""
    return apps.agg(
        F.expr("count(*) AS total"),
        F.expr("count(embedding_x) AS visualized"),
        *[
            F.expr(f"count_if(psychographic_class = '{label}') AS {label}")
            for label in CLASSES
        ],
        *count_per_driver(),
    )


def _write_and_reload(apps: DataFrame, output_dir: str | None) -> DataFrame:
    path = f"{resolve_output_dir(apps.sparkSession, output_dir, 'dashboard')}/dashboard_apps"
    replace_table(apps.drop(APP_KEY), path)
    return read_output(apps.sparkSession, path)
