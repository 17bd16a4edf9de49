"""Rankings and statistics by installs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.installs import (
    known_installs,
    lenient_installs,
    strict_installs,
)
from motivemap.operators.dedupe import keep_first
from motivemap.operators.ranking import exact_medians, number_rows
from motivemap.operators.selection import (
    MAP_SIZE,
    popularity_order,
    driver_leaders,
    with_lenient_installs,
)
from motivemap.plans.dataset import Dataset
from motivemap.sources.storage import checkpoint
from motivemap.sources.tables import DataDir

INSTALL_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def top_installed_apps(
    spark: SparkSession, data_dir: DataDir, n: int = MAP_SIZE
) -> DataFrame:
    """Select the ``n`` most installed apps for embedding and mapping."""
    data = Dataset(spark, data_dir)
    top_apps = data.most_installed(n).select("place", "seq", "installs", "reviews")
    text_columns = ("original_id", "title", "genre")
    return data.with_texts(top_apps, *text_columns).select(
        "place", "seq", *text_columns, "installs", "reviews"
    )


def top_five_per_driver(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the five most installed apps of each driver."""
    data = Dataset(spark, data_dir)
    top_apps = driver_leaders(data.rules.classify(with_lenient_installs(data.listings)))
    rank_columns = ("motivational_driver", "place", "seq")
    text_columns = ("title", "genre", "real_installs")
    enriched = data.with_texts(
        top_apps.select(*rank_columns, "installs"), *text_columns
    )
    return enriched.select(*rank_columns, *text_columns, "installs")


def install_rank_shift(
    spark: SparkSession, data_dir: DataDir, map_size: int = MAP_SIZE
) -> DataFrame:
    """Compare strict and lenient install ranks to find apps strict parsing drops from the map."""
    parsed = Dataset(spark, data_dir).listings.withColumns(
        {
            "strict": strict_installs("real_installs"),
            "lenient": lenient_installs("real_installs"),
        }
    )
    apps = keep_first(parsed).select(
        "seq", "original_id", "reviews", "strict", "lenient"
    )
    for mode in ("strict", "lenient"):
        apps = number_rows(apps, popularity_order(mode), f"{mode}_place").drop(mode)
    return apps.selectExpr(
        "seq",
        "original_id",
        "strict_place",
        "lenient_place",
        "strict_place - lenient_place AS shift",
        f"""CASE WHEN strict_place <= {map_size} AND lenient_place <= {map_size} THEN 'both'
                 WHEN strict_place <= {map_size} THEN 'strict_only'
                 WHEN lenient_place <= {map_size} THEN 'lenient_only'
                 ELSE 'neither' END AS selection""",
    )


def genre_reach_and_ratings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare installs and review-weighted scores across drivers and the genres within them."""
    weight_expr = "if(reviews > 0 AND score BETWEEN 1 AND 5, double(reviews), NULL)"
    histogram = checkpoint(
        _classify_with_installs(Dataset(spark, data_dir))
        .groupBy("motivational_driver", "genre", F.expr("installs AS value"))
        .agg(
            F.expr("count(*) AS frequency"),
            F.expr(f"sum({weight_expr}) AS weight"),
            F.expr(f"sum({weight_expr} * score) AS stars"),
        )
    ).selectExpr(
        "*",
        """explode(array(
               struct('genre' AS level, motivational_driver, genre),
               struct('driver' AS level, motivational_driver, string(NULL) AS genre))) AS group""",
    )
    totals = histogram.groupBy("group").agg(
        F.expr("sum(frequency) AS n_apps"),
        F.expr("sum(if(value IS NULL, 0, frequency)) AS n_known"),
        F.expr("sum(CAST(value AS decimal(12, 0)) * frequency) AS total_installs"),
        F.expr("sum(stars) / sum(weight) AS weighted_score"),
    )
    medians = exact_medians(histogram.filter("value IS NOT NULL"))
    return totals.join(medians, "group", "left").selectExpr(
        "group.*",
        "n_apps",
        "n_known",
        "total_installs",
        "median AS median_installs",
        "weighted_score",
    )


def approx_install_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the quartiles and the upper percentiles of each driver's installs in one pass."""
    fractions = [percent / 100 for percent in INSTALL_PERCENTILES]
    estimates = F.percentile_approx("installs", fractions, _PERCENTILE_ACCURACY)
    return (
        _classify_with_installs(Dataset(spark, data_dir))
        .filter("installs IS NOT NULL")
        .groupBy("motivational_driver")
        .agg(
            F.expr("count(*) AS n_known"),
            F.map_from_arrays(F.lit(list(INSTALL_PERCENTILES)), estimates).alias(
                "estimates"
            ),
        )
        .selectExpr("*", "explode(estimates) AS (pct, installs)")
        .select("motivational_driver", "pct", "n_known", "installs")
    )


def _classify_with_installs(data: Dataset) -> DataFrame:
    """Classify listings, parsing installs before deduplication to shuffle numbers, not strings."""
    return data.rules.classify(
        data.listings.withColumn("installs", known_installs("real_installs"))
    )
