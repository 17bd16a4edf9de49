"""Queries behind the map explorer's filter, click and search interactions."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.labels import driver_index
from motivemap.operators import facets
from motivemap.operators.box_counts import count_in_boxes
from motivemap.operators.joins import lookup_join
from motivemap.operators.ranking import number_rows
from motivemap.plans.dataset import Dataset
from motivemap.sources.schemas import COORDINATES, LABELS
from motivemap.sources.storage import checkpoint
from motivemap.sources.tables import DataDir, create_literal_table
from motivemap.taxonomy import CLASSES, DRIVERS

_FACET_COLUMNS = ("class_facet", "driver_facet")


def facet_filter(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the mapped apps for each facet combination, indexed from 0 in source order."""
    filtered_apps = _build_filtered_lists(Dataset(spark, data_dir), "original_id")
    return filtered_apps.select(*_FACET_COLUMNS, "point_index", "seq", "original_id")


def facet_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the app count and bounding box for each facet combination."""
    data = Dataset(spark, data_dir)
    facet_stats = (
        facets.explode_facet_combinations(data.mapped)
        .groupBy(*_FACET_COLUMNS)
        .agg(
            F.expr("count(*) AS n_apps"),
            *[
                F.expr(f"{agg_func}(embedding_{axis}) AS {agg_func}_{axis}")
                for axis, agg_func in product("xy", ("min", "max"))
            ],
        )
    )
    combinations = product((facets.ALL, *CLASSES), (facets.ALL, *DRIVERS))
    all_facets = create_literal_table(
        spark, combinations, dict.fromkeys(_FACET_COLUMNS, "string")
    )
    return all_facets.join(facet_stats, list(_FACET_COLUMNS), "left").fillna(
        0, ["n_apps"]
    )


def detail_by_position(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each click to the app at its ``point_index`` in the filtered list, if any."""
    data = Dataset(spark, data_dir)
    app_columns = ("original_id", "title", "motivational_driver")
    clicks = data.table("explorer_requests").filter("point_index IS NOT NULL")
    apps = _build_filtered_lists(data, *app_columns)
    clicked = lookup_join(
        clicks, apps, [*_FACET_COLUMNS, "point_index"], spread_by="request_id"
    )
    return clicked.select("request_id", "seq", *app_columns)


def title_search(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the first mapped app matching each request's search text and facet filters."""
    data = Dataset(spark, data_dir)
    searches = _get_search_requests(data)
    apps = _get_searchable_apps(data)
    results = lookup_join(
        searches, _hits(searches, apps), ["needle", "shown"], "request_id"
    )
    return results.select("request_id", "seq", "original_id", "title", *COORDINATES)


def search_viewport(
    spark: SparkSession, data_dir: DataDir, radius: float = facets.VIEW_RADIUS
) -> DataFrame:
    """Count the visible apps in a viewport centred on the hit of each successful search."""
    data = Dataset(spark, data_dir)
    searches = _get_search_requests(data)
    apps = _get_searchable_apps(data)
    bounds = facets.viewport_bounds(radius)
    viewports = checkpoint(
        _hits(searches, apps)
        .withColumns({**bounds, "hit_layer": driver_index("motivational_driver")})
        .selectExpr("*", f"explode(sequence(0, {len(DRIVERS) - 1})) AS layer")
        .filter("getbit(shown, layer) = 1")
        .selectExpr("needle", "shown", "seq AS box", "layer", "hit_layer", *bounds)
    )
    points = apps.withColumn("layer", driver_index("motivational_driver")).selectExpr(
        "layer", "embedding_x AS x", "embedding_y AS y"
    )
    layer_counts = count_in_boxes(
        points, viewports.select("box", "layer", *bounds).distinct()
    )
    viewport_counts = (
        viewports.join(layer_counts, ["box", "layer"])
        .groupBy("needle", "shown", F.expr("box AS seq"), *bounds)
        .agg(
            F.expr("sum(n_points) AS n_visible"),
            F.expr("sum(if(layer = hit_layer, n_points, 0)) AS n_same_driver"),
        )
    )
    results = lookup_join(
        searches, viewport_counts, ["needle", "shown"], "request_id", how="inner"
    )
    return results.drop("needle", "shown")


def viewport_points(
    spark: SparkSession,
    data_dir: DataDir,
    text: str = "talk",
    radius: float = facets.VIEW_RADIUS,
) -> DataFrame:
    """Search titles for ``text`` and list the apps in a viewport centred on the hit."""
    mapped = Dataset(spark, data_dir).mapped_listings
    apps = checkpoint(mapped.select("seq", "original_id", "title", *COORDINATES))
    return facets.view_around_match(apps, text, radius)


def _build_filtered_lists(data: Dataset, *columns: str) -> DataFrame:
    """Explode each mapped app into its four facet combinations, with a ``point_index`` in each."""
    exploded = facets.explode_facet_combinations(data.mapped).select(
        *_FACET_COLUMNS, "seq", *columns
    )
    numbered = number_rows(exploded, ["seq"], "place", groups=_FACET_COLUMNS)
    return numbered.selectExpr("*", "place - 1 AS point_index")


def _get_search_requests(data: Dataset) -> DataFrame:
    """Return each search request's id, normalised search text and visible-driver bitmask."""
    requests = data.table("explorer_requests").select(
        "request_id",
        facets.normalise_search_text("search_text").cast("binary").alias("needle"),
        facets.visible_driver_mask().alias("shown"),
    )
    return requests.filter("needle IS NOT NULL")


def _get_searchable_apps(data: Dataset) -> DataFrame:
    columns = ("seq", "original_id", "title", *LABELS, *COORDINATES)
    return checkpoint(data.mapped.select(*columns))


def _hits(searches: DataFrame, apps: DataFrame) -> DataFrame:
    """Find the first matching app per search, deduplicating so each search is evaluated once."""
    return facets.find_first_match_per_search(
        apps, searches.drop("request_id").distinct()
    ).join(apps, "seq")
