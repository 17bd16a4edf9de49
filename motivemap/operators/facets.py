"""Class and driver facet filters for the explorer, and faceted title search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.functions.text import UNICODE_SPACE, strip
from motivemap.operators.substrings import find_candidate_substrings
from motivemap.taxonomy import DRIVER_TO_CLASS, DRIVERS

ALL = "ALL"
VIEW_RADIUS = 2.0


def filter_by_facets(
    apps: DataFrame, class_facet: str = ALL, driver_facet: str = ALL
) -> DataFrame:
    """Return the apps that match the selected class and driver facets."""
    facet_by_column = {
        "psychographic_class": class_facet,
        "motivational_driver": driver_facet,
    }
    for column, facet in facet_by_column.items():
        if facet != ALL:
            apps = apps.filter(F.col(column) == facet)
    return apps


def explode_facet_combinations(apps: DataFrame) -> DataFrame:
    """Explode each app into the four ``(class_facet, driver_facet)`` combinations it matches."""
    return apps.selectExpr(
        "*", f"explode(array('{ALL}', psychographic_class)) AS class_facet"
    ).selectExpr("*", f"explode(array('{ALL}', motivational_driver)) AS driver_facet")


def visible_driver_mask() -> Column:
    """Return a bitmask of the drivers that match a request's facets, in ``DRIVERS`` order.

    A class is a set of drivers, so the mask fully describes a facet selection. It is 0
    for contradictory, unknown or null facets.
    """
    bit_exprs = (
        f"if(class_facet IN ('{ALL}', '{DRIVER_TO_CLASS[driver]}')"
        f" AND driver_facet IN ('{ALL}', '{driver}'), {1 << index}, 0)"
        for index, driver in enumerate(DRIVERS)
    )
    return F.expr(" + ".join(bit_exprs))


def mask_driver_columns_sql() -> list[str]:
    """Return SQL for the four driver columns, each null unless its bit is set in ``shown``."""
    return [
        f"if(getbit(shown, {index}) = 1, {name}, NULL)"
        for index, name in enumerate(DRIVERS)
    ]


def normalise_search_text(query: Column | str) -> Column:
    """Lower-case and trim a search query, returning null if it is blank."""
    return F.nullif(strip(F.lower(query), UNICODE_SPACE), F.lit(""))


def find_first_match(apps: DataFrame, query: str) -> DataFrame:
    """Return the first app, if any, whose title contains ``query``. Wildcards are not supported."""
    matches = apps.filter(
        F.contains(F.lower("title"), normalise_search_text(F.lit(query)))
    )
    return matches.orderBy("seq").limit(1)


def find_first_match_per_search(apps: DataFrame, searches: DataFrame) -> DataFrame:
    """Add the first matching ``seq`` to distinct ``(needle, shown)`` rows; drop unmatched rows.

    Matches are aggregated to the first per driver before the join with ``searches``, so a
    one-letter search that matches most titles costs no more than any other.
    """
    titles = apps.selectExpr("seq", "motivational_driver", "lower(title) AS title")
    first_matches = (
        find_candidate_substrings(titles, "title", searches)
        .groupBy("needle")
        .agg(
            *[
                F.expr(f"min(if(motivational_driver = '{d}', seq, NULL)) AS {d}")
                for d in DRIVERS
            ]
        )
    )
    return (
        searches.join(first_matches, "needle")
        .selectExpr(
            "needle", "shown", f"least({', '.join(mask_driver_columns_sql())}) AS seq"
        )
        .filter("seq IS NOT NULL")
    )


def viewport_bounds(radius: float = VIEW_RADIUS) -> dict[str, Column]:
    """Return ``min_x``, ``max_x``, ``min_y`` and ``max_y`` of a viewport centred on each row."""
    return {
        f"{bound}_{axis}": F.col(f"embedding_{axis}") + offset
        for axis in "xy"
        for bound, offset in (("min", -radius), ("max", radius))
    }


def filter_to_viewport(
    apps: DataFrame, x: float, y: float, radius: float = VIEW_RADIUS
) -> DataFrame:
    """Return the apps in the square viewport centred on ``(x, y)``, bounds inclusive."""
    return apps.filter(
        F.col("embedding_x").between(x - radius, x + radius)
        & F.col("embedding_y").between(y - radius, y + radius)
    )


def view_around_match(
    apps: DataFrame, query: str, radius: float = VIEW_RADIUS
) -> DataFrame:
    """Return the apps in the viewport centred on the first match, which ``is_hit`` flags."""
    hit = (
        find_first_match(apps, query)
        .select("seq", "embedding_x", "embedding_y")
        .first()
    )
    if hit is None:
        return apps.filter("false").withColumn("is_hit", F.lit(False))
    visible_apps = filter_to_viewport(apps, hit.embedding_x, hit.embedding_y, radius)
    return visible_apps.withColumn("is_hit", F.col("seq") == hit.seq)
