"""App selection and sampling for the map, the dashboard's lists and the audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.functions.installs import lenient_installs, strict_installs
from motivemap.operators.ranking import Order, top_n, top_n_per_group, prefilter_top_n
from motivemap.taxonomy import DRIVERS

MAP_SIZE = 10_000
LEADERS_PER_DRIVER = 5
AUDITS_PER_DRIVER = 50
SEED = 42


def popularity_order(installs_col: str) -> Order:
    """Return sort keys for most installs first, then most reviews, then source order."""
    return [F.desc_nulls_last(installs_col), F.desc_nulls_last("reviews"), "seq"]


def with_strict_installs(listings: DataFrame) -> DataFrame:
    """Add the strictly parsed ``installs`` column that ``most_installed`` ranks by."""
    return listings.withColumn("installs", strict_installs("real_installs"))


def most_installed(apps: DataFrame, n: int = MAP_SIZE) -> DataFrame:
    """Return the top ``n`` apps by ``installs``, with their rank in ``place``."""
    return top_n(apps, popularity_order("installs"), n)


def with_lenient_installs(listings: DataFrame) -> DataFrame:
    """Add the leniently parsed ``installs`` column that ``driver_leaders`` ranks by."""
    return listings.withColumn("installs", lenient_installs("real_installs"))


def driver_leaders(classified: DataFrame, n: int = LEADERS_PER_DRIVER) -> DataFrame:
    """Return the top ``n`` apps per driver by ``installs``, with their rank in ``place``."""
    order = [F.desc_nulls_last("installs"), "seq"]
    return top_n_per_group(classified, ["motivational_driver"], order, n)


def head_sample(
    classified: DataFrame, n: int = AUDITS_PER_DRIVER, stored: bool = False
) -> DataFrame:
    """Return the first ``n`` apps per driver in source order, with their rank in ``place``.

    If the input is ``stored``, and so cheap to re-read, it is scanned per driver instead of sorted.
    """
    return _top_n_per_driver(classified, ["seq"], n, stored)


def random_sample(
    classified: DataFrame,
    n: int = AUDITS_PER_DRIVER,
    seed: int = SEED,
    stored: bool = False,
) -> DataFrame:
    """Sample exactly ``n`` random apps per driver, with their rank in ``place``.

    Apps are ranked by a seeded hash of their id, so the sample is the same on any cluster, and an
    app stays in it until a new app with a lower hash displaces it. See ``head_sample`` for
    ``stored``.
    """
    id_hash = F.md5(F.concat_ws("", "original_id", F.lit(str(seed))))
    return _top_n_per_driver(classified, [id_hash, "seq"], n, stored)


def _top_n_per_driver(apps: DataFrame, order: Order, n: int, stored: bool) -> DataFrame:
    if stored:
        apps = prefilter_top_n(apps, "motivational_driver", DRIVERS, order, n)
    return top_n_per_group(apps, ["motivational_driver"], order, n)
