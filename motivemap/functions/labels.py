"""Column expressions for genres and motivational drivers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from motivemap.functions.text import sql_strings
from motivemap.taxonomy import AMBIGUOUS_GENRES, DRIVERS


def has_ambiguous_genre() -> Column:
    """Check whether title keywords may override the row's ``genre``. Never returns null."""
    return F.expr(f"coalesce(genre, '') IN ({sql_strings(AMBIGUOUS_GENRES)})")


def is_driver(column: str) -> Column:
    """Check whether ``column`` exactly matches one of the four driver names."""
    return F.expr(f"{column} IN ({sql_strings(DRIVERS)})")


def driver_index(column: str) -> Column:
    """Return a driver's zero-based index in ``DRIVERS``, or null for any other value."""
    cases = " ".join(
        f"WHEN '{driver}' THEN {index}" for index, driver in enumerate(DRIVERS)
    )
    return F.expr(f"CASE {column} {cases} END")


def driver_name(index: str) -> Column:
    """Return the driver name for an index. Inverse of ``driver_index``."""
    return F.expr(f"elt(int({index}) + 1, {sql_strings(DRIVERS)})")


def count_per_driver(column: str = "motivational_driver") -> list[Column]:
    """Return one row count aggregate per driver, aliased to the driver's name."""
    return [
        F.expr(f"count_if({column} = '{driver}') AS {driver}") for driver in DRIVERS
    ]


def sum_driver_columns() -> Column:
    """Return the row-wise sum of the four driver columns."""
    return F.expr(" + ".join(DRIVERS))


def max_driver_value() -> Column:
    """Return the row-wise maximum of the four driver columns."""
    return F.greatest(*DRIVERS)


def top_driver(tolerance: float = 0) -> Column:
    """Return the highest-valued driver's name, ignoring nulls and breaking ties alphabetically."""
    threshold = f"greatest({', '.join(DRIVERS)}) - {tolerance!r}"
    cases = " ".join(
        f"WHEN {driver} >= {threshold} THEN '{driver}'" for driver in DRIVERS
    )
    return F.expr(f"CASE {cases} END")
