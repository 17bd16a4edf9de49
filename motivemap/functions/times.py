"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def utc_hour(column: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    epoch_hours = f"floor(unix_seconds({column}) / {SECONDS_PER_HOUR})"
    return F.expr(f"timestamp_seconds({epoch_hours} * {SECONDS_PER_HOUR})")
