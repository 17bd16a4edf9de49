"""Three parsers for the scraped install count, with intentionally different behaviour.

=============  ======  =======  ======
text           strict  lenient  known
=============  ======  =======  ======
``100,000+``   0       100000   100000
``1_000``      1000    1        null
``12.7``       0       12       null
null           0       null     null
=============  ======  =======  ======
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def strict_installs(text: Column | str) -> Column:
    """Parse a well-formed integer, defaulting to 0. Used to select apps for the map."""
    number = F.regexp_extract(text, r"\A\s*+([+-]?[0-9]++(?:_[0-9]++)*+)\s*+\z", 1)
    return F.coalesce(_clamp_to_bigint(F.replace(number, F.lit("_"))), F.lit(0))


def lenient_installs(text: Column | str) -> Column:
    """Parse the leading integer, ignoring plus signs and commas. Used for dashboard rankings."""
    return _clamp_to_bigint(
        F.regexp_extract(_strip_formatting(text), r"\A\s*+(-?[0-9]+)", 1)
    )


def known_installs(text: Column | str) -> Column:
    """Parse a plausible count of at most twelve digits, or return null. Used for statistics."""
    digits = F.regexp_extract(_strip_formatting(text), r"\A[0-9]{1,12}\z", 0)
    return F.nullif(digits, F.lit("")).cast("bigint")


def _strip_formatting(text: Column | str) -> Column:
    return F.replace(F.replace(text, F.lit("+")), F.lit(","))


def _clamp_to_bigint(number: Column) -> Column:
    """Cast an integer string to bigint, clamping on overflow. Empty gives 0; null stays null."""
    clamped = F.when(number.startswith("-"), _LONG_MIN).when(
        number.isNotNull(), _LONG_MAX
    )
    return F.when(number == "", 0).otherwise(
        F.coalesce(number.try_cast("bigint"), clamped)
    )
