"""Colours, labels and number formats for the explorer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from motivemap.functions.text import fill_template

# Map marker colour for each driver, with grey as the fallback.
DRIVER_COLOURS = {
    "Achievement": "#00f2fe",
    "Connection": "#ff007f",
    "Escape": "#ff9f43",
    "Growth": "#00ff87",
}
OTHER_COLOUR = "#9ca3af"

# HTML template for a point's hover label.
_HOVER_TEXT = "<b>{title}</b><br>Genre: {genre}<br>Installs: {real_installs}<br>Driver: {motivational_driver}"

_HEDONIC_THEORY = (
    "{psychographic_class} use is about the SELF: the app is opened for how it feels, "
    "and {motivational_driver} is the need that it meets."
)
_PRAGMATIC_THEORY = (
    "{psychographic_class} use is about the ACT: the app is opened to reach a goal outside it, "
    "and {motivational_driver} is the need that it meets."
)


def driver_colour() -> Column:
    """Return the marker colour for the row's ``motivational_driver``."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{colour}'" for name, colour in DRIVER_COLOURS.items()
    )
    return F.expr(f"CASE motivational_driver {cases} ELSE '{OTHER_COLOUR}' END")


def hover_text() -> Column:
    """Build an app's hover label. Values are not escaped; the renderer must handle that."""
    return fill_template(_HOVER_TEXT, null_text="null")


def theory_text() -> Column:
    """Build a one-sentence explanation of the row's class and driver."""
    return F.when(
        F.expr("psychographic_class = 'HEDONIC'"),
        fill_template(_HEDONIC_THEORY, null_text="-"),
    ).otherwise(fill_template(_PRAGMATIC_THEORY, null_text="-"))


def fill_null_or_empty(text: Column | str, placeholder: str) -> Column:
    """Replace null or empty ``text`` with ``placeholder``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))


def with_thousands(count: Column | str) -> Column:
    """Format an integer with thousands separators, e.g. ``1,234,567``, treating null as 0."""
    return F.format_number(F.coalesce(count, F.lit(0)), 0)


def two_decimals(number: Column | str) -> Column:
    """Format a double to two decimal places as a browser would, treating null and NaN as 0.

    Browsers round the exact binary value, with ties away from zero: 4.125 becomes 4.13, while
    1.005, stored slightly lower, becomes 1.00. No Spark formatter does both, so the fractional
    part is converted to fixed point in units of 2**-61, which is exact for fractions >= 0.002.
    """
    value = F.nanvl(F.coalesce(number, F.lit(0.0)), F.lit(0.0))
    magnitude, scale = F.abs(value), 2**61
    fraction = (magnitude % 1 * float(scale)).cast("bigint").cast("decimal(19,0)")
    hundredths = F.call_function("div", fraction * 100 + scale // 2, F.lit(scale))
    digits = (magnitude.cast("bigint") + hundredths * F.expr("0.01BD")).cast("string")
    formatted = F.concat(F.when(value < 0, "-").otherwise(""), digits)
    return F.when(magnitude < 2.0**63, formatted).otherwise(
        F.format_string("%.2f", value)
    )
