"""Expressions for cleaning, parsing, rounding and comparing numbers, independent of ANSI mode."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences up to this size are treated as floating-point error rather than a real change.
TOLERANCE = 1e-9

# Characters allowed in a decimal number. A cast alone would also accept "12d" and hexadecimal strings.
_DECIMAL_PATTERN = r"^[0-9.+\-eE \t]++\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark treats NaN as non-null and greater than any other value."""
    # Infinity times zero is NaN. Unlike a conditional, this evaluates an expensive `value` only once.
    return F.nanvl(value + value * 0, F.lit(None))


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid or non-finite."""
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse a bigint, truncating any fraction and returning null if invalid. Integers keep full 64-bit precision."""
    integer_value = F.when(text.rlike(r"^-?\d++\z"), text.try_cast("bigint"))
    return integer_value.otherwise(parse_double(text).try_cast("bigint"))


def round_scaled(value: Column, places: int = 2) -> Column:
    """Scale, round half to even and scale back. This is the rounding used for published values.

    0.125, 1.015 and 0.545 round to 0.12, 1.01 and 0.55, which neither `round` nor `bround` reproduces.
    Adding zero normalises negative zero.
    """
    return F.rint(value * 10.0**places) / 10.0**places + 0.0


def has_variance(value: str) -> Column:
    """Return whether a group's values differ by more than the floating-point tolerance."""
    return F.max(value) - F.min(value) > TOLERANCE


def safe_corr(x: str, y: str) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant (where `corr` would raise)."""
    pearson = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(has_variance(x) & has_variance(y), pearson)


def any_null(*values: Column | str) -> Column:
    """Return whether any of the values is null."""
    return functools.reduce(operator.or_, map(F.isnull, values))
