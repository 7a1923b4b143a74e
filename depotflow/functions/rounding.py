"""Rounding and division helpers that are robust to floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Smaller differences are floating-point error and must not round a quantity up by an extra unit.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column`` if needed, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def ceil_units(amount: Column) -> Column:
    """Round up to an integer, ignoring a fractional part below ``TOLERANCE``."""
    return F.ceil(amount - TOLERANCE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return ratio(as_column(part).cast("double") * 100, total)


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as decimals (input scale up to 3, result scale 16); null if the denominator is 0."""
    decimal_type = "decimal(22,3)"
    return F.try_divide(
        as_column(numerator).cast(decimal_type),
        as_column(denominator).cast(decimal_type),
    )


def round_decimal(value: Column, scale: int, *, half_up: bool = False) -> Column:
    """Round to a ``decimal(18, scale)``, half to even unless ``half_up`` is set.

    The value is first rounded to 12 decimal places, so a double within floating-point error of a
    tie is still treated as a tie.
    """
    return _round_to_scale(value.cast("decimal(38,12)"), scale, half_up)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    *,
    half_up: bool = False,
) -> Column:
    """Round ``exact_ratio`` to a ``decimal(18, scale)``, half to even unless ``half_up`` is set."""
    return _round_to_scale(exact_ratio(numerator, denominator), scale, half_up)


def from_minor_units(minor_units: Column, scale: int, precision: int = 18) -> Column:
    """Convert integer cents (scale 2) or tenths of a cent (scale 3) to a decimal amount."""
    return (minor_units * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def _round_to_scale(value: Column, scale: int, half_up: bool) -> Column:
    round_fn = F.round if half_up else F.bround
    return round_fn(value, scale).cast(f"decimal(18,{scale})")
