"""Numeric helpers with exact monetary arithmetic. Division by zero returns null instead of raising."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_LONG_LIMIT = 9e18


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(values: Column | str) -> Column:
    """Aggregate values into an unrounded mean. Spark's ``avg`` rounds decimals to the input scale plus four."""
    return ratio(F.sum(values), F.count(values))


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog distinct-count sketch (at most 8 KB, 0.8% standard error)."""
    return F.hll_sketch_agg(values, lgConfigK=14)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return cents * Decimal("0.01")


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Compute ``amount * part / total`` for integers, rounded half away from zero. Return null on overflow.

    Uses integer division to avoid double rounding: decimal division already rounds to six places, and
    rounding that result again can be off by one.
    """
    numerator = amount.cast(_INTEGER_DECIMAL_TYPE) * part.cast(_INTEGER_DECIMAL_TYPE)
    denominator = total.cast(_INTEGER_DECIMAL_TYPE)
    estimate = F.try_divide(amount.cast("double") * part, total)
    magnitude = F.call_function(
        "div", F.abs(numerator) * 2 + F.abs(denominator), F.abs(denominator) * 2
    )
    return F.when(
        F.abs(estimate) < _LONG_LIMIT, magnitude * F.signum(estimate).cast("long")
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` (both integers), rounded exactly to two decimal places."""
    return from_cents(prorate(F.lit(10_000), part, total))
