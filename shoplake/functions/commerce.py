"""Business logic shared across layers and reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.dates import days_until
from shoplake.functions.numbers import ratio
from shoplake.functions.text import trim_upper

# (label, exclusive upper bound) for each age group.
AGE_GROUPS = (
    ("Under 18", 18),
    ("18-24", 25),
    ("25-34", 35),
    ("35-44", 45),
    ("45-54", 55),
    ("55-64", 65),
)
OLDEST_AGE_GROUP = "65+"
UNKNOWN_AGE_GROUP = "Unknown"

# Statuses of products that are available for sale.
ACTIVE_PRODUCT_STATUSES = ("ACTIVE", "AVAILABLE", "IN_STOCK")


def age_group(birth_date: Column | str, as_of_date: date) -> Column:
    """Return the age group on ``as_of_date``, assuming a 365-day year."""
    age = F.floor(days_until(as_of_date, birth_date) / 365)
    group = F.when(age.isNull(), UNKNOWN_AGE_GROUP)
    for label, upper_bound in AGE_GROUPS:
        group = group.when(age < upper_bound, label)
    return group.otherwise(OLDEST_AGE_GROUP)


def percent_below_price(price: Column, amount: Column) -> Column:
    """Return the percentage by which a cost or sale price is below ``price``, or 0 if ``price`` is null or <= 0."""
    return F.when(price > 0, ratio(price - amount, price) * 100).otherwise(0.0)


def is_active_product(status: Column | str) -> Column:
    """Return whether the status marks the product as available for sale; false for null."""
    return F.coalesce(trim_upper(status).isin(*ACTIVE_PRODUCT_STATUSES), F.lit(False))
