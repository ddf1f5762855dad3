"""Text cleaning."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_upper(text: Column | str) -> Column:
    """Trim and uppercase a string, e.g. to normalize a status code."""
    return F.upper(strip(text))


def trim_lower(text: Column | str) -> Column:
    """Trim and lowercase a string, e.g. to normalize an email address."""
    return F.lower(strip(text))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space, skipping nulls. Return an empty string if both are null."""
    return strip(F.concat_ws(" ", first_name, last_name))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any keyword as a substring, ignoring case. Keywords must be lowercase."""
    lower_text = F.lower(text)
    return reduce(operator.or_, (lower_text.contains(keyword) for keyword in keywords))
