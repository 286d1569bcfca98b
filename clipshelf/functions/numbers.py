"""Expressions for parsing numbers from text and calculating prices and file sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    rint,
    translate,
)

from clipshelf.settings import PRICE_SCALE


def digits(text: Column | str) -> Column:
    """Parse a string's ASCII digits as one integer: ``'Rp 1.000'`` gives 1000, ``'10.5%'`` gives 105.

    Returns null if there are no digits or more than 18, the most that always fit in a bigint.
    """
    only_digits = regexp_replace(
        text, "(?s)^(?=.{19})(?:[^0-9]*+[0-9]){19}.*|[^0-9]+", ""
    )
    return nullif(only_digits, lit("")).cast("bigint")


def first_decimal(text: Column | str) -> Column:
    """Parse the first unsigned number in a string, accepting a point or comma as the decimal separator."""
    number = regexp_substr(text, lit("[0-9]+(?:[.,][0-9]+)?"))
    return translate(number, ",", ".").try_cast("decimal(37, 18)")


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite; false for null, NaN and positive or negative infinity."""
    return (F.abs(number) < float("inf")).eqNullSafe(True)


def unit_price(raw_price: Column) -> Column:
    """Convert a raw marketplace price to currency units."""
    return raw_price / float(PRICE_SCALE)


def commission(seller_rate: Column, price: Column) -> Column:
    """Calculate the expected commission per sale, using only the seller's share of the rate."""
    return seller_rate * price * 0.01


def megabytes(length: Column) -> Column:
    """Convert a byte count to whole MiB, rounding half to even."""
    return rint(length / float(1 << 20)).cast("bigint")
