"""Expressions over catalogue documents: genre and usable price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre(categories: Column) -> Column:
    """Last element of the first category path; null if there is none.

    ``try_element_at`` returns null for a null or empty list instead of failing.
    """
    first_path = F.try_element_at(categories, F.lit(1))
    return F.try_element_at(first_path, F.lit(-1))


def float_price(price: Column) -> Column:
    """Price narrowed to a 32-bit float; null where the input is not numeric."""
    return price.try_cast("float")


def is_clean_price(price_f: Column) -> Column:
    """A usable price: not null, not NaN and above zero (``NaN > 0`` is true in Spark)."""
    return price_f.isNotNull() & ~F.isnan(price_f) & (price_f > 0)


def clean_price(price: Column) -> Column:
    """The float price where usable, else null."""
    p = float_price(price)
    return F.when(is_clean_price(p), p)
