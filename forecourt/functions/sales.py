"""Measures and attributes derived from a single sale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def model_category(model_id: Column | str = "model_id") -> Column:
    """Return the model id's prefix before the first hyphen, or the whole id if it has none."""
    return F.substring_index(model_id, "-", 1)


def revenue_per_unit(
    revenue: Column | str = "revenue", units_sold: Column | str = "units_sold"
) -> Column:
    """Return the unit price, or null if no units were sold."""
    return F.try_divide(revenue, units_sold)


def has_valid_price() -> Column:
    """Check that revenue and units are positive, which excludes returns, giveaways and nulls."""
    return (F.col("revenue") > 0) & (F.col("units_sold") > 0)


def normalise_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim both ends."""
    lowercased = F.translate(
        name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.trim(F.regexp_replace(lowercased, " {2,}", " "))
