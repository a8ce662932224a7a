"""Price tiers and customer value segments."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillroll.functions.money import CENTS_PER_UNIT


class Boundaries(NamedTuple):
    """Lower and upper thresholds, in currency units, that define three buckets."""

    lower: float
    upper: float


# Price tier and value segment labels in ascending order, with their thresholds.
PRICE_TIERS = ("Budget", "Mid-range", "Premium")
TIER_BOUNDARIES = Boundaries(100, 500)
VALUE_SEGMENTS = ("Low Value", "Medium Value", "High Value")
SEGMENT_BOUNDARIES = Boundaries(5000, 10000)


def price_tier(price: Column, boundaries: Boundaries = TIER_BOUNDARIES) -> Column:
    """Return the tier for a unit price, or null for a null price. Lower bounds are inclusive."""
    budget, mid_range, premium = PRICE_TIERS
    return (
        when(price < boundaries.lower, budget)
        .when(price < boundaries.upper, mid_range)
        .when(price.isNotNull(), premium)
    )


def value_level(
    spend_cents: Column, boundaries: Boundaries = SEGMENT_BOUNDARIES
) -> Column:
    """Return the number of thresholds the spend exceeds (0, 1 or 2). Null spend returns 0."""
    above_lower, above_upper = (
        spend_cents > round(threshold * CENTS_PER_UNIT) for threshold in boundaries
    )
    return coalesce(above_lower.cast("int") + above_upper.cast("int"), lit(0))


def value_segment(
    spend_cents: Column, boundaries: Boundaries = SEGMENT_BOUNDARIES
) -> Column:
    """Return the value segment for a customer's spend. Upper bounds are inclusive."""
    return lit(list(VALUE_SEGMENTS))[value_level(spend_cents, boundaries)]
