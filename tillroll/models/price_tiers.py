"""Price tier boundaries fitted to transaction prices with one-dimensional k-means.

Each iteration needs only the count and sum of the prices on either side of the two boundaries. One
Spark aggregation builds a summary with one-cent bins near the boundaries and coarse bins elsewhere.
It has at most ``4 * reach + 5`` bins and is reused until a boundary leaves the exact ranges, so a
hundred iterations take only a few jobs with no loss of precision.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from tillroll.functions.labels import PRICE_TIERS, TIER_BOUNDARIES, Boundaries
from tillroll.functions.money import CENTS_PER_UNIT, to_cents, to_currency
from tillroll.sources.workspace import checkpoint


class _TierStats(NamedTuple):
    rows: int
    cents: int


class _CumulativePriceStats:
    """Cumulative price counts and sums, exact within ``reach`` cents of the given cut points."""

    def __init__(self, histogram: DataFrame, cuts: Sequence[int], reach: int):
        self._ranges = [(cut - reach, cut + reach) for cut in cuts]
        price = col("cents")
        # Bin an out-of-range price at the upper bound of the range below it, or at -1 if none.
        bin_key = lit(-1)
        for low, high in self._ranges:
            bin_key = when(price >= low, least(price, lit(high))).otherwise(bin_key)
        bins = (
            histogram.groupBy(bin_key.alias("entry"))
            .agg(F.sum("rows").alias("rows"), F.sum(price * col("rows")).alias("cents"))
            .toArrow()
            .sort_by("entry")
            .to_pydict()
        )
        self._entries = bins["entry"]
        self._rows = list(accumulate(bins["rows"], initial=0))
        self._cents = list(accumulate(bins["cents"], initial=0))

    def covers(self, cuts: Sequence[int]) -> bool:
        return all(
            any(low <= cut <= high for low, high in self._ranges) for cut in cuts
        )

    def tiers(self, cuts: Sequence[int]) -> list[_TierStats]:
        edges = [
            0,
            *(bisect_left(self._entries, cut) for cut in cuts),
            len(self._entries),
        ]
        return [
            _TierStats(
                self._rows[end] - self._rows[start],
                self._cents[end] - self._cents[start],
            )
            for start, end in pairwise(edges)
        ]


def _fit_boundaries(
    histogram: DataFrame, initial: Boundaries, max_steps: int, reach: int
) -> list[Fraction]:
    """Fit boundaries in cents by repeatedly moving each to the midpoint of adjacent tier means."""
    boundaries = [Fraction(str(boundary)) * CENTS_PER_UNIT for boundary in initial]
    summary, previous_tiers = None, None
    for _ in range(max_steps):
        cuts = [math.ceil(boundary) for boundary in boundaries]
        if summary is None or not summary.covers(cuts):
            summary = _CumulativePriceStats(histogram, cuts, reach)
        tiers = summary.tiers(cuts)
        if tiers == previous_tiers or not all(tier.rows for tier in tiers):
            break
        means = (Fraction(tier.cents, tier.rows) for tier in tiers)
        boundaries = [(lower + upper) / 2 for lower, upper in pairwise(means)]
        previous_tiers = tiers
    return boundaries


def fit_price_tiers(
    transactions: DataFrame,
    initial: Boundaries = TIER_BOUNDARIES,
    max_steps: int = 100,
    reach: int = 50_000,
) -> DataFrame:
    """Fit the tier boundaries and return each tier's lower bound, row count and mean price."""
    histogram = checkpoint(
        transactions.filter(col("price") > 0)
        .groupBy(to_cents("price").alias("cents"))
        .agg(count("*").alias("rows"))
    )
    boundaries = _fit_boundaries(histogram, initial, max_steps, reach)
    tier = sum(
        (col("cents") >= math.ceil(boundary)).cast("int") for boundary in boundaries
    )
    lower_bounds = [
        None,
        *(float(boundary / CENTS_PER_UNIT) for boundary in boundaries),
    ]
    return (
        histogram.groupBy(tier.alias("tier"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("cents") * col("rows")).alias("cents"),
        )
        .select(
            lit(list(PRICE_TIERS))[col("tier")].alias("price_category"),
            lit(lower_bounds)[col("tier")].alias("lower_bound"),
            "row_count",
            (to_currency("cents") / col("row_count")).alias("mean_price"),
        )
    )
