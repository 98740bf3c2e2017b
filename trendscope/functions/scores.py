"""Score arithmetic with exactly specified rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekly-over-monthly scale: 30 days hold 30 / 7 = 4.3 weeks.
WEEKS_PER_MONTH_TENTHS = 43


def momentum_score(last_7d: Column, last_30d: Column) -> Column:
    """``last_7d * 4.3 / last_30d`` rounded half away from zero to 2 decimals.

    Multiplying by 43 and dividing by 10.0 keeps 4.3 exact in the first step,
    so 3/4 scores 3.23 and 11/20 scores 2.36. NULL when ``last_30d`` is 0.
    """
    ratio = F.try_divide(last_7d * WEEKS_PER_MONTH_TENTHS / F.lit(10.0), last_30d)
    return F.when(last_30d != 0, F.round(ratio * 100) / 100)


def to_cents(score: Column) -> Column:
    """A 2-decimal score as whole hundredths."""
    return F.rint(score * 100).cast("long")


def half_even_mean_of_cents(cents: Column, count: Column) -> Column:
    """Mean of ``count`` values summing to ``cents`` hundredths, rounded half to
    even to whole hundredths with integer arithmetic, as a 2-decimal double."""
    r = F.pmod(cents, count)
    # cents - r is an exact multiple of count, so this division is exact.
    q = ((cents - r) / count).cast("long")
    twice = r * 2
    rounded = (
        F.when(twice > count, q + 1)
        .when(twice < count, q)
        .otherwise(F.when(q % 2 == 0, q).otherwise(q + 1))
    )
    return F.when(count > 0, rounded / F.lit(100.0))
