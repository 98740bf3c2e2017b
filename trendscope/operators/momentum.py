"""Tool momentum: how fast each tool is rising within a category.

A *mention* is one element of a signal row's ``tools`` array. Momentum compares
a tool's mentions in the trailing 7 days with its trailing 30 days:
``last_7d * 4.3 / last_30d`` (a weekly rate against a monthly rate), so a score
above 1 means the tool is appearing more often lately.

All aggregates run as one two-level aggregation:

1. ``(keys, tool, category, maturity)`` with Spark's partial (map-side)
   aggregation, which collapses a hot tool to a handful of rows per task
   before the shuffle;
2. ``(keys, tool, category)`` over that much smaller result, which also picks
   the dominant maturity tier without a sort.

Replays over many days (``momentum_by_day``) first aggregate mentions per day,
then fan each daily row out to the (at most ``window + 1``) report days whose
window contains it, so the work grows with distinct (tool, day) pairs rather
than with days x mentions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import half_even_mean_of_cents, momentum_score, to_cents
from .ranking import rank_rows

SHORT_SPAN = 7
LONG_SPAN = 30

MOMENTUM_COLUMNS = [
    "tool",
    "category",
    "maturity",
    "appearances",
    "avg_daily_stars",
    "last_7d",
    "last_30d",
    "momentum_score",
]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def tool_mentions(signals: DataFrame) -> DataFrame:
    """One row per element of ``tools``; empty or NULL arrays give no row.

    Tools are kept exactly as stored: repeated names count twice and case or
    Unicode form differences make different tools.
    """
    return signals.select(
        "scraped_date",
        "repo_name",
        "category",
        "maturity",
        "stars_today",
        F.explode("tools").alias("tool"),
    )


def trailing_window(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Rows dated on or after ``as_of - window`` days (inclusive, open above).

    Rows dated after ``as_of`` are kept. The bound is a literal date, so the
    filter reaches the Parquet scan and prunes day partitions.
    """
    lower = _as_date(as_of) - dt.timedelta(days=int(window))
    return signals.where(F.col("scraped_date") >= F.lit(lower))


def _weighted_mentions(mentions: DataFrame, as_of: Column, keys: list[str]) -> DataFrame:
    """Stage one: partial counts per (keys, tool, category, maturity).

    ``mentions`` carries a weight ``n`` (mentions), ``stars`` (summed stars) and
    ``n_starred`` (mentions with a star count), so raw mentions and daily
    pre-aggregates feed the same code.
    """
    day = F.col("scraped_date")
    n = F.col("n")
    return mentions.groupBy(*keys, "tool", "category", "maturity").agg(
        F.sum(n).alias("n"),
        F.sum("stars").alias("stars"),
        F.sum("n_starred").alias("n_starred"),
        F.sum(F.when(day >= F.date_sub(as_of, SHORT_SPAN), n).otherwise(0)).alias("n7"),
        F.sum(F.when(day >= F.date_sub(as_of, LONG_SPAN), n).otherwise(0)).alias("n30"),
    )


def _finish(stage_one: DataFrame, keys: list[str]) -> DataFrame:
    """Stage two: one row per (keys, tool, category) with the momentum columns."""
    dominant = F.min(
        F.when(
            F.col("maturity").isNotNull(),
            F.struct((-F.col("n")).alias("neg_n"), F.col("maturity").alias("m")),
        )
    )
    agg = stage_one.groupBy(*keys, "tool", "category").agg(
        dominant.getField("m").alias("maturity"),
        F.sum("n").alias("appearances"),
        F.sum("stars").alias("stars"),
        F.sum("n_starred").alias("n_starred"),
        F.sum("n7").alias("last_7d"),
        F.sum("n30").alias("last_30d"),
    )
    return agg.select(
        *keys,
        "tool",
        "category",
        "maturity",
        "appearances",
        F.round(F.try_divide(F.col("stars").cast("double"), F.col("n_starred")), 1).alias(
            "avg_daily_stars"
        ),
        "last_7d",
        "last_30d",
        momentum_score(F.col("last_7d"), F.col("last_30d")).alias("momentum_score"),
    )


def _unit_weights(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "scraped_date",
        "tool",
        "category",
        "maturity",
        F.lit(1).cast("long").alias("n"),
        F.col("stars_today").cast("long").alias("stars"),
        F.when(F.col("stars_today").isNotNull(), 1).otherwise(0).cast("long").alias("n_starred"),
    )


def _momentum_parts(signals: DataFrame, as_of, window: int) -> DataFrame:
    as_of = _as_date(as_of)
    mentions = _unit_weights(tool_mentions(trailing_window(signals, as_of, window)))
    return _weighted_mentions(mentions, F.lit(as_of), [])


def tool_momentum(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Per (tool, category): dominant maturity, appearances, average daily stars,
    trailing 7/30-day counts and the momentum score (NULL when ``last_30d`` is 0)."""
    return _finish(_momentum_parts(signals, as_of, window), [])


def daily_tool_counts(signals: DataFrame) -> DataFrame:
    """Mentions per day, tool, category and maturity, with their stars and how many of
    them have a star count. Rows without a day don't count."""
    mentions = _unit_weights(tool_mentions(signals.where("scraped_date IS NOT NULL")))
    sums = [F.sum(c).alias(name) for c, name in (("n", "mentions"), ("stars", "stars"), ("n_starred", "starred"))]
    return mentions.groupBy("scraped_date", "tool", "category", "maturity").agg(*sums)


def momentum_from_counts(counts: DataFrame, as_of, window: int = 90) -> DataFrame:
    """``tool_momentum`` of the signals behind ``counts`` (see ``daily_tool_counts``)."""
    as_of = _as_date(as_of)
    weights = trailing_window(counts, as_of, window).withColumnsRenamed({"mentions": "n", "starred": "n_starred"})
    return _finish(_weighted_mentions(weights, F.lit(as_of), []), [])


def tool_stats(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Mentions and mean daily stars per (tool, category) inside the window."""
    return tool_momentum(signals, as_of, window).select(
        "tool", "category", "appearances", "avg_daily_stars"
    )


def dominant_maturity(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Most frequent non-NULL maturity per (tool, category); ties take the lowest value."""
    return tool_momentum(signals, as_of, window).select("tool", "category", "maturity")


def trailing_counts(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Mentions in the trailing 7 and 30 days (inclusive), counted inside the window."""
    return tool_momentum(signals, as_of, window).select(
        "tool", "category", "last_7d", "last_30d"
    )


def momentum_order(include_category: bool = True) -> list[Column]:
    """Score descending (NULLs last), appearances descending, then tool and category."""
    order = [
        F.col("momentum_score").desc_nulls_last(),
        F.col("appearances").desc(),
        F.col("tool").asc_nulls_last(),
    ]
    if include_category:
        order.append(F.col("category").asc_nulls_last())
    return order


def rank_momentum(momentum: DataFrame) -> DataFrame:
    """Momentum rows with their 1-based place in the total momentum order."""
    return rank_rows(momentum, momentum_order()).select(*MOMENTUM_COLUMNS, "rank")


def category_momentum(momentum: DataFrame) -> DataFrame:
    """Roll tool momentum up to (category, dominant maturity).

    The score is the mean of the rounded tool scores, rounded half to even to
    2 decimals; it is computed from whole hundredths, so it does not depend on
    summation order. NULL scores are left out of the mean, but their tools count.
    """
    return _category_rollup(momentum, [])


def _category_rollup(momentum: DataFrame, keys: list[str]) -> DataFrame:
    score = F.col("momentum_score")
    agg = (
        momentum.where(F.col("category").isNotNull() & F.col("maturity").isNotNull())
        .groupBy(*keys, "category", "maturity")
        .agg(
            F.sum(to_cents(score)).alias("cents"),
            F.count(score).alias("scored"),
            F.count("tool").alias("tools"),
            F.sum("appearances").alias("appearances"),
        )
    )
    return agg.select(
        *keys,
        "category",
        "maturity",
        half_even_mean_of_cents(F.col("cents"), F.col("scored")).alias("momentum_score"),
        "tools",
        F.col("appearances").cast("long").alias("appearances"),
    )


def tool_daily_series(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Mentions per (tool, day) across all categories, inside the window."""
    mentions = tool_mentions(trailing_window(signals, as_of, window))
    return mentions.groupBy("tool", "scraped_date").agg(F.count(F.lit(1)).alias("appearances"))


def most_mentioned_tool(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """One row: the tool with the most mentions in the window (ties: lowest name)."""
    mentions = tool_mentions(trailing_window(signals, as_of, window))
    counts = mentions.groupBy("tool").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("tool").asc_nulls_last()).limit(1).select("tool")


def daily_appearances(signals: DataFrame, tool, as_of, window: int = 90) -> DataFrame:
    """Mentions per day of one tool (exact match) across all categories.

    ``tool`` is a string, or a one-row DataFrame with a ``tool`` column so the
    choice can stay inside the plan. ``array_contains`` runs before the explode
    so rows that cannot match are skipped early.
    """
    rows = trailing_window(signals, as_of, window)
    if isinstance(tool, DataFrame):
        mentions = tool_mentions(rows).join(
            F.broadcast(tool.select(F.col("tool").alias("wanted"))),
            F.col("tool").eqNullSafe(F.col("wanted")),
        )
    else:
        mentions = tool_mentions(rows.where(F.array_contains("tools", F.lit(tool)))).where(
            F.col("tool") == F.lit(tool)
        )
    return mentions.groupBy("scraped_date").agg(F.count(F.lit(1)).alias("appearances"))


def _daily_mentions(signals: DataFrame) -> DataFrame:
    """Mentions pre-aggregated per (day, tool, category, maturity)."""
    return (
        _unit_weights(tool_mentions(signals.where(F.col("scraped_date").isNotNull())))
        .groupBy("scraped_date", "tool", "category", "maturity")
        .agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.sum("n_starred").alias("n_starred"))
    )


def momentum_by_day(signals: DataFrame, start, end, window: int = 30) -> DataFrame:
    """Tool momentum replayed for every report day from ``start`` to ``end``.

    Each replay sees only rows dated on or before its report day. A daily
    aggregate on day ``d`` contributes to report days ``d .. d + window``.
    """
    start, end = _as_date(start), _as_date(end)
    lower = start - dt.timedelta(days=int(window))
    daily = _daily_mentions(
        signals.where((F.col("scraped_date") >= F.lit(lower)) & (F.col("scraped_date") <= F.lit(end)))
    )
    first = F.greatest(F.col("scraped_date"), F.lit(start))
    last = F.least(F.date_add(F.col("scraped_date"), int(window)), F.lit(end))
    fanned = daily.where(first <= last).withColumn("as_of", F.explode(F.sequence(first, last)))
    parts = _weighted_mentions(fanned, F.col("as_of"), ["as_of"])
    return _finish(parts, ["as_of"])


def category_momentum_by_day(signals: DataFrame, start, end, window: int = 30) -> DataFrame:
    """The category roll-up replayed for every report day from ``start`` to ``end``."""
    return _category_rollup(momentum_by_day(signals, start, end, window), ["as_of"])


def momentum_by_window(signals: DataFrame, as_of, windows=(7, 14, 30, 60, 90)) -> DataFrame:
    """Tool momentum for several lookback windows in one pass over the mentions."""
    as_of = _as_date(as_of)
    windows = sorted({int(w) for w in windows})
    lower = as_of - dt.timedelta(days=max(windows))
    daily = _daily_mentions(signals.where(F.col("scraped_date") >= F.lit(lower)))
    day = F.col("scraped_date")
    covering = F.filter(
        F.array(*[F.lit(w) for w in windows]),
        lambda w: day >= F.date_sub(F.lit(as_of), w),
    )
    fanned = daily.withColumn("window", F.explode(covering))
    parts = _weighted_mentions(fanned, F.lit(as_of), ["window"])
    return _finish(parts, ["window"])


def tool_first_seen(signals: DataFrame, first_days: int = 7) -> DataFrame:
    """When each tool was first mentioned, and its mentions in its first days.

    Per tool (across categories): ``first_seen`` = the earliest day with a
    mention, ``first_week_mentions`` = mentions dated within ``first_days``
    days from it (that day included), and ``mentions`` in total. Mentions are
    first counted per (tool, day) with partial aggregation, so the per-tool
    window sees at most one row per day, however hot the tool.
    """
    daily = (
        tool_mentions(signals.where(F.col("scraped_date").isNotNull()))
        .groupBy("tool", "scraped_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.min("scraped_date").over(Window.partitionBy("tool"))
    early = F.col("scraped_date") < F.date_add(F.col("first_seen"), int(first_days))
    return (
        daily.withColumn("first_seen", first)
        .groupBy("tool", "first_seen")
        .agg(
            F.sum(F.when(early, F.col("n")).otherwise(0)).cast("long").alias("first_week_mentions"),
            F.sum("n").cast("long").alias("mentions"),
        )
    )
