"""Forecast each tool's share of the coming days' mentions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .momentum import tool_mentions

# After so many days a mention counts half. Longer memory steadies the shares of rare
# tools, shorter memory follows those that move.
HALF_LIVES = (4, 8, 16, 32, 64)
# What tools without any mention yet are expected to take of the coming mentions.
UNSEEN_SHARE = 1e-6


def _share(part: str, whole: str) -> F.Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def forecast_mentions(signals: DataFrame, origins: list[dt.date], ahead: int = 8) -> DataFrame:
    """Each tool's expected share of the mentions in the ``ahead`` days after each origin.

    One row per origin (``as_of``) and tool mentioned by then, with ``last_share``, its share
    of the ``ahead`` days that end with the origin. The forecast is the tool's share of all
    mentions so far, weighted by age. How fast weights fall is chosen for each origin by how
    well it would have forecast days that were over by then; no later row bears on it.

    Mentions are first counted by tool and day, then each count goes to the few origins
    and rehearsals that use it, in one aggregation. Two small tables reach Spark's driver:
    one row per rehearsal with its errors, and the origins."""
    rehearsals = {day - dt.timedelta(days=ahead) for day in origins}
    points = F.array(*map(F.lit, sorted({*origins, *rehearsals})))
    mentions = tool_mentions(signals).where("tool IS NOT NULL AND scraped_date IS NOT NULL")
    daily = mentions.groupBy("tool", "scraped_date").agg(F.count(F.lit(1)).alias("n"))
    aged = daily.withColumn("as_of", F.explode(points)).withColumn("age", F.date_diff("as_of", "scraped_date"))
    sums = {f"weight_{h}": F.when(F.col("age") >= 0, F.col("n") * F.pow(F.lit(2.0), -F.col("age") / h)) for h in HALF_LIVES}
    sums["recent"] = F.when(F.col("age").between(0, ahead - 1), F.col("n"))
    sums["coming"] = F.when(F.col("age").between(-ahead, -1), F.col("n"))
    levels = aged.where(F.col("age") >= -ahead).groupBy("as_of", "tool").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    levels = stage(levels)
    totals = levels.groupBy("as_of").agg(*(F.sum(name).alias(f"all_{name}") for name in sums))
    shares = levels.join(F.broadcast(totals), "as_of").where(f"weight_{HALF_LIVES[0]} IS NOT NULL")

    missed = [F.sum(F.abs(_share(f"weight_{h}", f"all_weight_{h}") - _share("coming", "all_coming"))) for h in HALF_LIVES]
    past = shares.where(F.col("as_of").isin(sorted(rehearsals)) & F.col("all_coming").isNotNull())
    errors = {row[0]: row[1] for row in past.groupBy("as_of").agg(F.array(*missed)).collect()}
    forecast = F.lit(None).cast("double")
    for day in origins:
        over = [e for rehearsed, e in errors.items() if rehearsed + dt.timedelta(days=ahead) <= day]
        best = min(HALF_LIVES, key=lambda h: sum(e[HALF_LIVES.index(h)] for e in over))
        chosen = _share(f"weight_{best}", f"all_weight_{best}") * (1 - UNSEEN_SHARE)
        forecast = F.when(F.col("as_of") == F.lit(day), chosen).otherwise(forecast)
    wanted = shares.where(F.col("as_of").isin(list(origins)))
    return wanted.select("as_of", "tool", _share("recent", "all_recent").alias("last_share"), forecast.alias("forecast"))
