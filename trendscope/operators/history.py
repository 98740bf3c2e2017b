"""How repos and tools develop over the days of the signal table: streaks, reach, phases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _between(signals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return signals.where(F.col("scraped_date").between(F.lit(start), F.lit(end)))


def listing_streaks(signals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """How long repos stay listed without a break, from ``start`` to ``end``.

    A streak runs over successive collected days, those with any row; days that weren't
    collected neither end it nor count. Repeated rows of a repo on a day count once.
    Collected days are numbered, and within a streak a repo's rows are as far apart as
    the days, so the difference of the two numbers names the streak."""
    rows = _between(signals, start, end).select("repo_name", "scraped_date").distinct()
    collected = rows.select("scraped_date").distinct()
    # One row per day of the range at most, so a single task numbers them.
    numbered = collected.withColumn("number", F.row_number().over(Window.orderBy("scraped_date")))
    own = F.row_number().over(Window.partitionBy("repo_name").orderBy("scraped_date"))
    streaks = rows.join(numbered, "scraped_date").withColumn("streak", F.col("number") - own)
    return streaks.groupBy("repo_name", "streak").agg(
        F.min("scraped_date").alias("start_date"), F.max("scraped_date").alias("end_date"), F.count(F.lit(1)).alias("days")
    ).drop("streak")


def tool_reach(signals: DataFrame, start: dt.date, end: dt.date, windows: tuple[int, ...]) -> DataFrame:
    """The different repos that name a tool in each trailing window (both ends included) of
    every day from ``start`` to ``end``, counted exactly.

    On a given day a repo counts if its latest row that names the tool is recent enough. Such
    a row is the latest one until the repo's next, and recent for a window's length, so it
    adds one on its day and takes it off on the earlier of two days. Running sums over these
    changes give all days and windows together, without a row per day that a repo counts."""
    rows = _between(signals, start - dt.timedelta(days=max(windows)), end)
    named = rows.select("repo_name", "scraped_date", F.explode("tools").alias("tool")).where("tool IS NOT NULL").distinct()
    following = F.lead("scraped_date").over(Window.partitionBy("tool", "repo_name").orderBy("scraped_date"))
    spans = named.withColumn("following", following).withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
    until = F.least("following", F.expr("date_add(scraped_date, window_days + 1)"))
    changes = F.array(F.struct(F.col("scraped_date").alias("day"), F.lit(1).alias("n")), F.struct(until.alias("day"), F.lit(-1).alias("n")))
    daily = spans.select("tool", "window_days", F.explode(changes).alias("change")).groupBy("tool", "window_days", "change.day").agg(F.sum("change.n").alias("n"))
    days = Window.partitionBy("tool", "window_days").orderBy("day")
    level = daily.withColumn("repos", F.sum("n").over(days)).withColumn("next", F.lead("day").over(days))
    first, last = F.greatest("day", F.lit(start)), F.least(F.date_sub("next", 1), F.lit(end))
    kept = level.where((F.col("repos") > 0) & (first <= last))
    return kept.select(F.explode(F.sequence(first, last)).alias("as_of"), "window_days", "tool", "repos")


def cheapest_periods(mentions: np.ndarray, rows: np.ndarray, penalty: float) -> list[int]:
    """Where to begin each period so that the total cost is least.

    A period costs ``penalty``, less its mentions times the logarithm of their share in its
    rows. The best division up to a day follows from those up to all earlier days."""
    m, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (mentions, rows))
    cost, begins = np.zeros(len(m)), np.zeros(len(m), int)
    for end in range(1, len(m)):
        own, size = m[end] - m[:end], n[end] - n[:end]
        gain = own * np.log(np.where(own > 0, own / size, 1))
        total = cost[:end] + penalty - gain
        begins[end] = total.argmin()
        cost[end] = total[begins[end]]
    found, end = [], len(m) - 1
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def tool_phases(signals: DataFrame, start: dt.date, end: dt.date, penalty: float = 10.0) -> DataFrame:
    """Divide each tool's history into periods of steady popularity.

    Days without any row are left out. A row names a tool once, however often it repeats it.
    Returns per tool and period its first and last day, the ``mentions``, all ``signal_rows`` of
    the period and their ``rate``. A larger ``penalty`` gives fewer periods. Counts per day reach
    the tasks that divide them, so a task holds a row per day of a tool at most."""
    rows = _between(signals, start, end)
    daily = sorted(map(tuple, rows.groupBy("scraped_date").count().collect()))
    days, sizes = [d for d, _ in daily], np.array([n for _, n in daily], np.int64)
    place = {day: number for number, day in enumerate(days)}

    def divide(key, group):
        mentions = np.zeros(len(days), np.int64)
        mentions[[place[d] for d in group["scraped_date"].to_pylist()]] = group["n"].to_numpy()
        begins = cheapest_periods(mentions, sizes, penalty)
        ends = [*begins[1:], len(days)]
        m, n = (np.add.reduceat(x, begins) for x in (mentions, sizes))
        return pa.table(
            {
                "tool": pa.repeat(key[0], len(begins)),
                "start_date": pa.array([days[b] for b in begins], pa.date32()),
                "end_date": pa.array([days[e - 1] for e in ends], pa.date32()),
                "mentions": m,
                "signal_rows": n,
                "rate": m / n,
            }
        )

    named = rows.select("scraped_date", F.explode(F.array_distinct("tools")).alias("tool")).where("tool IS NOT NULL")
    counts = named.groupBy("tool", "scraped_date").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("tool").applyInArrow(divide, "tool string, start_date date, end_date date, mentions bigint, signal_rows bigint, rate double")
