"""Recompute every dashboard view for a report day in one job.

Momentum is computed once and written, and every view is derived from that
stored result, so the signal table is scanned and aggregated a single time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..operators import momentum as mom
from ..operators import views
from ..sources import signals as sig

VIEW_NAMES = [
    "rank_momentum",
    "category_momentum",
    "rising_tools",
    "radar_grid",
    "radar_extent",
    "active_categories",
    "date_bounds",
    "tool_daily_series",
]


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_dashboard(
    spark: SparkSession,
    signals: DataFrame,
    out_path: str,
    as_of,
    window: int = 90,
    min_momentum: float = 0.0,
    top_n: int = 20,
    concurrent_jobs: int = 4,
) -> dict[str, DataFrame]:
    """Write all views below ``out_path`` (one folder per view) and return them read back.

    Momentum and its category roll-up are stored first; the other views only
    read those (or the signal table) and are written as concurrent Spark jobs,
    at most ``concurrent_jobs`` at a time.
    """
    momentum = _store(mom.tool_momentum(signals, as_of, window), f"{out_path}/tool_momentum")
    categories = _store(mom.category_momentum(momentum), f"{out_path}/category_momentum")
    views_to_write = {
        "rank_momentum": lambda: mom.rank_momentum(momentum),
        "rising_tools": lambda: views.rising_tools(momentum, min_momentum, top_n),
        "radar_grid": lambda: views.radar_grid(categories, min_momentum),
        "radar_extent": lambda: views.radar_extent(categories, min_momentum),
        "active_categories": lambda: views.active_categories(momentum),
        "date_bounds": lambda: sig.date_bounds(signals),
        "tool_daily_series": lambda: mom.tool_daily_series(signals, as_of, window),
    }
    with ThreadPoolExecutor(max_workers=max(1, int(concurrent_jobs))) as pool:
        futures = {
            name: pool.submit(lambda n=name, build=build: _store(build(), f"{out_path}/{n}"))
            for name, build in views_to_write.items()
        }
        written = {name: future.result() for name, future in futures.items()}
    return {"category_momentum": categories, **written}
