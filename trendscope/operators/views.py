"""Dashboard views derived from one momentum result.

Each view takes the momentum (or category roll-up) DataFrame, so a caller can
``persist`` it once and derive every view from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import MATURITY_TIERS
from .momentum import MOMENTUM_COLUMNS, momentum_order
from .ranking import rank_rows


def filter_momentum(momentum: DataFrame, min_momentum: float = 0.0) -> DataFrame:
    """Rows scoring at least ``min_momentum``; NULL scores are dropped."""
    return momentum.where(F.col("momentum_score") >= F.lit(float(min_momentum)))


def rising_tools(momentum: DataFrame, min_momentum: float = 0.0, top_n: int = 20) -> DataFrame:
    """The ``top_n`` best-scoring (tool, category) rows at or above the threshold.

    ``orderBy + limit`` plans as a top-k (TakeOrderedAndProject): each task keeps
    at most ``top_n`` rows, so only ``top_n`` rows per task are shuffled and the
    final ranking window sees at most ``top_n`` rows.
    """
    top = filter_momentum(momentum, min_momentum).orderBy(*momentum_order()).limit(int(top_n))
    rank = F.row_number().over(Window.orderBy(*momentum_order()))
    return top.select(*MOMENTUM_COLUMNS, rank.cast("int").alias("rank"))


def category_drilldown(momentum: DataFrame, category: str) -> DataFrame:
    """One category's tools ranked by score (NULLs last), appearances, then tool.

    No threshold is applied and NULL scores are kept.
    """
    rows = momentum.where(F.col("category") == F.lit(category))
    ranked = rank_rows(rows, momentum_order(include_category=False))
    return ranked.select(
        "rank",
        "tool",
        "maturity",
        "momentum_score",
        "appearances",
        "last_7d",
        "last_30d",
        "avg_daily_stars",
    )


def drilldown_with_series(drilldown: DataFrame, daily_series: DataFrame) -> DataFrame:
    """Each drill-down tool's daily mention series (across all categories) with its rank."""
    ranks = drilldown.select(F.col("tool").alias("_tool"), "rank")
    joined = daily_series.join(ranks, daily_series["tool"].eqNullSafe(ranks["_tool"]))
    return joined.select("tool", "scraped_date", "appearances", "rank")


def active_categories(momentum: DataFrame) -> DataFrame:
    """Distinct non-NULL categories of a result with their 0-based sorted position."""
    cats = momentum.where(F.col("category").isNotNull()).select("category").distinct()
    ranked = rank_rows(cats, [F.col("category").asc()], "pos")
    return ranked.select("category", (F.col("pos") - 1).cast("int").alias("pos"))


def _surviving(categories: DataFrame, min_momentum: float) -> DataFrame:
    return categories.where(
        F.col("momentum_score").isNotNull() & (F.col("momentum_score") >= F.lit(float(min_momentum)))
    )


def radar_grid(categories: DataFrame, min_momentum: float = 0.0) -> DataFrame:
    """Dense maturity x category grid of category momentum, gaps filled with 0.0.

    The axes come from the rows that pass the threshold: a category or tier with
    no surviving row is absent. The scores are first gathered by category; the
    window that numbers the categories and collects the surviving tiers then sees
    one row per category label.
    """
    order = F.array(*[F.lit(t) for t in MATURITY_TIERS])
    alive = _surviving(categories, min_momentum).where(F.col("category").isNotNull())
    known = F.when(F.col("maturity").isin(MATURITY_TIERS), F.struct("maturity", "momentum_score"))
    by_category = alive.groupBy("category").agg(F.map_from_entries(F.collect_list(known)).alias("scores"))
    everywhere = F.collect_list(F.map_keys("scores")).over(Window.partitionBy())
    cells = by_category.select(
        "category",
        "scores",
        (F.row_number().over(Window.orderBy("category")) - 1).alias("category_pos"),
        F.array_distinct(F.flatten(everywhere)).alias("tiers"),
    ).withColumn("maturity", F.explode("tiers"))
    return cells.select(
        "maturity",
        "category",
        F.coalesce(F.try_element_at("scores", F.col("maturity")), F.lit(0.0)).alias("momentum_score"),
        F.col("category_pos").cast("int").alias("category_pos"),
        (F.array_position(order, F.col("maturity")) - 1).cast("int").alias("tier_pos"),
    )


def radar_extent(categories: DataFrame, min_momentum: float = 0.0) -> DataFrame:
    """Radial scale: max(best surviving score, 1.0) + 0.5, rounded half to even to
    1 decimal. No row when nothing survives."""
    best = _surviving(categories, min_momentum).agg(F.max("momentum_score").alias("m"))
    return best.where(F.col("m").isNotNull()).select(
        F.bround(F.greatest(F.col("m"), F.lit(1.0)) + F.lit(0.5), 1).alias("extent")
    )
