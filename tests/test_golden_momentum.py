"""Hand-computed momentum cases over a small signal table built here."""

from __future__ import annotations

import datetime as dt

import pytest

from trendscope.operators import momentum as mom
from trendscope.operators import views
from trendscope.schemas import SIGNAL_SCHEMA
from trendscope.sources import signals as sig

AS_OF = dt.date(2026, 3, 31)
D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (D("2026-03-31"), "r1", 100, "Go", "Data", ["spark", "sql"], "growing", 0.9, ""),
        (D("2026-03-24"), "r2", 50, "Go", "Data", ["spark"], "growing", 0.9, ""),
        (D("2026-03-23"), "r3", 25, "Go", "Data", ["spark"], "mainstream", 0.9, ""),
        (D("2026-03-01"), "r4", 10, "Go", "Data", ["spark", "sql"], "emerging", 0.9, ""),
        (D("2026-02-28"), "r5", 7, "Go", "Data", ["hive"], "declining", 0.9, ""),
        (D("2025-12-31"), "r6", 8, "Go", "Data", ["hive"], "declining", 0.9, ""),
        (D("2025-12-30"), "r7", 999, "Go", "Data", ["hive"], "declining", 0.9, ""),
        (D("2026-03-30"), "r8", 40, "Go", "AI/ML", ["spark", "spark"], "emerging", 0.9, ""),
        (D("2026-03-10"), "r9", 30, "Go", "AI/ML", ["Spark"], "emerging", 0.9, ""),
        (D("2026-04-01"), "r10", 5, "Go", "Web", ["vue"], "mainstream", 0.9, ""),
        (D("2026-03-29"), "r11", 60, "Go", "Web", [], "growing", 0.9, ""),
    ]
    return spark.createDataFrame(rows, SIGNAL_SCHEMA)


def test_tool_momentum_in_rank_order(golden):
    ranked = mom.rank_momentum(mom.tool_momentum(golden, AS_OF, 90)).orderBy("rank").collect()
    got = [
        (r.tool, r.category, r.maturity, r.appearances, r.avg_daily_stars, r.last_7d, r.last_30d, r.momentum_score)
        for r in ranked
    ]
    assert got == [
        ("spark", "AI/ML", "emerging", 2, 40.0, 2, 2, 4.3),
        ("vue", "Web", "mainstream", 1, 5.0, 1, 1, 4.3),
        ("spark", "Data", "growing", 4, 46.3, 2, 4, 2.15),
        ("sql", "Data", "emerging", 2, 55.0, 1, 2, 2.15),
        ("Spark", "AI/ML", "emerging", 1, 30.0, 0, 1, 0.0),
        ("hive", "Data", "declining", 2, 7.5, 0, 0, None),
    ]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]


def test_category_rollup(golden):
    cats = mom.category_momentum(mom.tool_momentum(golden, AS_OF, 90))
    got = sorted(tuple(r) for r in cats.collect())
    assert got == sorted(
        [
            ("AI/ML", "emerging", 2.15, 2, 3),
            ("Data", "declining", None, 1, 2),
            ("Data", "emerging", 2.15, 1, 2),
            ("Data", "growing", 2.15, 1, 4),
            ("Web", "mainstream", 4.3, 1, 1),
        ],
        key=lambda t: tuple("" if v is None else str(v) for v in t),
    )


def test_short_window_scores_max(golden):
    rows = mom.tool_momentum(golden, AS_OF, 7).collect()
    assert len(rows) == 4
    assert {r.momentum_score for r in rows} == {4.3}


def test_daily_appearances_ignores_category(golden):
    got = sorted((r.scraped_date, r.appearances) for r in mom.daily_appearances(golden, "spark", AS_OF, 90).collect())
    assert got == [
        (D("2026-03-01"), 1),
        (D("2026-03-23"), 1),
        (D("2026-03-24"), 1),
        (D("2026-03-30"), 2),
        (D("2026-03-31"), 1),
    ]


def test_bounds_and_count(golden):
    bounds = sig.date_bounds(golden).collect()[0]
    assert (bounds.min_date, bounds.max_date) == (D("2025-12-30"), D("2026-04-01"))
    assert sig.signal_count(golden).collect()[0].n_rows == 11


def test_radar(golden):
    cats = mom.category_momentum(mom.tool_momentum(golden, AS_OF, 90))
    grid = views.radar_grid(cats, 0.0).collect()
    assert len(grid) == 9
    assert sum(1 for r in grid if r.momentum_score == 0.0) == 5
    assert {r.maturity for r in grid} == {"emerging", "growing", "mainstream"}
    assert views.radar_extent(cats, 0.0).collect()[0].extent == 4.8
    assert views.radar_extent(cats, 9.0).count() == 0


@pytest.mark.parametrize("a,b,score", [(3, 4, 3.23), (11, 20, 2.36), (27, 36, 3.22), (0, 5, 0.0)])
def test_score_rounding(spark, a, b, score):
    from pyspark.sql import functions as F

    from trendscope.functions.scores import momentum_score

    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(momentum_score(F.col("a"), F.col("b"))).collect()[0][0] == score


def test_half_even_mean(spark):
    from pyspark.sql import functions as F

    from trendscope.functions.scores import half_even_mean_of_cents

    df = spark.createDataFrame([(5, 2), (7, 2), (1, 3), (2, 3), (10, 4)], "c long, n long")
    got = [r[0] for r in df.select(half_even_mean_of_cents(F.col("c"), F.col("n"))).collect()]
    assert got == [0.02, 0.04, 0.0, 0.01, 0.02]
