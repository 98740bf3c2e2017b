"""Momentum against a plain-Python brute force on generated signal tables, and
its invariants: trailing counts are ordered, scores are bounded, the category
roll-up conserves appearances, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendscope.operators import momentum as mom
from trendscope.schemas import SIGNAL_SCHEMA

AS_OF = dt.date(2026, 3, 31)
WINDOW = 45

tools = st.sampled_from(["spark", "Spark", "sql", "go", "rust", "é-tool", ""])
rows = st.lists(
    st.tuples(
        st.integers(min_value=-WINDOW - 10, max_value=3),
        st.one_of(st.none(), st.lists(tools, max_size=4)),
        st.sampled_from(["Data", "AI/ML", "Web", None]),
        st.sampled_from(["emerging", "growing", "mainstream", "declining", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=5000)),
    ),
    max_size=40,
)


def half_up(value: float, places: int) -> float:
    return float(Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def brute_force(signal_rows):
    """Tool momentum computed directly from its definition."""
    lower = AS_OF - dt.timedelta(days=WINDOW)
    groups = defaultdict(list)
    for day, tool_list, category, maturity, stars in signal_rows:
        if day >= lower:
            for tool in tool_list or []:
                groups[(tool, category)].append((day, maturity, stars))
    out = {}
    for key, mentions in groups.items():
        tiers = Counter(m for _, m, _ in mentions if m is not None)
        maturity = min(tiers, key=lambda t: (-tiers[t], t)) if tiers else None
        starred = [s for _, _, s in mentions if s is not None]
        avg = half_up(sum(starred) / len(starred), 1) if starred else None
        last_7 = sum(1 for d, _, _ in mentions if d >= AS_OF - dt.timedelta(days=7))
        last_30 = sum(1 for d, _, _ in mentions if d >= AS_OF - dt.timedelta(days=30))
        score = half_up(last_7 * 43 / 10.0 / last_30 * 100, 0) / 100 if last_30 else None
        out[key] = (maturity, len(mentions), avg, last_7, last_30, score)
    return out


def frame(spark, generated):
    data = [
        (AS_OF + dt.timedelta(days=offset), f"r/{i}", stars, None, category, tool_list, maturity, 0.5, "u")
        for i, (offset, tool_list, category, maturity, stars) in enumerate(generated)
    ]
    plain = [(AS_OF + dt.timedelta(days=g[0]), *g[1:]) for g in generated]
    return spark.createDataFrame(data, SIGNAL_SCHEMA), plain


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_matches_brute_force(spark, generated):
    signals, plain = frame(spark, generated)
    got = {
        (r.tool, r.category): (r.maturity, r.appearances, r.avg_daily_stars, r.last_7d, r.last_30d, r.momentum_score)
        for r in mom.tool_momentum(signals, AS_OF, WINDOW).collect()
    }
    assert got == brute_force(plain)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_invariants(spark, generated):
    signals, _ = frame(spark, generated)
    scores = mom.tool_momentum(signals, AS_OF, WINDOW)
    rows_ = scores.collect()
    for r in rows_:
        assert r.last_7d <= r.last_30d <= r.appearances
        assert r.momentum_score is None or 0.0 <= r.momentum_score <= 4.3
    rolled = mom.category_momentum(scores).collect()
    kept = sum(r.appearances for r in rows_ if r.category is not None and r.maturity is not None)
    assert sum(r.appearances for r in rolled) == kept
    again = sorted(map(tuple, mom.tool_momentum(signals.repartition(5), AS_OF, WINDOW).collect()), key=repr)
    assert again == sorted(map(tuple, rows_), key=repr)
