"""Forecasts of mention shares: shares by hand, no view of the future, less error than repeating the last share."""

from __future__ import annotations

import datetime as dt
import random

from trendscope.operators.forecast import forecast_mentions
from trendscope.schemas import SIGNAL_SCHEMA

START = dt.date(2025, 9, 1)
ORIGINS = [START + dt.timedelta(days=d) for d in (5, 40, 47)]


def signals(spark, until=None):
    """Made-up mentions of thirty tools with steady shares, few a day, and some odd rows."""
    chance, rows = random.Random(3), []
    for day in range(60):
        date = START + dt.timedelta(days=day)
        for tool in chance.choices(range(30), weights=range(1, 31), k=12):
            if until is None or date <= until:
                rows.append((date, "acme/x", 1, None, None, [f"t{tool}", None], None, None, ""))
    rows += [(None, "acme/x", 1, None, None, ["undated"], None, None, ""), (START, "acme/x", 1, None, None, None, None, None, "")]
    return spark.createDataFrame(rows, SIGNAL_SCHEMA), rows


def share(rows, tool, first, last):
    named = [t for r in rows if r[0] and first <= r[0] <= last for t in r[5] or [] if t]
    return named.count(tool) / len(named) if named else 0.0


def test_forecasts(spark):
    frame, rows = signals(spark)
    found = forecast_mentions(frame, ORIGINS).collect()
    missed = repeated = 0.0
    for row in found:
        assert abs(row.last_share - share(rows, row.tool, row.as_of - dt.timedelta(days=7), row.as_of)) < 1e-12
        coming = share(rows, row.tool, row.as_of + dt.timedelta(days=1), row.as_of + dt.timedelta(days=8))
        missed += abs(row.forecast - coming)
        repeated += abs(row.last_share - coming)
    assert missed < repeated
    for day in ORIGINS:
        tools = {t for r in rows if r[0] and r[0] <= day for t in r[5] or [] if t}
        own = [r for r in found if r.as_of == day]
        assert {r.tool for r in own} == tools and len(own) == len(tools)
        assert min(r.forecast for r in own) >= 0 and sum(r.forecast for r in own) <= 1


def test_later_rows_change_nothing(spark):
    day = ORIGINS[1]
    both = [forecast_mentions(signals(spark, until)[0], ORIGINS).where(f"as_of <= '{day}'") for until in (None, day)]
    whole, cut = ({(r.as_of, r.tool): r.forecast for r in f.collect()} for f in both)
    assert whole.keys() == cut.keys() and all(abs(whole[k] - cut[k]) < 1e-12 for k in whole)


def test_no_signals(spark):
    assert forecast_mentions(spark.createDataFrame([], SIGNAL_SCHEMA), ORIGINS).count() == 0
