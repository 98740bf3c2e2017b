"""Streaks, reach, phases, stacks and carried details against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np

from trendscope.operators import history, momentum, trends
from trendscope.plans import tool_counts
from trendscope.schemas import SIGNAL_SCHEMA

START = dt.date(2025, 11, 1)


def signals(spark, seed, rows=400, days=25):
    """Made-up signal rows, with repeated rows and names, missing values and days without rows."""
    chance = random.Random(seed)
    collected = [START + dt.timedelta(days=d) for d in range(days) if chance.random() < 0.8]
    found = []
    for _ in range(rows):
        tools = chance.choice([None, [], chance.choices(["Go", "go", "rust", "zig", None, "é"], k=chance.randint(1, 4))])
        day = chance.choice([*collected, None]) if chance.random() < 0.05 else chance.choice(collected)
        found.append((day, f"acme/{chance.randint(1, 30)}", chance.randint(0, 9), None, chance.choice(["Data", None]), tools, chance.choice(["growing", "emerging", None]), 0.5, "u"))
    return spark.createDataFrame(found + found[:20], SIGNAL_SCHEMA), found + found[:20]


def test_listing_streaks(spark):
    frame, rows = signals(spark, 1, rows=150)
    end = START + dt.timedelta(days=22)
    listed = {(r[1], r[0]) for r in rows if r[0] and r[0] <= end}
    days = sorted({d for _, d in listed})
    want = []
    for repo in {r for r, _ in listed}:
        run = []
        for day in [*days, None]:
            if (repo, day) in listed:
                run.append(day)
            elif run:
                want.append((repo, run[0], run[-1], len(run)))
                run = []
    assert sorted(map(tuple, history.listing_streaks(frame, START, end).collect())) == sorted(want)


def test_tool_reach(spark):
    frame, rows = signals(spark, 2)
    first, last, windows = START + dt.timedelta(days=8), START + dt.timedelta(days=30), (0, 3, 7)
    want = {}
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        for window in windows:
            repos = defaultdict(set)
            for row in rows:
                if row[0] and day - dt.timedelta(days=window) <= row[0] <= day:
                    for tool in row[5] or []:
                        repos[tool].add(row[1])
            want |= {(day, window, tool): len(own) for tool, own in repos.items() if tool is not None}
    found = history.tool_reach(frame, first, last, windows).collect()
    assert {tuple(r)[:3]: r.repos for r in found} == want and len(found) == len(want)


def cost(mentions, rows, begins, penalty):
    total = 0.0
    for a, b in zip(begins, [*begins[1:], len(rows)]):
        m, n = sum(mentions[a:b]), sum(rows[a:b])
        total += penalty - (m * math.log(m / n) if m else 0)
    return total


def test_periods_cost_no_more_than_any_division():
    chance = random.Random(3)
    for _ in range(60):
        rows = [chance.randint(1, 40) for _ in range(9)]
        mentions = [chance.randint(0, n) if chance.random() < 0.7 else 0 for n in rows]
        divisions = ([0, *(i for i in range(1, 9) if mask >> i & 1)] for mask in range(0, 512, 2))
        best = min(cost(mentions, rows, d, 2.0) for d in divisions)
        assert abs(cost(mentions, rows, history.cheapest_periods(np.array(mentions), np.array(rows), 2.0), 2.0) - best) < 1e-9


def test_tool_phases(spark):
    frame, rows = signals(spark, 4)
    end = START + dt.timedelta(days=24)
    dated = [r for r in rows if r[0]]
    phases = history.tool_phases(frame, START, end, penalty=1.0).collect()
    by_tool = defaultdict(list)
    for p in phases:
        own = [r for r in dated if p.start_date <= r[0] <= p.end_date]
        assert (p.signal_rows, p.mentions) == (len(own), sum(p.tool in (r[5] or []) for r in own)) and p.rate == p.mentions / p.signal_rows
        by_tool[p.tool].append(p)
    assert set(by_tool) == {t for r in dated for t in r[5] or [] if t is not None}
    assert all(sum(p.signal_rows for p in own) == len(dated) for own in by_tool.values())
    assert history.tool_phases(frame.limit(0), START, end).count() == 0


def test_tool_stacks(spark):
    chance = random.Random(5)
    tools = [f"t{i:02}" for i in range(40)]
    pairs = [(a, b, 1, 2, chance.choice([0.1, 0.2, 0.5])) for a in tools for b in tools if a < b and chance.random() < 0.06]
    best = {}
    for a, b, _, _, overlap in pairs:
        for tool, other in ((a, b), (b, a)):
            best[tool] = min(best.get(tool, (0, "~")), (-overlap, other))
    stacks = {t: {t} for t in best}
    for tool, (_, other) in best.items():
        joined = stacks[tool] | stacks[other]
        for member in joined:
            stacks[member] = joined
    want = sorted((t, other, -less, min(stacks[t]), len(stacks[t])) for t, (less, other) in best.items())
    frame = spark.createDataFrame(pairs, "tool_a string, tool_b string, repos long, either long, overlap double")
    assert sorted(map(tuple, trends.tool_stacks(frame).collect())) == want
    assert trends.tool_stacks(frame.limit(0)).count() == 0


def test_counts_stay_equal_to_counting_anew(spark, tmp_path):
    frame, _ = signals(spark, 6)
    table, counts = str(tmp_path / "signals"), str(tmp_path / "counts")
    frame.write.partitionBy("scraped_date").parquet(table)
    tool_counts.update_tool_counts(spark, table, counts)
    days = [r[0] for r in frame.where("scraped_date IS NOT NULL").select("scraped_date").distinct().orderBy("scraped_date").limit(3).collect()]
    # One day changes, one is emptied, and one changes unnoticed, so its counts must not be read anew.
    from trendscope.sources import signals as sig

    changed = frame.where(frame.scraped_date == days[0]).limit(2).union(frame.where(frame.scraped_date == days[2]).limit(1))
    sig.replace_days(changed, table, days)
    before = momentum.daily_tool_counts(frame).where(f"scraped_date = '{days[2]}'").count()
    tool_counts.update_tool_counts(spark, table, counts, days[:2])
    stored = tool_counts.read_tool_counts(spark, counts)
    assert stored.where(f"scraped_date = '{days[2]}'").count() == before and stored.where(f"scraped_date = '{days[1]}'").isEmpty()
    tool_counts.update_tool_counts(spark, table, counts, days[2:])
    now = sig.read_signals(spark, table)
    assert stored.sparkSession.read.parquet(counts).count() == momentum.daily_tool_counts(now).count()
    for as_of in (days[2], START + dt.timedelta(days=24)):
        direct, derived = momentum.tool_momentum(now, as_of, 10), momentum.momentum_from_counts(tool_counts.read_tool_counts(spark, counts), as_of, 10)
        assert sorted(map(str, direct.collect())) == sorted(map(str, derived.collect()))
