"""Plan checks: pushdown and partition pruning, no Python outside the two
operators that need it, no pair-producing joins, and bounded top-k plans."""

from __future__ import annotations

import datetime as dt

import pytest

from trendscope import jobs
from trendscope.operators import momentum as mom
from trendscope.sources import signals as sig
from trendscope.tables import table_path

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

PURE_JOBS = [
    "tool_momentum",
    "rank_momentum",
    "category_momentum",
    "tool_daily_series",
    "daily_appearances",
    "rising_tools",
    "category_drilldown",
    "drilldown_with_series",
    "radar_grid",
    "radar_extent",
    "momentum_by_day",
    "category_momentum_by_day",
    "momentum_by_window",
    "duplicate_signal_keys",
    "read_snapshots",
    "conform_raw",
    "validate_signals",
    "render_prompts",
    "extract_search_results",
    "decode_readmes",
    "extract_topics",
    "fetch_failures",
    "recent_top_starred",
    "pending_days",
    "enrichment_report",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_and_no_pair_joins(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_JOINS), name


def test_listing_pages_are_parsed_once(spark, sf0001):
    from trendscope.sources import captures as cap
    from trendscope.tables import read_table

    responses = cap.latest_responses(read_table(spark, sf0001, "captures"))
    assert plan_text(cap.parse_listing_pages(responses)).count("MapInPandas") == 1
    # the staged cards are read back, so positions never re-run the parser
    assert "MapInPandas" not in plan_text(cap.listing_cards(responses))


def test_window_filter_prunes_day_partitions(spark, sf0001, tmp_path):
    path = str(tmp_path / "signals")
    source = sig.read_signals(spark, table_path(sf0001, "signals"))
    source.write.partitionBy("scraped_date").parquet(path)
    df = mom.tool_momentum(sig.read_signals(spark, path), dt.date(2026, 1, 6), 90)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(scraped_date" in plan
    assert "(scraped_date#" in plan and ">= 2025-10-08" in plan
    assert "ReadSchema: struct<stars_today:int,category:string,tools:array<string>,maturity:string>" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.tool_momentum(spark, sf0001))
    assert "PushedFilters: [IsNotNull(scraped_date), GreaterThanOrEqual(scraped_date,2025-10-08)" in plan
    assert "repo_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_plans_stay_bounded(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(jobs.rising_tools(spark, sf0001))
    assert "WindowGroupLimit" in plan_text(jobs.recent_top_starred(spark, sf0001))


def test_momentum_aggregates_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.tool_momentum(spark, sf0001))
    assert "partial_sum" in plan


def test_tool_pairs_are_counted_without_their_repos(spark, sf0001):
    """Tasks add up pairs of tools, which are few, not the pairs of every repo."""
    plan = plan_text(jobs.tool_pairs(spark, sf0001))
    keys = [line.split("keys=[", 1)[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
    assert keys and not any("repo_name" in k and "pair" in k for k in keys)
