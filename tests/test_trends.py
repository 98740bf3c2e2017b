"""Tool names, labelling requests and staged answers on small made-up rows."""

from __future__ import annotations

import json
from collections import Counter

from trendscope import jobs
from trendscope.operators import trends
from trendscope.schemas import CATEGORIES, MATURITY_TIERS


def _signals(spark, arrays):
    rows = [(f"a/{i}", tools) for i, tools in enumerate(arrays)]
    return spark.createDataFrame(rows, "repo_name string, tools array<string>")


def test_tools_get_their_most_frequent_spelling(spark):
    arrays = [["React", None, "react "], ["React"], ["Café", "CAFÉ"], ["a b", "ab", "a-b"], [], None, ["React"]]
    signals = _signals(spark, arrays)
    once = trends.unify_tool_names(signals, trends.tool_spellings(signals))
    want = [["React", None, "React"], ["React"], ["CAFÉ", "CAFÉ"], ["a b", "ab", "a-b"], [], None, ["React"]]
    assert [r.tools for r in once.orderBy("repo_name").collect()] == want
    twice = trends.unify_tool_names(once, trends.tool_spellings(once))
    assert [r.tools for r in twice.orderBy("repo_name").collect()] == want


def test_unified_table_keeps_every_other_column(spark, odd):
    def others(df):
        return Counter(map(str, df.drop("tools").collect()))

    assert others(jobs.unify_tool_names(spark, odd)) == others(jobs.read_signals(spark, odd))


def test_requests_cover_every_pending_record(spark, odd):
    requests = jobs.labelling_requests(spark, odd).collect()
    pending = jobs.pending_days(spark, odd)
    records = jobs.render_prompts(spark, odd).join(pending, "scraped_date", "left_semi")
    assert {r.prompt: r.n_records for r in requests} == Counter(r.prompt for r in records.collect())
    schema = json.loads(requests[0].answer_schema)["properties"]
    assert (schema["category"]["enum"], schema["maturity"]["enum"]) == (CATEGORIES, MATURITY_TIERS)
