"""Record conformance, answer validation, prompts and tool fallback: DuckDB SQL over
the test tables, plus hand-written cases (all inputs below are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from trendscope import jobs
from trendscope.operators import enrich
from trendscope.sources import snapshot_files as snap

DAY = dt.date(2026, 1, 2)


def test_rejects_are_the_rejected_rows(spark, odd):
    checked = jobs.validate_signals(spark, odd)
    rejected = {(r.scraped_date, r.repo_name) for r in checked.where("reason IS NOT NULL").collect()}
    quarantined = jobs.response_rejects(spark, odd).collect()
    assert {(r.scraped_date, r.repo_name) for r in quarantined} == rejected
    assert all(r.reason for r in quarantined)

    conformed = jobs.conform_raw(spark, odd)
    bad = {(r.path, r.position) for r in conformed.where("error IS NOT NULL").collect()}
    raw = jobs.raw_rejects(spark, odd).collect()
    assert {(r.path, r.position) for r in raw} == bad
    assert all(r.reason and json.loads(r.record) is not None for r in raw)


GOOD = {"tools": ["spark"], "category": "Data", "maturity": "growing", "confidence": 0.7, "use_case": "etl"}

ANSWER_CASES = [
    ("accepted", json.dumps(GOOD), None, True),
    ("tools absent", json.dumps({k: v for k, v in GOOD.items() if k != "tools"}), None, True),
    ("confidence 0", json.dumps({**GOOD, "confidence": 0}), None, True),
    ("confidence 1", json.dumps({**GOOD, "confidence": 1}), None, True),
    ("confidence as text", json.dumps({**GOOD, "confidence": "0.5"}), None, True),
    ("extra field", json.dumps({**GOOD, "notes": "x"}), None, True),
    ("lower-case category", json.dumps({**GOOD, "category": "data"}), None, False),
    ("unknown maturity", json.dumps({**GOOD, "maturity": "stable"}), None, False),
    ("confidence above 1", json.dumps({**GOOD, "confidence": 1.01}), None, False),
    ("confidence not a number", json.dumps({**GOOD, "confidence": "high"}), None, False),
    ("confidence boolean", json.dumps({**GOOD, "confidence": True}), None, False),
    ("use_case absent", json.dumps({k: v for k, v in GOOD.items() if k != "use_case"}), None, False),
    ("category absent", json.dumps({k: v for k, v in GOOD.items() if k != "category"}), None, False),
    ("use_case a number", json.dumps({**GOOD, "use_case": 3}), None, False),
    ("tools null", json.dumps({**GOOD, "tools": None}), None, False),
    ("tools with a number", json.dumps({**GOOD, "tools": ["a", 1]}), None, False),
    ("fenced", "```json\n" + json.dumps(GOOD) + "\n```", None, False),
    ("truncated", json.dumps(GOOD)[:20], None, False),
    ("an array", json.dumps([GOOD]), None, False),
    ("call raised", None, "TimeoutError: model did not answer", False),
]


def test_validate_responses_cases(spark):
    rows = [(name, response, error) for name, response, error, _ in ANSWER_CASES]
    answers = spark.createDataFrame(rows, "case string, response string, error string")
    got = {r.case: r for r in enrich.validate_responses(answers).collect()}
    for name, _, _, accepted in ANSWER_CASES:
        row = got[name]
        assert (row.reason is None) == accepted, name
        if accepted:
            assert row.category == "Data" and row.maturity == "growing" and row.use_case == "etl"
        else:
            assert row.tools is None and row.category is None and row.confidence is None
    assert got["tools absent"].tools == []
    assert got["confidence as text"].confidence == 0.5
    assert got["accepted"].tools == ["spark"]


RECORD = {
    "repo_name": "acme/widget",
    "description": "d",
    "language": "Go",
    "stars_today": 5,
    "stars_total": 100,
    "topics": ["a"],
    "url": "https://code.example/acme/widget",
    "readme_snippet": "hi",
}

RECORD_CASES = [
    ("whole record", RECORD, True),
    ("stars as text", {**RECORD, "stars_today": "12"}, True),
    ("stars as whole float", {**RECORD, "stars_today": 12.0}, True),
    ("stars absent", {k: v for k, v in RECORD.items() if k != "stars_today"}, True),
    ("total null", {**RECORD, "stars_total": None}, True),
    ("optional fields null", {**RECORD, "description": None, "language": None, "url": None}, True),
    ("empty name", {**RECORD, "repo_name": ""}, True),
    ("only a name", {"repo_name": "acme/bare"}, True),
    ("stars fractional", {**RECORD, "stars_today": 12.5}, False),
    ("stars null", {**RECORD, "stars_today": None}, False),
    ("stars not numeric", {**RECORD, "stars_today": "many"}, False),
    ("name a number", {**RECORD, "repo_name": 7}, False),
    ("name absent", {k: v for k, v in RECORD.items() if k != "repo_name"}, False),
    ("topics null", {**RECORD, "topics": None}, False),
    ("readme null", {**RECORD, "readme_snippet": None}, False),
    ("description a number", {**RECORD, "description": 3}, False),
    ("not an object", "acme/widget", False),
]


def test_conform_records_cases(spark):
    body = json.dumps([record for _, record, _ in RECORD_CASES])
    files = spark.createDataFrame(
        [(1, f"raw/{DAY.isoformat()}.json", dt.datetime(2026, 1, 2, 1, 0), body)],
        "file_id bigint, path string, modified_at timestamp, body string",
    )
    got = {r.position: r for r in enrich.conform_raw(snap.latest_files(files)).collect()}
    assert len(got) == len(RECORD_CASES)
    for position, (name, _, accepted) in enumerate(RECORD_CASES):
        row = got[position]
        assert (row.error is None) == accepted, name
        assert row.scraped_date == DAY
    by_name = {name: got[i] for i, (name, _, _) in enumerate(RECORD_CASES)}
    assert by_name["stars as text"].stars_today == 12
    assert by_name["stars as whole float"].stars_today == 12
    assert by_name["stars absent"].stars_today == 0
    assert by_name["total null"].stars_total is None
    bare = by_name["only a name"]
    assert (bare.topics, bare.readme_snippet, bare.stars_today, bare.stars_total) == ([], "", 0, None)
    assert by_name["stars null"].repo_name is None


FALLBACK_CASES = [
    (["x"], "Go", ["a"], "acme/widget", ["x"]),
    ([], "Go", ["a"], "acme/widget", ["Go"]),
    ([], None, ["a", "b", "c", "d"], "acme/widget", ["a", "b", "c"]),
    ([], "", ["a", "b", "c", "d"], "acme/widget", ["a", "b", "c"]),
    ([], None, [], "acme/widget", ["widget"]),
    ([], None, [], "plain", ["plain"]),
]


def test_fallback_tools_cases(spark):
    df = spark.createDataFrame(
        [(i, *case[:4]) for i, case in enumerate(FALLBACK_CASES)],
        "i int, model_tools array<string>, language string, topics array<string>, repo_name string",
    )
    out = df.select(
        "i",
        enrich.fallback_tool_list(F.col("model_tools"), F.col("language"), F.col("topics"), F.col("repo_name")).alias(
            "tools"
        ),
    )
    got = {r.i: r.tools for r in out.collect()}
    assert got == {i: case[4] for i, case in enumerate(FALLBACK_CASES)}


def test_equal_records_share_one_prompt(spark, sf001):
    prompts = jobs.render_prompts(spark, sf001)
    distinct = jobs.distinct_prompts(spark, sf001)
    assert distinct.agg(F.sum("n_records")).first()[0] == prompts.count()
    assert distinct.count() == prompts.select("prompt").distinct().count()
