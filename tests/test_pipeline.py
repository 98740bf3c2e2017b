"""Incremental enrichment, day replacement and the snapshot streams, over small
snapshot files built here and a stub model (both made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from trendscope.plans import enrichment as enr
from trendscope.schemas import SIGNAL_SCHEMA
from trendscope.sources import signals as sig
from trendscope.sources.snapshot_files import latest_files

# The stub model below runs in Python workers; send it with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

D1, D2, D3 = dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)


def record(name: str, **extra) -> dict:
    base = {"repo_name": name, "description": f"{name} tool", "language": "Go", "stars_today": 3, "topics": ["x"]}
    return {**base, **extra}


DAY_RECORDS = {
    D1: [record("acme/one"), record("acme/two"), record("acme/fail-a")],
    D2: [record("acme/fail-b"), record("acme/fail-c")],
    D3: [record("acme/three", language=None, topics=[])],
}


def stub_model():
    """A pure function of the prompt: fails for names containing 'fail',
    otherwise answers with fixed labels and no tools."""

    def answer(prompt: str) -> str:
        details = json.loads(prompt.split("\nRepository: ", 1)[1])
        if "fail" in details["name"]:
            raise RuntimeError("stub failure")
        return json.dumps({"category": "Data", "maturity": "growing", "confidence": 0.5, "use_case": "u"})

    return answer


def failing_model():
    def answer(prompt: str) -> str:
        raise RuntimeError("model unavailable")

    return answer


def snapshot_rows(days: dict, extra: list | None = None):
    rows = [
        (i, f"raw/c1/{day.isoformat()}.json", dt.datetime.combine(day, dt.time(1)), json.dumps(recs))
        for i, (day, recs) in enumerate(sorted(days.items()))
    ]
    return rows + (extra or [])


def files_frame(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp, body string")


def stored(spark, path):
    return sorted(
        (r.scraped_date, r.repo_name, tuple(r.tools), r.category)
        for r in sig.read_signals(spark, path).collect()
    )


@pytest.fixture()
def table(tmp_path):
    return str(tmp_path / "signals")


def days(df):
    return sorted(r.scraped_date for r in df.collect())


def test_pending_days_force_and_only_date(spark, table):
    files = latest_files(files_frame(spark, snapshot_rows(DAY_RECORDS)))
    signals = spark.createDataFrame(
        [(D1, "acme/one", 1, "Go", "Data", ["Go"], "growing", 0.5, "u")], SIGNAL_SCHEMA
    )
    assert days(enr.pending_days(files, signals)) == [D2, D3]
    assert days(enr.pending_days(files, signals, force=True)) == [D1, D2, D3]
    assert days(enr.pending_days(files, signals, only_date=D1)) == []
    assert days(enr.pending_days(files, signals, force=True, only_date=D1)) == [D1]


def test_replace_days_clears_emptied_days_and_refuses_strays(spark, table):
    rows = [(d, f"acme/{d.day}", 1, "Go", "Data", ["Go"], "growing", 0.5, "u") for d in (D1, D2, D3)]
    sig.replace_days(spark.createDataFrame(rows, SIGNAL_SCHEMA), table, [D1, D2, D3])
    new = spark.createDataFrame([(D1, "acme/new", 2, "Go", "Web", ["Go"], "growing", 0.5, "u")], SIGNAL_SCHEMA)
    assert sig.replace_days(new, table, [D1, D2]) == 1
    assert sorted((r.scraped_date, r.repo_name) for r in sig.read_signals(spark, table).collect()) == [
        (D1, "acme/new"),
        (D3, "acme/3"),
    ]
    # replacing again with the same rows changes nothing
    sig.replace_days(new, table, [D1, D2])
    assert sig.read_signals(spark, table).count() == 2
    with pytest.raises(ValueError):
        sig.replace_days(new, table, [D2])


def _land(landing, rows):
    for _, path, modified_at, body in rows:
        target = os.path.join(landing, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write(body)
        stamp = modified_at.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(target, (stamp, stamp))
