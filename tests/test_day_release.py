"""Releasing days that arrive in parts, against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from trendscope.session import run_folder
from trendscope.streaming import day_release
from trendscope.streaming.snapshot_stream import FILE_COLUMNS

SCHEMA = "file_id bigint, path string, modified_at timestamp, body string"
START = dt.datetime(2026, 1, 1)
COLLECTORS = ["raw/a", "raw/b", "raw/c"]


def arrivals():
    """Made-up files of six days, some late, rewritten, corrupt or not named by a day."""
    chance, rows = random.Random(5), []
    for day in range(6):
        for collector in COLLECTORS:
            if chance.random() < 0.15:
                continue
            for _ in range(chance.choice([1, 1, 2])):
                size = chance.randint(0, 3)
                records = [{"repo_name": f"acme/{i}"} for i in range(size)] + [{"no": "name"}]
                body = chance.choice([json.dumps(records)] * 5 + ["[{", "[]"])
                at = START + dt.timedelta(days=day, hours=chance.choice([1, 2, 5, 9, 25, 26, 40]))
                rows.append((len(rows), f"{collector}/{START.date() + dt.timedelta(days=day)}.json", at, body))
    rows.append((len(rows), "raw/a/latest.json", START, "[]"))
    # The last collector is exactly in time.
    rows += [(100 + i, f"{c}/2026-01-20.json", START + dt.timedelta(days=20, hours=h), "[]") for i, (c, h) in enumerate(zip(COLLECTORS, (0, 3, 24)))]
    return sorted(rows, key=lambda r: (r[2], r[0]))


def expected(rows):
    first, found = {}, []
    for _, path, at, body in rows:
        first.setdefault(path, (at, body))
    days = {path[-15:-5] for path in first if "latest" not in path}
    for day in days:
        files = [f for path, f in first.items() if day in path]
        deadline = min(at for at, _ in files) + day_release.WAIT
        complete = len(files) == len(COLLECTORS) and max(at for at, _ in files) <= deadline
        released = max(at for at, _ in files) if complete else deadline
        ready = [body for at, body in files if at <= released]
        records = sum("repo_name" in r for body in ready if body != "[{" for r in json.loads(body))
        found.append((dt.date.fromisoformat(day), released, complete, len(ready), records, len(files) - len(ready)))
    return sorted(found)


@pytest.mark.parametrize("stops", [[], [4, 9, 10]])
def test_result_depends_on_arrival_times_alone(spark, stops):
    rows, folder = arrivals(), run_folder(spark, "test-release")
    collectors = spark.createDataFrame([(c,) for c in COLLECTORS], "collector string")
    for begin, end in zip([0, *stops], [*stops, len(rows)]):
        spark.createDataFrame(rows[begin:end], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in").select(*FILE_COLUMNS)
        now = dt.datetime(2027, 1, 1) if end == len(rows) else None
        day_release.release_stream(stream, collectors, f"{folder}/out", now=now)
    columns = ["scraped_date", "released_at", "complete", "files", "records", "late_files"]
    want = expected(rows)
    assert {r[2] for r in want} == {True, False} and any(r[5] for r in want)
    assert sorted(map(tuple, day_release.read_releases(spark, f"{folder}/out").select(*columns).collect())) == want
    stored = spark.read.parquet(f"{folder}/out/records").groupBy("scraped_date").count().collect()
    assert dict(map(tuple, stored)) == {r[0]: r[4] for r in want if r[4]}


def test_nothing_arrived(spark):
    folder = run_folder(spark, "test-release")
    day_release.release_days(spark, spark.createDataFrame([], "collector string"), folder)
    assert day_release.read_releases(spark, folder).count() == 0
