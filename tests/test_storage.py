"""The snapshot table and its JSON export: round trips, re-runs and empty days."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from trendscope import jobs
from trendscope.schemas import RAW_REPO_COLUMNS

EMPTY_DAY = dt.date(2030, 1, 1)


def _rows_by_day(snapshots):
    out: dict = {}
    for r in snapshots.orderBy("scraped_date", "position").collect():
        out.setdefault(r.scraped_date, []).append({c: r[c] for c in RAW_REPO_COLUMNS})
    return out


def test_write_snapshots_is_repeatable(spark, odd):
    first = jobs.write_snapshots(spark, odd)
    again = jobs.write_snapshots(spark, odd)
    accepted = jobs.conform_raw(spark, odd).where("error IS NULL")
    assert first.count() == accepted.count()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    per_day = first.groupBy("scraped_date").agg(F.count("*").alias("n"), F.max("position").alias("top"))
    assert per_day.where("top <> n - 1").count() == 0
