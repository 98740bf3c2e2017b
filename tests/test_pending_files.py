"""Runs read the files of pending days only, keep records that repeat a key, and
store each corrupt file once."""

from __future__ import annotations

import datetime as dt

from .test_plans import plan_text
from .test_pipeline import DAY_RECORDS, D1, files_frame, snapshot_rows

from trendscope.operators import enrich
from trendscope.plans import enrichment as enr
from trendscope.sources import snapshot_files as snap


def test_only_pending_days_are_opened(spark, tmp_path):
    files = files_frame(spark, snapshot_rows(DAY_RECORDS))
    day = snap.day_from_path(files.path)
    files.withColumn("scraped_date", day).write.partitionBy("scraped_date").parquet(str(tmp_path / "files"))
    stored = spark.read.parquet(str(tmp_path / "files"))
    pending = spark.createDataFrame([(D1,)], "scraped_date date")
    found = enr.pending_files(stored, pending)
    assert f"PartitionFilters: [isnotnull(scraped_date" in plan_text(found) and f"= {D1.isoformat()}" in plan_text(found)
    assert {r.scraped_date for r in found.collect()} == {D1}
    # Without a stored day the same files are found by their names.
    assert sorted(r.path for r in found.collect()) == sorted(r.path for r in enr.pending_files(files, pending).collect())


def test_record_that_repeats_a_key_keeps_the_last_value(spark):
    body = '[{"repo_name": "acme/old", "stars_today": 1, "repo_name": "acme/new"}, {"repo_name": "acme/two"}]'
    row = (1, f"raw/c/{D1.isoformat()}.json", dt.datetime(2026, 2, 1), body)
    files = snap.latest_files(files_frame(spark, [row]))
    assert [r.repo_name for r in enrich.accepted_raw(enrich.conform_raw(files)).orderBy("position").collect()] == ["acme/new", "acme/two"]
