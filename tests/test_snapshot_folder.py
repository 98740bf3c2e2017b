"""Snapshot files read from a folder, and files that no single variant could hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendscope.operators.enrich import conform_raw
from trendscope.session import stage
from trendscope.sources import snapshot_files as snap


def _files(spark, bodies):
    rows = [(i, f"raw/a/2025-12-{i + 1:02}.json", body) for i, body in enumerate(bodies)]
    files = spark.createDataFrame(rows, "file_id long, path string, body string")
    return snap.latest_files(files.withColumn("modified_at", F.lit("2026-01-01").cast("timestamp")))


def test_a_repeated_key_keeps_its_last_value(spark):
    files = _files(spark, ['[{"repo_name":"a/b"},{"repo_name":"a/c","repo_name":"a/d"},{"repo_name":"a/e"}]'])
    assert [r.status for r in snap.snapshot_file_check(files).collect()] == ["ok"]
    got = {r.position: (r.repo_name, r.error is None) for r in conform_raw(files).collect()}
    assert got == {0: ("a/b", True), 1: ("a/d", True), 2: ("a/e", True)}


def test_text_elements_stay_apart_from_numbers(spark):
    records = snap.read_snapshots(_files(spark, ['["3",3,null]'])).orderBy("position").collect()
    assert [r.record for r in records] == ['"3"', "3", "null"]


def test_a_file_beyond_the_variant_limit_is_read(spark):
    record = F.concat(F.lit('{"repo_name":"a/b","description":"'), F.repeat(F.lit("x"), F.col("file_id").cast("int") + 1_000_000), F.lit('"}'))
    body = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 140), ","), F.lit("]"))
    files = stage(_files(spark, ["[]"]).withColumn("body", body))
    check = snap.snapshot_file_check(files).first()
    assert (check.status, check.n_records) == ("ok", 140)
