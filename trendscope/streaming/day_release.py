"""Release arriving snapshot days once they are whole.

Many collectors write a file for the same day, and their files arrive apart. A day is
held back until every expected collector has delivered, or until a wait after its first
file is over, and its records are then stored once.

Arrivals are stored by batch and day, and a day's state follows from its stored arrivals:
when the first one came, who delivered, which moment released the day. So results depend
on the times of arrival alone, not on batches, stops and restarts. Only the small columns
of unreleased days are read to decide; bodies are read once, for days being released.

Tables below a run's ``folder``: ``files`` (arrivals), ``records`` (accepted records of
released days) and ``releases`` (one row per released day), each partitioned by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import accepted_raw, conform_raw
from ..session import stage
from ..sources.signals import path_exists
from .snapshot_stream import STAGED_SCHEMA, stage_arrivals

RELEASE_SCHEMA = "scraped_date date, released_at timestamp, complete boolean, files bigint, records bigint"
WAIT = dt.timedelta(hours=24)


def collector_of(path: str):
    """The folder that a collector writes to: the path without its last segment."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scraped_date").parquet(path)


def first_arrivals(files: DataFrame) -> DataFrame:
    """The first arrival of each dated path, without its body; later ones rewrite the file."""
    order = F.struct("modified_at", "file_id")
    first = files.where("scraped_date IS NOT NULL").groupBy("scraped_date", "path").agg(F.min(order).alias("first"))
    return first.select("scraped_date", "path", "first.*")


def decide_releases(arrivals: DataFrame, collectors: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """When each day is released, and whether it is ``complete`` then.

    ``arrivals`` are first arrivals and ``collectors`` holds the expected ones in a column
    ``collector``. A day is complete with the last expected file, if that comes within
    ``wait`` of its first file; otherwise it is released when the wait is over."""
    expected = collectors.select("collector").distinct().withColumn("expected", F.lit(True))
    total = expected.count()
    known = arrivals.withColumn("collector", collector_of("path")).join(expected, "collector", "left")
    days = known.groupBy("scraped_date").agg(
        (F.min("modified_at") + F.lit(wait)).alias("deadline"),
        F.count("expected").alias("delivered"),
        F.max(F.when(F.col("expected"), F.col("modified_at"))).alias("last"),
    )
    complete = F.coalesce((F.col("delivered") == total) & (F.col("last") <= F.col("deadline")), F.lit(False))
    return days.select("scraped_date", F.when(complete, F.col("last")).otherwise(F.col("deadline")).alias("released_at"), complete.alias("complete"))


def release_days(spark: SparkSession, collectors: DataFrame, folder: str, wait: dt.timedelta = WAIT, now: dt.datetime | None = None) -> None:
    """Store the records of each stored day that is complete or whose wait ended before ``now``.

    ``now`` is by default the latest arrival. A run that stops before its days are listed in
    ``releases`` does them again with the same result."""
    files = _stored(spark, f"{folder}/files", STAGED_SCHEMA)
    done = [r[0] for r in _stored(spark, f"{folder}/releases", RELEASE_SCHEMA).select("scraped_date").collect()]
    clock = F.lit(now or files.agg(F.max("modified_at")).first()[0])
    arrivals = first_arrivals(files.where(~F.col("scraped_date").isin(done)))
    due = stage(decide_releases(arrivals, collectors, wait).where(F.col("complete") | (F.col("released_at") < clock)))
    days = [r[0] for r in due.select("scraped_date").collect()]
    if not days:
        return
    todo = F.col("scraped_date").isin(days)
    chosen = stage(arrivals.where(todo).join(due, "scraped_date").where("modified_at <= released_at"))
    bodies = files.where(todo).join(chosen.select("path", "modified_at", "file_id"), ["path", "modified_at", "file_id"], "left_semi")
    records = accepted_raw(conform_raw(bodies.withColumn("dated", F.lit(True))))
    _replace_days(records.hint("rebalance", "scraped_date"), f"{folder}/records")
    stored = spark.read.schema(records.schema).parquet(f"{folder}/records").where(todo)
    sizes = stored.groupBy("scraped_date").agg(F.count(F.lit(1)).alias("records"))
    counts = chosen.groupBy("scraped_date").agg(F.count(F.lit(1)).alias("files")).join(sizes, "scraped_date", "left")
    released = due.join(counts, "scraped_date").fillna(0, ["records"])
    _replace_days(released.select("scraped_date", "released_at", "complete", "files", "records").coalesce(1), f"{folder}/releases")


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that first arrived after their day's release, which its records lack."""
    releases = _stored(spark, f"{folder}/releases", RELEASE_SCHEMA)
    held = releases.where("NOT complete").select("scraped_date", "released_at")
    arrivals = first_arrivals(_stored(spark, f"{folder}/files", STAGED_SCHEMA))
    return arrivals.join(held, "scraped_date").where("modified_at > released_at").select("scraped_date", "path", "modified_at")


def read_releases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per released day, with the number of files that came too late so far."""
    late = late_files(spark, folder).groupBy("scraped_date").agg(F.count(F.lit(1)).alias("late_files"))
    return _stored(spark, f"{folder}/releases", RELEASE_SCHEMA).join(late, "scraped_date", "left").fillna(0, ["late_files"])


def release_stream(arrivals: DataFrame, collectors: DataFrame, folder: str, wait: dt.timedelta = WAIT, now: dt.datetime | None = None) -> None:
    """Take in all waiting ``arrivals``, a stream of raw file rows in order of arrival, then
    release the days that are due. Run it again, with the same folder, as files arrive."""
    stage_arrivals(arrivals, f"{folder}/files", f"{folder}/checkpoint")
    release_days(arrivals.sparkSession, collectors, folder, wait, now)
