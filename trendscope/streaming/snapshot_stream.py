"""Stream raw snapshot files as they land, exactly once across restarts.

Collectors write ``<collector>/<yyyy-MM-dd>.json`` files below a landing
folder. Spark's file source lists new files in modification-time order and
records every consumed path in the query checkpoint, so each path is taken at
its first arrival only (a later rewrite of a consumed path is ignored) and a
restarted query resumes where it stopped.

Two consumers are provided:

* ``ingest_snapshot_stream`` appends the parsed records to a Parquet table
  through the file sink, whose commit log makes the output exactly once;
* ``enrich_stream`` stages each micro-batch's files under their batch id and day
  (``foreachBatch``, idempotent on retry). Once everything that has landed is staged,
  one incremental enrichment stores every pending, uncorrupted day whole, however its
  files were spread over batches or restarts. Days already stored are skipped, as in
  the batch cycle.

The query checkpoint remembers every path for good, so a late file with an old
modification time is still read and a rewritten path is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions.files import day_from_path
from ..plans.enrichment import run_enrichment
from ..session import setting
from ..sources.signals import path_exists
from ..sources.snapshot_files import files_from_text, read_snapshots

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FILE_COLUMNS = ["file_id", "path", "modified_at", "body"]
STAGED_SCHEMA = "file_id bigint, path string, modified_at timestamp, body string, batch int, scraped_date date"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving ``.json`` files as rows: file_id, path (relative to the landing
    folder), modified_at, body."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return files_from_text(reader.load(landing_dir), landing_dir)


def _as_files(df: DataFrame) -> DataFrame:
    day = day_from_path(F.col("path"))
    return df.select(
        "path",
        "file_id",
        "modified_at",
        "body",
        F.lit(1).cast("long").alias("versions"),
        day.alias("scraped_date"),
        day.isNotNull().alias("dated"),
    )


def _consume(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, table_path: str | None = None) -> None:
    """Run ``writer`` over everything that has landed, then stop.

    Spark looks up a batch's files in one task each, which takes longer than reading them if
    they are small. While the stream runs, every core gets a share of them instead."""
    with setting(spark, LISTING_TASKS, spark.sparkContext.defaultParallelism):
        writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(table_path).awaitTermination()


def ingest_snapshot_stream(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Consume everything that has landed (``availableNow``) into ``table_path``."""
    records = read_snapshots(_as_files(landing_stream(spark, landing_dir, max_files_per_trigger)))
    _consume(spark, records.writeStream.format("parquet"), checkpoint_dir, table_path)


def stage_arrivals(arrivals: DataFrame, table_path: str, checkpoint_dir: str) -> None:
    """Store everything that has arrived below its batch and day; a repeated batch replaces itself."""

    def process(batch: DataFrame, batch_id: int) -> None:
        files = _as_files(batch).select(*FILE_COLUMNS, "scraped_date")
        files.write.mode("overwrite").partitionBy("scraped_date").parquet(f"{table_path}/batch={batch_id}")

    _consume(arrivals.sparkSession, arrivals.writeStream.foreachBatch(process), checkpoint_dir)


def enrich_stream(
    spark: SparkSession,
    landing_dir: str,
    model,
    signals_path: str,
    checkpoint_dir: str,
    staging_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """The process-what-is-new cycle as a restartable stream (``availableNow``).

    The report, corrupt files and rejected records and answers of each run are
    appended to tables of those names in ``staging_dir``."""

    landing = landing_stream(spark, landing_dir, max_files_per_trigger)
    stage_arrivals(landing, f"{staging_dir}/files", checkpoint_dir)
    if not path_exists(spark, f"{staging_dir}/files"):
        return
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{staging_dir}/files").select(*FILE_COLUMNS, "scraped_date")
    run_enrichment(spark, staged, model, signals_path).store_outcome(staging_dir)
