"""Raw daily snapshot files: one JSON array of repo records per collector and day.

Files land as ``raw/<collector>/<yyyy-MM-dd>.json``; a file may be rewritten
later under the same path. The table form used here has one row per landed
version (``file_id``, ``path``, ``modified_at``, ``body``). Bodies are parsed
into one variant per record, which keeps the array order, tells an empty array
(``[]``) from a corrupt file, and keeps each record's JSON types so the record
schema can be enforced later without a second parse. Only a single record is
bound by the size limit of a variant, never a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.files import day_from_path, is_json_path

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_CORRUPT = "corrupt"


def files_from_text(text: DataFrame, folder: str) -> DataFrame:
    """Whole-file ``text`` rows read below ``folder`` as file_id, path (relative
    to the folder), modified_at and body."""
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    full = F.col("_metadata.file_path")
    return text.select(
        F.xxhash64(full).alias("file_id"),
        F.substring_index(full, root + "/", -1).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.json`` file below ``folder``, subfolders included, as raw file rows."""
    text = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    return files_from_text(text, folder)


def latest_versions(snapshot_files: DataFrame) -> DataFrame:
    """The current version of every ``.json`` path, without its body.

    The current version is the one with the greatest ``modified_at`` (ties:
    greatest ``file_id``), picked with ``max_by`` in a partial aggregation over
    the small columns only, so a path rewritten many times never gathers in one
    task and no body is moved. Columns: path, file_id, modified_at, versions,
    scraped_date, dated.
    """
    files = snapshot_files.where(is_json_path(F.col("path"))).select("path", "file_id", "modified_at")
    latest = files.groupBy("path").agg(
        F.max_by(F.struct("file_id", "modified_at"), F.struct("modified_at", "file_id")).alias("f"),
        F.count(F.lit(1)).alias("versions"),
    )
    day = day_from_path(F.col("path"))
    return latest.select(
        "path",
        "f.file_id",
        "f.modified_at",
        F.col("versions").cast("long").alias("versions"),
        day.alias("scraped_date"),
        day.isNotNull().alias("dated"),
    )


def latest_files(snapshot_files: DataFrame) -> DataFrame:
    """The current version of every ``.json`` path, with its body, day and version count.

    Picked like ``latest_versions``, carrying the body in the same partial
    aggregation, so bodies move in one shuffle. Steps that need no body use
    ``latest_versions``; a run that needs only some days' bodies narrows the
    raw rows by their path's day first (``for_days``).
    Columns: path, file_id, modified_at, body, versions, scraped_date, dated.
    """
    files = snapshot_files.where(is_json_path(F.col("path")))
    latest = files.groupBy("path").agg(
        F.max_by(F.struct("file_id", "modified_at", "body"), F.struct("modified_at", "file_id")).alias("f"),
        F.count(F.lit(1)).alias("versions"),
    )
    day = day_from_path(F.col("path"))
    return latest.select(
        "path",
        "f.file_id",
        "f.modified_at",
        "f.body",
        F.col("versions").cast("long").alias("versions"),
        day.alias("scraped_date"),
        day.isNotNull().alias("dated"),
    )


def for_days(snapshot_files: DataFrame, days: list) -> DataFrame:
    """The raw rows of files named by one of ``days`` (a file's day is in its
    name, so this keeps every version of exactly those files).

    Where the table stores that day as ``scraped_date``, the filter is on this column,
    so a table partitioned by it opens no other day's files."""
    stored = "scraped_date" in snapshot_files.columns
    day = F.col("scraped_date") if stored else day_from_path(F.col("path"))
    return snapshot_files.where(day.isin(list(days)))


def first_versions(snapshot_files: DataFrame) -> DataFrame:
    """The first landed version of every ``.json`` path (what a file stream sees)."""
    files = snapshot_files.where(is_json_path(F.col("path")))
    first = files.groupBy("path").agg(
        F.min_by(
            F.struct("file_id", "modified_at", "body"), F.struct("modified_at", "file_id")
        ).alias("f")
    )
    return first.select("path", "f.file_id", "f.modified_at", "f.body")


def snapshot_dates(files: DataFrame) -> DataFrame:
    """One row per dated file: its path and the day in its name."""
    return files.where(F.col("dated")).select("path", "scraped_date")


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``records`` (array<variant>, NULL unless the body is a JSON array) and ``status``.

    A record that repeats a key keeps the key's last value, as JSON parsers usually do;
    Spark refuses it unless its session allows that, so this changes the session's setting.
    If a record can't become a variant, the array is split into its records' texts, so that
    only this record is NULL, not its whole file.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    apart = F.transform(F.from_json("body", "array<string>"), lambda record: F.try_parse_json(record))
    records = F.coalesce(F.from_json("body", "array<variant>"), apart)
    status = (
        F.when(records.isNull(), F.lit(STATUS_CORRUPT))
        .when(F.size(records) == 0, F.lit(STATUS_EMPTY))
        .otherwise(F.lit(STATUS_OK))
    )
    return files.withColumn("records", records).withColumn("status", status)


def snapshot_records(files: DataFrame) -> DataFrame:
    """One row per record of an ok file; one row with NULL position for others.

    Columns: path, scraped_date, status, position, value (the record as variant).
    """
    parsed = parse_files(files)
    return parsed.select(
        "path",
        "scraped_date",
        "status",
        F.posexplode_outer("records").alias("position", "value"),
    )


def read_snapshots(files: DataFrame) -> DataFrame:
    """Records as JSON text, keeping order, empty days and corrupt files visible."""
    return snapshot_records(files).select(
        "path",
        "scraped_date",
        "status",
        F.col("position").cast("int").alias("position"),
        F.to_json("value").alias("record"),
    )


def snapshot_file_check(files: DataFrame) -> DataFrame:
    """One row per current file: day, whether dated, status, record count, versions."""
    parsed = parse_files(files)
    return parsed.select(
        "path",
        "scraped_date",
        "dated",
        "status",
        F.size("records").cast("int").alias("n_records_raw"),
        "versions",
    ).select(
        "path",
        "scraped_date",
        "dated",
        "status",
        F.when(F.col("status") != STATUS_CORRUPT, F.col("n_records_raw")).alias("n_records"),
        "versions",
    )


def corrupt_files(files: DataFrame) -> DataFrame:
    """Quarantine list: current files whose body is not a JSON array."""
    return snapshot_file_check(files).where(F.col("status") == STATUS_CORRUPT)
