"""The signal table: a day-partitioned Parquet table of enriched rows.

The table has no key; by convention it holds one row per (day, repo). Writes
replace whole days, so re-running enrichment for a day is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import SIGNAL_COLUMNS, SIGNAL_SCHEMA
from ..session import stage


def empty_signals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SIGNAL_SCHEMA)


def conform_signals(df: DataFrame) -> DataFrame:
    """Exactly the nine signal columns, in order, with their fixed types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SIGNAL_SCHEMA.fields])


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """Scan the signal table with its fixed schema; a missing table reads as empty.

    Works for a single Parquet file and for the day-partitioned layout that
    ``replace_days`` writes (the partition column is restored from the folders).
    """
    try:
        df = spark.read.schema(SIGNAL_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_signals(spark)
        raise
    return df.select(*SIGNAL_COLUMNS)


def processed_dates(signals: DataFrame) -> DataFrame:
    """Distinct non-NULL days present in the table."""
    return signals.where(F.col("scraped_date").isNotNull()).select("scraped_date").distinct()


def signal_count(signals: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and NULL dates included."""
    return signals.agg(F.count(F.lit(1)).alias("n_rows"))


def date_bounds(signals: DataFrame) -> DataFrame:
    """One row: first and last non-NULL day (both NULL for an empty table)."""
    return signals.agg(F.min("scraped_date").alias("min_date"), F.max("scraped_date").alias("max_date"))


def replace_days(new_rows: DataFrame, path: str, days, staged: bool = False) -> int:
    """Idempotently replace whole days of the table at ``path``.

    Every day in ``days`` ends up holding exactly the rows of ``new_rows``
    dated that day; listed days with no new rows are cleared. Days not listed
    are never touched. Rows of ``new_rows`` dated outside ``days`` are refused,
    so a caller cannot rewrite a day by accident.

    Days with rows are written with dynamic partition overwrite (only the
    partitions present in the data are replaced), rebalanced by day so that
    adaptive execution splits a heavy day over several tasks and merges light ones.
    A listed day without rows gets its partition overwritten with an empty
    frame, which clears it. ``new_rows`` is first checkpointed, because it may
    read the table being replaced; a caller whose rows are already stored
    elsewhere passes ``staged=True``. One aggregation gives the written days,
    the check for stray days and the row count. Returns the rows written.
    """
    if not days:
        return 0
    rows = conform_signals(new_rows)
    return replace_partitions(rows if staged else stage(rows), path, days)


def replace_partitions(rows: DataFrame, path: str, days) -> int:
    """Replace ``days`` of any table partitioned by ``scraped_date``, as ``replace_days`` does.

    ``rows`` has the table's schema and is read twice; it must not read the table itself."""
    spark = rows.sparkSession
    days = sorted({_as_date(d) for d in days})
    counts = rows.groupBy("scraped_date").agg(F.count(F.lit(1)).alias("n"))
    per_day = {r["scraped_date"]: r["n"] for r in counts.collect()}
    if any(day is None or day not in days for day in per_day):
        raise ValueError("new rows dated outside the replaced days")
    if per_day:
        (
            rows.hint("rebalance", "scraped_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("scraped_date")
            .parquet(path)
        )
    empty = spark.createDataFrame([], rows.schema).drop("scraped_date")
    for day in days:
        if day not in per_day and partition_exists(spark, path, day):
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/scraped_date={day.isoformat()}")
    return int(sum(per_day.values()))


def partition_exists(spark: SparkSession, path: str, day: dt.date) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/scraped_date={day.isoformat()}")


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
