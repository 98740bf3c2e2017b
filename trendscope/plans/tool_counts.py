"""A stored table of daily tool counts, kept current as days are enriched or redone.

Momentum for any report day and window follows from these counts, which are far fewer
than the signals (``momentum.momentum_from_counts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.momentum import daily_tool_counts
from ..session import stage
from ..sources.signals import path_exists, processed_dates, read_signals, replace_partitions

COUNTS_SCHEMA = "scraped_date date, tool string, category string, maturity string, mentions bigint, stars bigint, starred bigint"


def read_tool_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The stored counts; a missing table reads as empty."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    columns = [c.split(" ")[0] for c in COUNTS_SCHEMA.split(", ")]
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_path).select(columns)


def update_tool_counts(spark: SparkSession, signals_path: str, counts_path: str, days: list | None = None) -> int:
    """Count ``days`` of the signal table anew and replace them in the counts table.

    Pass the days that an enrichment run processed: signals of other days aren't read, nor
    are their counts written. Without ``days`` all days are counted, as for a new table.
    Returns the number of rows written."""
    signals = read_signals(spark, signals_path)
    if days is None:
        stored = processed_dates(signals).union(processed_dates(read_tool_counts(spark, counts_path)))
        days = [r["scraped_date"] for r in stored.distinct().collect()]
    if not days:
        return 0
    counts = daily_tool_counts(signals.where(F.col("scraped_date").isin(days)))
    return replace_partitions(stage(counts), counts_path, days)
