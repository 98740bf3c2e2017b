"""Data-quality reports: broken conventions, failed fetches, dropped input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SIGNAL_COLUMNS


def duplicate_signal_keys(signals: DataFrame) -> DataFrame:
    """(day, repo) pairs stored more than once, and whether all copies are equal.

    Rows are compared by a SHA-256 of all their values. Copies are equal if the
    smallest and the largest digest of a key are, so one partial aggregation does,
    no whole row is shuffled, and a heavily repeated key is a few rows per task.
    """
    # Adding zero turns a negative zero into the zero that it equals.
    values = [(F.col(c) + F.lit(0).cast("float")).alias(c) if c == "confidence" else F.col(c) for c in SIGNAL_COLUMNS]
    digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)
    per_key = signals.groupBy("scraped_date", "repo_name").agg(
        F.count(F.lit(1)).alias("n_rows"), (F.min(digest) == F.max(digest)).alias("identical")
    )
    return per_key.where(F.col("n_rows") > 1).select(
        "scraped_date",
        "repo_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        "identical",
    )


def rewritten_processed_days(files: DataFrame, signals: DataFrame) -> DataFrame:
    """Enriched days with dated files that were rewritten after landing.

    A normal run ignores such rewrites (the day is already done); only a
    forced run would pick them up. ``files`` is the current-version view with
    a ``versions`` count per path.
    """
    rewritten = files.where(F.col("dated") & (F.col("versions") > 1))
    per_day = rewritten.groupBy("scraped_date").agg(F.count(F.lit(1)).alias("rewritten_paths"))
    done = signals.where(F.col("scraped_date").isNotNull()).select("scraped_date").distinct()
    return per_day.join(done, "scraped_date", "left_semi").select(
        "scraped_date", F.col("rewritten_paths").cast("long").alias("rewritten_paths")
    )


def compare_model_labels(signals: DataFrame, validated: DataFrame) -> DataFrame:
    """How a new model's accepted labels differ from the stored ones, label by label.

    Every stored row is paired with the answer of its day and repo; ``share`` is a
    label pair's part of all pairs with that stored label (a NULL label is one too).
    """
    new = validated.where(F.col("reason").isNull()).select(
        "scraped_date", "repo_name", F.struct("category", "maturity").alias("new")
    )
    fields = [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("stored_value"), F.col(f"new.{f}").alias("new_value"))
        for f in ("category", "maturity")
    ]
    pairs = signals.join(new, ["scraped_date", "repo_name"]).select(F.explode(F.array(*fields)).alias("pair"))
    counts = pairs.groupBy("pair.field", "pair.stored_value", "pair.new_value").agg(F.count(F.lit(1)).alias("pairs"))
    stored = Window.partitionBy("field", "stored_value")
    return counts.withColumn("share", F.col("pairs") / F.sum("pairs").over(stored))
