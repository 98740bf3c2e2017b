"""Incremental enrichment: label every pending raw day and store it by day.

Progress is per day: a day is done once the signal table holds a row for it.
A run finds the pending days (raw days with no stored rows), quarantines days
with a corrupt file (so a truncated file can never erase or fake a day),
conforms the records, calls the model once per record (staging the answers),
validates the answers, applies the tool fallback and replaces each processed
day whole. Re-running changes nothing, and no model is built when nothing is
pending. Only lists of days are collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich
from ..operators.model import ANSWER_COLUMNS, stage_answers
from ..session import run_folder, stage
from ..sources import signals as sig
from ..sources.snapshot_files import STATUS_CORRUPT, for_days, latest_files, latest_versions, parse_files


def _as_date(value) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def pending_days(files: DataFrame, signals: DataFrame, force: bool = False, only_date=None) -> DataFrame:
    """Raw days still to enrich, with their number of dated files.

    ``force`` skips the "already stored" test; ``only_date`` narrows to one day
    and does not imply ``force``.
    """
    raw = files.where(F.col("dated")).groupBy("scraped_date").agg(F.count(F.lit(1)).alias("n_files"))
    only = _as_date(only_date)
    if only is not None:
        raw = raw.where(F.col("scraped_date") == F.lit(only))
    if not force:
        raw = raw.join(sig.processed_dates(signals), "scraped_date", "left_anti")
    return raw.select("scraped_date", F.col("n_files").cast("long").alias("n_files"))


def pending_files(snapshot_files: DataFrame, pending: DataFrame) -> DataFrame:
    """The current files of the ``pending`` days; of other days no body is read if
    ``snapshot_files`` is partitioned by ``scraped_date``."""
    return latest_files(for_days(snapshot_files, [r["scraped_date"] for r in pending.select("scraped_date").collect()]))


def quarantined_days(files: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Days with at least one corrupt dated file, among ``days`` when given.

    Narrowing to ``days`` first means only those days' bodies are read and parsed.
    """
    dated = files.where(F.col("dated"))
    if days is not None:
        dated = dated.join(days.select("scraped_date"), "scraped_date", "left_semi")
    parsed = parse_files(dated)
    return parsed.where(F.col("status") == STATUS_CORRUPT).select("scraped_date").distinct()


def workable_days(files: DataFrame, signals: DataFrame, force: bool = False, only_date=None) -> DataFrame:
    """Pending days without a corrupt file: the days a run processes."""
    pending = pending_days(files, signals, force, only_date)
    return pending.join(quarantined_days(files, pending), "scraped_date", "left_anti")


def enriched_rows(conformed: DataFrame, model) -> DataFrame:
    """The signal rows that ``model`` gives for the accepted records of ``conformed``."""
    answers = enrich.label_records(enrich.accepted_raw(conformed), model)
    return enrich.assemble_signals(enrich.accepted_labels(enrich.validate_responses(answers)))


def enrichment_report(days: DataFrame, conformed: DataFrame, validated: DataFrame) -> DataFrame:
    """Per day: repos (accepted records), rejects, rows written, failures; plus a
    totals row with a NULL day. Days without records show zeros.

    ``validated`` holds the checked answers of the accepted records. Every outcome
    counts for its day and for the total, in a single aggregation."""

    def outcomes(rows: DataFrame, repos, rejects, written) -> DataFrame:
        counts = (F.lit(c).cast("long").alias(n) for c, n in ((repos, "repos"), (rejects, "rejects"), (written, "written")))
        return rows.select(F.explode(F.array("scraped_date", F.lit(None).cast("date"))).alias("scraped_date"), *counts)

    total = days.sparkSession.createDataFrame([(None,)], "scraped_date date")
    counted = (
        outcomes(days.select("scraped_date").unionAll(total), 0, 0, 0)
        .unionAll(outcomes(conformed.where(F.col("error").isNotNull()), 0, 1, 0))
        .unionAll(outcomes(validated, 1, 0, F.col("reason").isNull()))
    )
    sums = counted.groupBy("scraped_date").agg(*(F.sum(c).alias(c) for c in ("repos", "rejects", "written")))
    return sums.withColumn("failures", F.col("repos") - F.col("written"))


def expected_report(snapshot_files: DataFrame, signals: DataFrame, model) -> DataFrame:
    """The report that a run would give, without changing any table."""
    pending = stage(pending_days(latest_versions(snapshot_files), signals))
    parsed = stage(enrich.conform_files(pending_files(snapshot_files, pending)))
    held = parsed.where(F.col("file_status") == STATUS_CORRUPT).select("scraped_date").distinct()
    days = pending.join(held, "scraped_date", "left_anti")
    conformed = enrich.ok_records(parsed).join(held, "scraped_date", "left_anti")
    answers = enrich.label_records(enrich.accepted_raw(conformed), model)
    return enrichment_report(days, conformed, enrich.validate_responses(answers))


@dataclass
class EnrichmentRun:
    """What a run did; the frames read the staged or stored results."""

    processed_days: list[dt.date]
    quarantined_days: list[dt.date]
    model_built: bool
    signals: DataFrame
    report: DataFrame | None = None
    raw_rejects: DataFrame | None = None
    response_rejects: DataFrame | None = None
    corrupt_files: DataFrame | None = None
    written: int = 0
    notes: list[str] = field(default_factory=list)

    def store_outcome(self, folder: str) -> None:
        """Append the report, corrupt files and rejects to tables of those names in ``folder``.

        A corrupt file keeps its day pending, so every run meets it again; each version of
        it is stored only once."""
        for name in ("report", "corrupt_files", "raw_rejects", "response_rejects"):
            rows, table = getattr(self, name), f"{folder}/{name}"
            if rows is None:
                continue
            if name == "corrupt_files" and sig.path_exists(rows.sparkSession, table):
                known = stage(rows.sparkSession.read.schema(rows.schema).parquet(table).select("path", "modified_at"))
                rows = rows.join(known, ["path", "modified_at"], "left_anti").select(*rows.columns)
            rows.write.mode("append").parquet(table)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def response_rejects(validated: DataFrame) -> DataFrame:
    """Quarantine of the records whose answer raised or failed validation."""
    return validated.where(F.col("reason").isNotNull()).select(*ANSWER_COLUMNS, "reason")


def run_enrichment(
    spark: SparkSession,
    snapshot_files: DataFrame,
    model,
    signals_path: str,
    force: bool = False,
    only_date=None,
    days: list | None = None,
) -> EnrichmentRun:
    """Enrich the pending days of ``snapshot_files`` into the table at ``signals_path``.

    ``model`` is a ``LiveModel`` or ``RecordedModel``; it is asked for answers
    only when at least one day is workable. Answers are staged once below the
    checkpoint folder, and the table is changed only by ``replace_days`` on the
    processed days. ``days`` optionally narrows the run to a list of days.
    """
    versions = latest_versions(snapshot_files)
    signals = sig.read_signals(spark, signals_path)
    pending = pending_days(versions, signals, force, only_date)
    if days is not None:
        pending = pending.where(F.col("scraped_date").isin([_as_date(d) for d in days]))
    pending_list = sorted(r["scraped_date"] for r in pending.collect())
    if not pending_list:
        return EnrichmentRun([], [], False, signals)
    # Only the pending days' bodies are needed, and parsed once. A table partitioned by
    # ``scraped_date`` reads no others.
    folder = run_folder(spark, "enrichment")
    files = latest_files(for_days(snapshot_files, pending_list))
    parsed = _written(enrich.conform_files(files), f"{folder}/records")
    broken = parsed.where(F.col("file_status") == STATUS_CORRUPT).select("path", "scraped_date")
    held = sorted({r["scraped_date"] for r in broken.select("scraped_date").distinct().collect()})
    todo = [d for d in pending_list if d not in set(held)]
    corrupt = versions.join(broken.select("path"), "path", "left_semi").select("path", "scraped_date", "dated", "versions", "modified_at")
    if not todo:
        return EnrichmentRun([], held, False, signals, corrupt_files=corrupt)

    conformed = enrich.ok_records(parsed).where(F.col("scraped_date").isin(todo))
    run = _store_days(conformed, todo, model, signals_path, folder)
    run.quarantined_days, run.corrupt_files = held, corrupt
    return run


def enrich_snapshots(spark: SparkSession, snapshots: DataFrame, model, signals_path: str) -> EnrichmentRun:
    """Enrich the days of a snapshot table that the table at ``signals_path`` lacks.

    Its records have passed the raw schema already, so none is rejected."""
    signals = sig.read_signals(spark, signals_path)
    pending = snapshots.select("scraped_date").distinct().join(sig.processed_dates(signals), "scraped_date", "left_anti")
    todo = sorted(r["scraped_date"] for r in pending.collect())
    if not todo:
        return EnrichmentRun([], [], False, signals)
    no_text = F.lit(None).cast("string")
    records = snapshots.where(F.col("scraped_date").isin(todo)).withColumns({"path": no_text, "error": no_text})
    return _store_days(records, todo, model, signals_path, run_folder(spark, "enrichment"))


def _store_days(conformed: DataFrame, todo: list[dt.date], model, signals_path: str, folder: str) -> EnrichmentRun:
    """Label the accepted records and replace the days ``todo`` with the resulting rows."""
    spark = conformed.sparkSession
    days = spark.createDataFrame([(d,) for d in todo], "scraped_date date")
    answers = stage_answers(enrich.label_records(enrich.accepted_raw(conformed), model), f"{folder}/answers")
    validated = enrich.validate_responses(answers)
    new_rows = _written(enrich.assemble_signals(enrich.accepted_labels(validated)), f"{folder}/signals")
    written = sig.replace_days(new_rows, signals_path, todo, staged=True)
    return EnrichmentRun(
        processed_days=todo,
        quarantined_days=[],
        model_built=True,
        signals=sig.read_signals(spark, signals_path),
        report=enrichment_report(days, conformed, validated),
        raw_rejects=conformed.where(F.col("error").isNotNull()),
        response_rejects=response_rejects(validated),
        written=written,
    )


def complete_processed_days(spark: SparkSession, snapshot_files: DataFrame, model, signals_path: str) -> DataFrame:
    """Add the repos that earlier runs failed to label to the days already stored.

    Only records whose (day, repo) has no stored row go to ``model``; their new rows
    are appended, so stored rows stay as they are and a second run adds nothing that
    the first one could label. A corrupt file doesn't hold back its day's other files.
    Returns the records that failed again, with the reason."""
    stored = sig.read_signals(spark, signals_path).select("scraped_date", "repo_name")
    done = [r["scraped_date"] for r in sig.processed_dates(stored).collect()]
    folder = run_folder(spark, "completion")
    accepted = enrich.accepted_raw(enrich.conform_raw(latest_files(for_days(snapshot_files, done))))
    missing = accepted.join(stored.distinct(), ["scraped_date", "repo_name"], "left_anti")
    answers = stage_answers(enrich.label_records(missing, model), f"{folder}/answers")
    validated = enrich.validate_responses(answers)
    new_rows = enrich.assemble_signals(enrich.accepted_labels(validated))
    new_rows.hint("rebalance", "scraped_date").write.mode("append").partitionBy("scraped_date").parquet(signals_path)
    return response_rejects(validated)
