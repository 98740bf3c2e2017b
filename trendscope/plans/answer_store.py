"""Keep the model's answers, so that an input it has answered is never asked about again.

Repos stay listed for days with the same details, and each model call is slow. A table of
calls holds every call by the digest of its prompt, with why its answer was rejected, if it
was. An input's answer is the accepted one with the earliest day. Calls are stored before
anything else happens with them, so a run that fails later has lost none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich
from ..operators.model import RecordedModel
from ..sources.signals import path_exists
from ..sources.snapshot_files import latest_files
from .enrichment import EnrichmentRun, run_enrichment

CALLS_SCHEMA = "input_digest binary, scraped_date date, path string, position int, repo_name string, response string, error string, reason string"
ASKED = ["scraped_date", "path", "position", "repo_name", "prompt"]


def _with_digest(prompts: DataFrame) -> DataFrame:
    return prompts.withColumn("input_digest", F.unhex(F.sha2("prompt", 256)))


def _store(answers: DataFrame, path: str) -> DataFrame:
    """Check ``answers`` and add them to the calls at ``path``; returns what was added."""
    columns = [field.split()[0] for field in CALLS_SCHEMA.split(", ")]
    part = f"{path}/run={uuid.uuid4().hex}"
    enrich.validate_responses(answers).select(*columns).write.parquet(part)
    return answers.sparkSession.read.schema(CALLS_SCHEMA).parquet(part)


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """All stored calls; none if there is no table yet."""
    return spark.read.schema(CALLS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], CALLS_SCHEMA)


def known_answers(calls: DataFrame) -> DataFrame:
    """The accepted response of each answered input: that of the earliest day."""
    order = F.struct("scraped_date", "path", "position")
    return calls.where("reason IS NULL").groupBy("input_digest").agg(F.min_by("response", order).alias("response"))


class ReusingModel:
    """Asks ``model`` once about each input that the calls at ``path`` don't answer.

    ``calls`` holds the calls that the last run made."""

    def __init__(self, model, path: str):
        self.model, self.path = model, path
        self.calls: DataFrame | None = None

    def answer(self, prompts: DataFrame) -> DataFrame:
        keyed = _with_digest(prompts)
        known = known_answers(read_calls(prompts.sparkSession, self.path))
        first = F.min_by(F.struct(*ASKED), F.struct("scraped_date", "path", "position")).alias("first")
        unknown = keyed.join(known, "input_digest", "left_anti").groupBy("input_digest").agg(first)
        self.calls = _store(self.model.answer(unknown.select("input_digest", "first.*")), self.path)
        # An input is either known or was just asked about, so each digest is here once.
        answers = known.select("input_digest", "response", F.lit(None).cast("string").alias("error")).unionAll(
            self.calls.select("input_digest", "response", "error")
        )
        return keyed.join(answers, "input_digest", "left").drop("input_digest")


def remember_recorded_calls(snapshot_files: DataFrame, model_responses: DataFrame, path: str) -> None:
    """Start a table of calls from answers recorded by day and repo, for all days' records.

    Only each input's earliest accepted answer is kept."""
    records = enrich.accepted_raw(enrich.conform_raw(latest_files(snapshot_files)))
    asked = _with_digest(enrich.with_prompts(records)).select("input_digest", *ASKED)
    checked = enrich.validate_responses(RecordedModel(model_responses).answer(asked)).where("reason IS NULL")
    order = F.struct("scraped_date", "path", "position")
    earliest = checked.groupBy("input_digest").agg(F.min_by(F.struct(*ASKED[:4], "response", "error"), order).alias("call"))
    _store(earliest.select("input_digest", "call.*"), path)


def calls_report(report: DataFrame, calls: DataFrame) -> DataFrame:
    """A run's report by day, with how many model calls were made and how many saved."""
    # The line of totals has no day, so the calls of all days count for it as well.
    days = calls.select(F.explode(F.array("scraped_date", F.lit(None).cast("date"))).alias("day"))
    made = days.groupBy("day").agg(F.count(F.lit(1)).alias("calls_made"))
    joined = report.join(made, report["scraped_date"].eqNullSafe(made["day"]), "left").drop("day").fillna(0, ["calls_made"])
    return joined.withColumn("calls_saved", F.col("repos") - F.col("calls_made"))


def enrich_reusing_answers(spark: SparkSession, snapshot_files: DataFrame, model, signals_path: str, calls_path: str) -> EnrichmentRun:
    """Enrich the pending days like ``run_enrichment``, but ask ``model`` only about inputs
    that the calls at ``calls_path`` don't answer. Records with the same input get the same
    labels on all days. The report also counts the calls made and saved."""
    reusing = ReusingModel(model, calls_path)
    run = run_enrichment(spark, snapshot_files, reusing, signals_path)
    if run.report is not None and reusing.calls is not None:
        run.report = calls_report(run.report, reusing.calls)
    return run
