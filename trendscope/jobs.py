"""Ready-to-run jobs over a folder of project tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the project tables
as ``<name>.parquet`` (``signals``, ``snapshot_files``, ``captures``,
``model_responses``, ``repositories``, ``signal_enums``). The jobs run with the
dashboard's report settings below; the operators they call take every setting
as an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .operators import collect, enrich, forecast, history, quality, trends, views
from .operators import model as model_ops
from .operators import momentum as mom
from .operators.model import RecordedModel
from .plans import cycle
from .plans import dashboard as dash
from .plans import enrichment as enr
from .sources import captures as cap
from .sources import signals as sig
from .session import run_folder, stage
from .sources import snapshot_files as snap
from .sources import snapshot_table as stable
from .reference_sql import has_reference_sql, reference_sql
from .schemas import README_SNIPPET_CHARS
from .tables import read_table, table_path

# Report settings of the scheduled dashboard jobs.
REPORT_DAY = dt.date(2026, 1, 6)
WINDOW = 90
RISING_MIN_MOMENTUM = 0.0
FILTER_MIN_MOMENTUM = 1.0
TOP_N = 20
DRILLDOWN_CATEGORY = "AI/ML"
REPLAY_START = dt.date(2025, 12, 1)
REPLAY_END = REPORT_DAY
REPLAY_WINDOW = 30
HISTORY_START = dt.date(2025, 9, 1)
# Every backtested day has the days that its outcome needs before the report day.
BACKTEST_START = dt.date(2025, 10, 1)
BACKTEST_END = dt.date(2025, 12, 29)
OFFERED_WINDOWS = (7, 14, 30, 60, 90)
FORECAST_DAYS = [dt.date(2025, 11, 3) + dt.timedelta(weeks=w) for w in range(9)]
REACH_WINDOWS = (7, 30, 90)
PREVIOUS_EDITION = REPORT_DAY - dt.timedelta(days=7)

# Collection settings: the days the repository lookups cover, the snapshot
# size of a scheduled run, and a limit high enough to keep whole days.
CAPTURE_START = dt.date(2026, 1, 14)
CAPTURE_END = dt.date(2026, 1, 28)
SNAPSHOT_LIMIT = 25
BUILD_LIMIT = 100_000


def report_params(name: str | None = None) -> dict:
    """The report settings of job ``name`` as parameters of its reference SQL."""
    params = {
        "as_of": REPORT_DAY.isoformat(),
        "window": WINDOW,
        "min_momentum": RISING_MIN_MOMENTUM,
        "top_n": TOP_N,
        "category": DRILLDOWN_CATEGORY,
        "start": REPLAY_START.isoformat(),
        "end": REPLAY_END.isoformat(),
        "windows": ", ".join(f"({w})" for w in OFFERED_WINDOWS),
        "reach_windows": ", ".join(f"({w})" for w in REACH_WINDOWS),
        "capture_start": CAPTURE_START.isoformat(),
        "capture_end": CAPTURE_END.isoformat(),
        "snapshot_limit": SNAPSHOT_LIMIT,
        "history_start": HISTORY_START.isoformat(),
        "snippet_chars": README_SNIPPET_CHARS,
        "prompt_intro": enrich.PROMPT_INTRO,
    }
    if name in ("momentum_by_day", "category_momentum_by_day"):
        params["window"] = REPLAY_WINDOW
    if name == "momentum_backtest":
        params |= {"window": REPLAY_WINDOW, "start": BACKTEST_START.isoformat(), "end": BACKTEST_END.isoformat()}
    if name == "radar_changes":
        days = {"new_edition": REPORT_DAY, "old_edition": PREVIOUS_EDITION}
        params |= {edition: reference_sql("radar_edition", **params | {"as_of": day.isoformat()}) for edition, day in days.items()}
    if name == "filter_momentum":
        params["min_momentum"] = FILTER_MIN_MOMENTUM
    return params


def has_reference(name: str) -> bool:
    return has_reference_sql(name)


def reference_query(name: str) -> str:
    """DuckDB SQL stating the result of job ``name`` with its report settings."""
    return reference_sql(name, **report_params(name))


def _signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.read_signals(spark, table_path(tables_dir, "signals"))


def _momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.tool_momentum(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


# --- momentum -----------------------------------------------------------------


def tool_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.tool_mentions(_signals(spark, tables_dir))


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.trailing_window(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


def tool_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.tool_stats(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


def dominant_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.dominant_maturity(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


def trailing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.trailing_counts(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


def tool_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _momentum(spark, tables_dir)


def rank_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.rank_momentum(_momentum(spark, tables_dir))


def category_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.category_momentum(_momentum(spark, tables_dir))


def tool_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.tool_daily_series(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


def daily_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparkline of the most mentioned tool in the window."""
    signals = _signals(spark, tables_dir)
    top = mom.most_mentioned_tool(signals, REPORT_DAY, WINDOW)
    return mom.daily_appearances(signals, top, REPORT_DAY, WINDOW)


def momentum_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.momentum_by_day(_signals(spark, tables_dir), REPLAY_START, REPLAY_END, REPLAY_WINDOW)


def category_momentum_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.category_momentum_by_day(
        _signals(spark, tables_dir), REPLAY_START, REPLAY_END, REPLAY_WINDOW
    )


def tool_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.tool_first_seen(_signals(spark, tables_dir))


def momentum_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mom.momentum_by_window(_signals(spark, tables_dir), REPORT_DAY, OFFERED_WINDOWS)


def category_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_share_by_day(_signals(spark, tables_dir), HISTORY_START, REPORT_DAY)


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.momentum_backtest(_signals(spark, tables_dir), BACKTEST_START, BACKTEST_END, REPLAY_WINDOW)


def forecast_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tool's expected share of the coming days' mentions, for each Monday of the autumn."""
    return forecast.forecast_mentions(_signals(spark, tables_dir), FORECAST_DAYS)


def tool_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.tool_pairs(_signals(spark, tables_dir), REPORT_DAY, WINDOW)


def tool_stacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tools that are used together, grouped into stacks."""
    return trends.tool_stacks(tool_pairs(spark, tables_dir))


def tool_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different repos behind each tool, for every replayed day and window."""
    return history.tool_reach(_signals(spark, tables_dir), REPLAY_START, REPLAY_END, REACH_WINDOWS)


def tool_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady popularity of each tool, which date its take-off and decline."""
    return history.tool_phases(_signals(spark, tables_dir), HISTORY_START, REPORT_DAY)


def listing_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each repo stayed listed without a break."""
    return history.listing_streaks(_signals(spark, tables_dir), HISTORY_START, REPORT_DAY)


def unify_tool_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal rows with one spelling per tool. The spellings that were replaced
    are written, with their counts, below the checkpoint folder."""
    signals = _signals(spark, tables_dir)
    spellings = stage(trends.tool_spellings(signals))
    spellings.where("tool <> name").write.parquet(run_folder(spark, "replaced-spellings"))
    return trends.unify_tool_names(signals, spellings)


# --- dashboard views ------------------------------------------------------------


def filter_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.filter_momentum(_momentum(spark, tables_dir), FILTER_MIN_MOMENTUM)


def rising_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.rising_tools(_momentum(spark, tables_dir), RISING_MIN_MOMENTUM, TOP_N)


def category_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.category_drilldown(_momentum(spark, tables_dir), DRILLDOWN_CATEGORY)


def drilldown_with_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = _signals(spark, tables_dir)
    drill = views.category_drilldown(mom.tool_momentum(signals, REPORT_DAY, WINDOW), DRILLDOWN_CATEGORY)
    series = mom.tool_daily_series(signals, REPORT_DAY, WINDOW)
    return views.drilldown_with_series(drill, series)


def active_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.active_categories(_momentum(spark, tables_dir))


def radar_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.radar_grid(mom.category_momentum(_momentum(spark, tables_dir)), RISING_MIN_MOMENTUM)


def radar_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed on the radar since last week's edition."""
    return trends.radar_changes(_signals(spark, tables_dir), REPORT_DAY, PREVIOUS_EDITION, WINDOW)


def radar_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.radar_extent(mom.category_momentum(_momentum(spark, tables_dir)), RISING_MIN_MOMENTUM)


# --- the signal table -------------------------------------------------------------


def read_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _signals(spark, tables_dir)


def processed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.processed_dates(_signals(spark, tables_dir))


def signal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.signal_count(_signals(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.date_bounds(_signals(spark, tables_dir))


def duplicate_signal_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_signal_keys(_signals(spark, tables_dir))


# --- raw snapshot files -------------------------------------------------------------


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.latest_files(read_table(spark, tables_dir, "snapshot_files"))


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.latest_versions(read_table(spark, tables_dir, "snapshot_files"))


def snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.snapshot_dates(_versions(spark, tables_dir))


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.read_snapshots(_files(spark, tables_dir))


def snapshot_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.snapshot_file_check(_files(spark, tables_dir))


def conform_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.conform_raw(_files(spark, tables_dir))


def raw_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.raw_rejects(_files(spark, tables_dir))


def _prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.render_prompts(enrich.accepted_raw(enrich.conform_raw(_files(spark, tables_dir))))


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prompts(spark, tables_dir)


def distinct_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.distinct_prompts(_prompts(spark, tables_dir))


def _recorded_model(spark: SparkSession, tables_dir: str) -> RecordedModel:
    return RecordedModel(read_table(spark, tables_dir, "model_responses"))


def extract_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model output per accepted record, replayed from the recorded answers and staged
    once, so that later steps never call the model again."""
    return stage(model_ops.extract_signals(_prompts(spark, tables_dir), _recorded_model(spark, tables_dir)))


def validate_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.validate_signals(read_table(spark, tables_dir, "model_responses"))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.reject_reasons(read_table(spark, tables_dir, "model_responses"))


def response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.response_rejects(read_table(spark, tables_dir, "model_responses"))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = enrich.accepted_raw(enrich.conform_raw(_files(spark, tables_dir)))
    answers = enrich.label_records(accepted, _recorded_model(spark, tables_dir))
    return enrich.accepted_labels(enrich.validate_responses(answers))


def fallback_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.fallback_tools(_labelled(spark, tables_dir))


def assemble_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.assemble_signals(_labelled(spark, tables_dir))


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enr.pending_days(_versions(spark, tables_dir), _signals(spark, tables_dir))


def enrichment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report a normal run would print, computed without writing anything."""
    files = read_table(spark, tables_dir, "snapshot_files")
    return enr.expected_report(files, _signals(spark, tables_dir), _recorded_model(spark, tables_dir))


def labelling_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model requests of all pending days once, for a batch labelling run."""
    files = enr.pending_files(read_table(spark, tables_dir, "snapshot_files"), pending_days(spark, tables_dir))
    prompts = enrich.render_prompts(enrich.accepted_raw(enrich.conform_raw(files)))
    out = run_folder(spark, "labelling-requests")
    enrich.labelling_requests(prompts).write.parquet(out)
    return spark.read.parquet(out)


def compare_model_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded answers' labels against those stored in the signal table."""
    return quality.compare_model_labels(_signals(spark, tables_dir), validate_signals(spark, tables_dir))


def rewritten_processed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rewritten_processed_days(_versions(spark, tables_dir), _signals(spark, tables_dir))


# --- captured responses --------------------------------------------------------------



def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.latest_responses(read_table(spark, tables_dir, "captures"))


def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.listing_cards(_responses(spark, tables_dir))


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.extract_listings(_cards(spark, tables_dir))


def normalize_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.normalize_identity(_cards(spark, tables_dir))


def normalize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.count_texts(_cards(spark, tables_dir))


def dropped_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.dropped_cards(_cards(spark, tables_dir))


def extract_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.extract_search_results(_responses(spark, tables_dir))


def decode_readmes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.decode_readmes(_responses(spark, tables_dir))


def extract_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.extract_topics(_responses(spark, tables_dir))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap.fetch_failures(read_table(spark, tables_dir, "captures"))


def choose_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    listings = cap.extract_listings(cap.listing_cards(responses))
    return collect.choose_source(listings, cap.extract_search_results(responses))


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    cards = cap.listing_cards(responses)
    return collect.source_entries(cards, cap.extract_search_results(responses))


def limit_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = collect.limit_snapshot(_entries(spark, tables_dir), SNAPSHOT_LIMIT)
    return kept.select("scraped_date", "position", "repo_name")


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle.detailed_entries(read_table(spark, tables_dir, "captures"), BUILD_LIMIT).select(
        "scraped_date", "position", "repo_name", "topics", "readme_snippet"
    )


def recent_top_starred(spark: SparkSession, tables_dir: str) -> DataFrame:
    repos = read_table(spark, tables_dir, "repositories")
    return collect.recent_top_starred(repos, CAPTURE_START, CAPTURE_END, SNAPSHOT_LIMIT)


# --- written tables ----------------------------------------------------------------------
# These jobs write below a fresh folder of the session's checkpoint root and
# return what they read back.


def write_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the accepted raw records as the day-partitioned snapshot table."""
    accepted = enrich.accepted_raw(enrich.conform_raw(_files(spark, tables_dir)))
    out = run_folder(spark, "snapshots")
    stable.write_snapshot_table(stable.number_records(accepted), out)
    return stable.read_snapshot_table(spark, out)


def export_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each stored snapshot day as one JSON array file."""
    snapshots = write_snapshots(spark, tables_dir)
    out = run_folder(spark, "snapshot-json")
    stable.export_snapshot_json(snapshots, out)
    return stable.read_snapshot_json(spark, out)


def build_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses -> finished raw snapshots for every captured day."""
    captures = read_table(spark, tables_dir, "captures")
    return cycle.build_snapshots(spark, captures, run_folder(spark, "built-snapshots"), BUILD_LIMIT)


def carry_forward_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished snapshots in which repos with failed lookups have their last known details."""
    snapshots = build_snapshots(spark, tables_dir)
    return cycle.complete_snapshots(spark, read_table(spark, tables_dir, "captures"), snapshots, run_folder(spark, "completed-snapshots"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every dashboard view for the report day; return the radar grid."""
    out = run_folder(spark, "dashboard")
    written = dash.refresh_dashboard(
        spark, _signals(spark, tables_dir), out, REPORT_DAY, WINDOW, RISING_MIN_MOMENTUM, TOP_N
    )
    return written["radar_grid"]
