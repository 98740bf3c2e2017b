"""How categories, tools and their momentum develop: shares, companions, hindsight."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .momentum import momentum_by_day, tool_mentions, tool_momentum, trailing_window


def category_share_by_day(signals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each category's share of a day's enriched repos, from ``start`` to ``end``.

    Every day with rows has a row for every category of the range, so stacked areas
    have no holes. A missing category counts as one of its own.
    """
    rows = signals.where(F.col("scraped_date").between(F.lit(start), F.lit(end)))
    counts = rows.groupBy("scraped_date", "category").agg(F.countDistinct("repo_name").alias("repos"))
    # One struct per category label, as sets leave bare NULLs out.
    labels = counts.agg(F.collect_set(F.struct("category")).alias("labels")).scalar()
    grid = counts.select("scraped_date").distinct().select("scraped_date", F.explode(labels).alias("label"))
    zeros = grid.select("scraped_date", "label.category", F.lit(0).cast("long").alias("repos"))
    filled = counts.unionAll(zeros).groupBy("scraped_date", "category").agg(F.sum("repos").alias("repos"))
    return filled.withColumn("share", F.col("repos") / F.sum("repos").over(Window.partitionBy("scraped_date")))


def momentum_backtest(signals: DataFrame, start: dt.date, end: dt.date, window: int = 30, ahead: int = 8) -> DataFrame:
    """Whether tools scored as rising got more mentions in the days that followed.

    For every report day and direction: the tools, their mentions in the trailing
    week and in the next ``ahead`` days, and how many tools grew. ``ahead`` is 8 as
    the trailing week includes both its first and its last day.
    """
    scored = momentum_by_day(signals, start, end, window).where("momentum_score IS NOT NULL")
    later = tool_mentions(
        signals.where((F.col("scraped_date") > F.lit(start)) & (F.col("scraped_date") <= F.lit(end + dt.timedelta(days=ahead))))
    )
    daily = later.groupBy("tool", "category", "scraped_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.greatest(F.date_sub("scraped_date", ahead), F.lit(start))
    last = F.least(F.date_sub("scraped_date", 1), F.lit(end))
    following = daily.withColumn("as_of", F.explode(F.sequence(first, last)))
    # Both sides are summed per key, which also matches missing tools and categories.
    keys, none = ["as_of", "tool", "category"], F.lit(None)
    both = scored.select(*keys, "momentum_score", "last_7d", F.lit(0).cast("long").alias("n")).unionAll(
        following.select(*keys, none.cast("double"), none.cast("long"), "n")
    )
    tools = both.groupBy(*keys).agg(
        F.max("momentum_score").alias("score"), F.max("last_7d").alias("before"), F.sum("n").alias("after")
    )
    direction = F.when(F.col("score") > 1, "rising").when(F.col("score") < 1, "cooling").otherwise("level")
    return tools.where("score IS NOT NULL").groupBy("as_of", direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("tools"),
        F.sum("before").alias("mentions_before"),
        F.sum("after").alias("mentions_after"),
        F.count_if(F.col("after") > F.col("before")).alias("grew"),
    )


def _pairs(tools):
    """All pairs of a sorted array of different names."""
    size = F.size(tools)
    return F.flatten(
        F.transform(
            tools,
            lambda a, i: F.transform(F.slice(tools, i + 2, size), lambda b: F.struct(a.alias("tool_a"), b.alias("tool_b"))),
        )
    )


def tool_pairs(signals: DataFrame, as_of, window: int = 90) -> DataFrame:
    """Tools that repos use together, and how much their sets of repos overlap.

    A repo pairs two tools if one of its rows names both; ``either`` counts the repos
    that name at least one of them in any row. Each repo's rows are brought together
    before its pairs are formed, so tasks count pairs of tools, of which there are few,
    and never hold a repo's own pairs besides those of one repo.
    """
    rows = trailing_window(signals, as_of, window).select(
        "repo_name", F.array_sort(F.array_distinct(F.array_compact("tools"))).alias("tools")
    )
    repos = rows.groupBy("repo_name").agg(F.collect_set("tools").alias("rows"))
    named = F.array_sort(F.array_distinct(F.flatten("rows")))
    repos = repos.select(named.alias("named"), F.array_distinct(F.flatten(F.transform("rows", _pairs))).alias("paired"))

    def marked(pairs, paired: bool):
        return F.transform(pairs, lambda pair: F.struct(pair.alias("pair"), F.lit(paired).alias("paired")))

    found = repos.select(F.explode(F.concat(marked(F.col("paired"), True), marked(_pairs(F.col("named")), False))).alias("found"))
    counts = found.groupBy("found.pair").agg(F.count_if("found.paired").alias("repos"), F.count_if(~F.col("found.paired")).alias("both")).where("repos > 0")
    users = repos.select(F.explode("named").alias("tool")).groupBy("tool").agg(F.count(F.lit(1)).alias("n"))
    a, b = (users.select(F.col("tool").alias(f"tool_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    joined = counts.select("pair.*", "repos", "both").join(a, "tool_a").join(b, "tool_b")
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    return joined.select("tool_a", "tool_b", "repos", either.alias("either"), (F.col("repos") / either).alias("overlap"))


def tool_stacks(pairs: DataFrame) -> DataFrame:
    """Group the tools of ``pairs`` (see ``tool_pairs``) into stacks that are used together.

    Each tool is linked to its companion, the tool that it overlaps with most (ties: the
    lowest name), and chains of links make a stack. Overlaps never fall along a chain, so
    every chain ends in two tools that are each other's companions. All tools find that end
    at once by following their links twice as far in each round."""
    ends = [F.struct(F.col(x).alias("tool"), F.col(y).alias("companion")) for x, y in (("tool_a", "tool_b"), ("tool_b", "tool_a"))]
    both = pairs.select(F.explode(F.array(*ends)).alias("link"), "overlap").select("link.*", "overlap")
    best = F.min(F.struct((-F.col("overlap")).alias("less"), F.col("companion").alias("name")))
    linked = stage(both.groupBy("tool").agg(best.alias("best"))).select(
        "tool", F.col("best.name").alias("companion"), (-F.col("best.less")).alias("overlap")
    )
    back = linked.select(F.col("tool").alias("companion"), F.col("companion").alias("back"))
    last = (F.col("back") == F.col("tool")) & (F.col("tool") < F.col("companion"))
    reached = stage(linked.join(back, "companion").select("tool", F.when(last, F.col("tool")).otherwise(F.col("companion")).alias("end")))
    while True:
        onward = reached.select(F.col("tool").alias("end"), F.col("end").alias("next"))
        further = stage(reached.join(onward, "end").select("tool", "end", "next"))
        reached = further.select("tool", F.col("next").alias("end"))
        if further.where("end <> next").isEmpty():
            break
    stacks = reached.groupBy("end").agg(F.min("tool").alias("stack"), F.count(F.lit(1)).alias("stack_size"))
    return linked.join(reached, "tool").join(stacks, "end").select("tool", "companion", "overlap", "stack", "stack_size")


def radar_changes(signals: DataFrame, as_of: dt.date, previous: dt.date, window: int = 90) -> DataFrame:
    """What changed between two editions of the radar: the tools that entered or left a
    category, and those that moved to another maturity tier or direction.

    An edition knows nothing dated after its day. A missing category or tier is a value
    like any other."""

    def edition(day: dt.date, name: str) -> DataFrame:
        scored = tool_momentum(signals.where(F.col("scraped_date") <= F.lit(day)), day, window)
        score = F.col("momentum_score")
        direction = F.when(score > 1, "rising").when(score < 1, "cooling").when(score == 1, "level")
        return scored.select("tool", "category", F.struct("maturity", direction.alias("direction")).alias(name))

    # Grouping matches missing values too, which a join on equality would not.
    both = edition(as_of, "after").unionByName(edition(previous, "before"), allowMissingColumns=True)
    rows = both.groupBy("tool", "category").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    moved = ~F.col("before.maturity").eqNullSafe(F.col("after.maturity")) | ~F.col("before.direction").eqNullSafe(F.col("after.direction"))
    change = F.when(F.col("before").isNull(), "entered").when(F.col("after").isNull(), "left").when(moved, "moved")
    values = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in ("maturity", "direction") for side in ("before", "after")]
    return rows.select("tool", "category", change.alias("change"), *values).where("change IS NOT NULL")


def tool_spellings(signals: DataFrame) -> DataFrame:
    """Every stored spelling of a tool (``tool``), its most frequent clean form
    (``name``) and how often it is stored (``n``).

    A clean form is in Unicode form NFC without surrounding white space; forms that
    differ only in case are one tool. Ties go to the lowest form.
    """

    @F.arrow_udf("string")
    def clean(tools: pa.Array) -> pa.Array:
        return pa.array([unicodedata.normalize("NFC", t.as_py()).strip() for t in tools], pa.string())

    stored = signals.select(F.explode("tools").alias("tool")).where("tool IS NOT NULL").groupBy("tool").agg(F.count(F.lit(1)).alias("n"))
    forms = stored.withColumn("form", clean("tool")).withColumn("folded", F.lower("form"))
    counts = forms.groupBy("folded", "form").agg(F.sum("n").alias("n"))
    names = counts.groupBy("folded").agg(F.min(F.struct((-F.col("n")).alias("less"), "form")).alias("best"))
    return forms.join(names, "folded").select("tool", F.col("best.form").alias("name"), "n")


def unify_tool_names(signals: DataFrame, spellings: DataFrame) -> DataFrame:
    """The signal rows with each element of ``tools`` under its tool's name.

    Each distinct array is rewritten once, then joined back to its rows; order,
    repeats and NULL elements stay, as do empty and NULL arrays.
    """
    arrays = signals.select("tools").where(F.size("tools") > 0).distinct()
    elements = arrays.select("tools", F.posexplode("tools").alias("at", "tool"))
    named = elements.join(spellings.select("tool", "name"), "tool", "left")
    places = F.array_sort(F.collect_list(F.struct("at", "name")))
    renamed = named.groupBy("tools").agg(F.transform(places, lambda p: p["name"]).alias("names"))
    joined = signals.join(renamed, "tools", "left").withColumn("tools", F.coalesce("names", "tools"))
    return joined.select(signals.columns)
