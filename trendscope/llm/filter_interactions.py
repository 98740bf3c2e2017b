"""Show how document filters interact, for every order in which they could run.

The filters that have run so far form a state, and running one more is an edge to the
next state; the states of ``n`` filters are the subsets of ``n``. What an edge removes only
depends on which filters documents fail, so documents are counted once by their set of
failures. Every order of the filters is a path through the states and reads its steps from
the edges. Counting forward how many orders reach a state and backward how many leave it
tells how many orders use an edge; the edges' removals, weighted so, sum to a filter's
Shapley value over all orders.

A condition that is null counts as passed. Rows are counted as often as they occur.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def path_counts(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """By state (a bitmap of filters that ran): the orders that reach it from no filter,
    and those that go on from it to all filters."""
    states = 1 << filters
    reaching, leaving = np.zeros(states, np.int64), np.zeros(states, np.int64)
    reaching[0] = leaving[-1] = 1
    for state in range(states):
        for f in range(filters):
            if state >> f & 1:
                reaching[state] += reaching[state ^ 1 << f]
    for state in reversed(range(states)):
        for f in range(filters):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return reaching, leaving


def filter_interactions(rows: DataFrame, filters: dict[str, Column], part: str, marks: dict[str, Column]) -> DataFrame:
    """Counts for every order of the ``filters`` (name to the condition on which it removes
    a row) and every value of the column ``part``.

    Returns one row per part, ``filter_order`` (the names joined) and ``step`` from 1, with
    the rows ``kept`` after the step, ``removed`` by it, ``redundant`` (removed earlier, though
    this filter would remove them too), ``unique_fails`` (that no other filter would remove),
    ``<mark>_lost`` for each of ``marks`` (removed here and marked), and ``shapley``: what the
    filter removes, summed over all orders."""
    names, n = list(filters), len(filters)
    states = 1 << n
    failures = sum((F.when(fails, 1 << f).otherwise(0) for f, fails in enumerate(filters.values())), F.lit(0))
    sums = [F.count("*").alias("rows"), *(F.sum(F.when(mark, 1).otherwise(0)).alias(m) for m, mark in marks.items())]
    counts = rows.groupBy(F.col(part).alias("part"), failures.alias("failures")).agg(*sums)

    reaching, leaving = path_counts(n)
    orders = list(permutations(range(n)))
    labels = pa.array(["".join(names[f] for f in order) for order in orders for _ in order], pa.string())
    filter_at = np.array(orders, np.int64).ravel()
    before = np.array([[sum(1 << g for g in order[:i]) for i in range(n)] for order in orders], np.int64).ravel()
    after = before | 1 << filter_at
    survives = np.array([[not state & failed for failed in range(states)] for state in range(states)], np.int64)
    measures, lost = ["rows", *marks], [f"{m}_lost" for m in marks]

    def report(key, group):
        by_failures = np.zeros((states, len(measures)), np.int64)
        by_failures[group["failures"].to_numpy()] = np.stack([group[m].to_numpy() for m in measures], axis=1)
        kept = survives @ by_failures
        # What running filter f in a state removes; nothing if it has run already.
        removed = np.stack([kept - kept[np.arange(states) | 1 << f] for f in range(n)], axis=1)
        uses = np.stack([reaching * leaving[np.arange(states) | 1 << f] * (np.arange(states) >> f & 1 == 0) for f in range(n)], axis=1)
        shapley = (uses * removed[:, :, 0]).sum(0)
        fails = removed[0, :, 0]
        here = removed[before, filter_at]
        columns = {
            "part": pa.repeat(key[0], len(labels)),
            "filter_order": labels,
            "step": pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()),
            "kept": kept[after, 0],
            "removed": here[:, 0],
            "redundant": fails[filter_at] - here[:, 0],
            "unique_fails": by_failures[1 << filter_at, 0],
            **{m: here[:, i] for i, m in enumerate(lost, start=1)},
            "shapley": shapley[filter_at],
        }
        return pa.table(columns)

    longs = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in longs)
    return counts.groupBy("part").applyInArrow(report, schema)


def repeats_earlier(rows: DataFrame, key: str, content: str) -> DataFrame:
    """``rows`` with a column ``repeats_earlier``: whether the same ``content`` occurs in a
    row with a smaller ``key``. Content should be short, such as a digest. No row repeats
    one without a key, nor the other way round."""
    first = rows.where(F.col(key).isNotNull()).groupBy(F.col(content).alias("_content")).agg(F.min(key).alias("_first"))
    # Joined on both columns, so that a content shared by very many rows is no single key.
    found = rows.join(first, (F.col(content) == F.col("_content")) & (F.col(key) == F.col("_first")), "left")
    return found.withColumn("repeats_earlier", F.col("_first").isNull() & F.col(key).isNotNull()).drop("_content", "_first")
