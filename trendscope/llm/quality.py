"""Rank texts by quality, learned from preferences between documents.

All labelled documents are dealt to groups, and each good one is preferred over every
bad one of its group. The Bradley-Terry model gives every document a strength that is
linear in features of its text, and the logistic loss on feature differences of the
pairs fits the weights. A document's score is the quantile of its strength among the
training documents, stretched so that the quantile that separates as many documents as
are labelled bad falls on a fixed threshold.

A null text is treated as empty; empty texts are scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged

THRESHOLD = 0.3
# Documents that are compared with each other, and how many of them have the rarer label.
GROUP_SIZE = 1000
RARER_PER_GROUP = 20
RIDGE = 1e-3

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_STOPS = b".,;:'-\"()"


def features(text: str | None) -> list[float]:
    """What a text looks like: sizes, kinds of characters, repetition and line shape."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.splitlines() or [b""]
    n, size = max(len(words), 1), max(len(data), 1)

    def share(chars: bytes) -> float:
        return (len(data) - len(data.translate(None, chars))) / size

    upper, lower, digits, spaces, stops = map(share, (_UPPER, _LOWER, _DIGITS, _SPACE, _STOPS))
    distinct = len(set(words))
    base = [
        np.log1p(len(words)),
        np.log1p(len(data)) - np.log1p(len(words)),
        upper / max(upper + lower, 1e-9),
        digits,
        stops,
        max(0.0, len(data) / size - upper - lower - digits - spaces - stops),
        distinct / n,
        np.log1p(distinct) - 0.85 * np.log1p(len(words)),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        data.count(b"|") / n,
        data.count(b"!") / n,
        data.count(b"http") / n,
    ]
    return [float(x) for x in base]


@dataclass
class QualityModel:
    """Feature scaling, Bradley-Terry weights, and the strengths at evenly spaced
    quantiles of the training documents with the scores they stand for."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    strengths: np.ndarray
    scores: np.ndarray

    def strength(self, x: np.ndarray) -> np.ndarray:
        return expand(x, self.centre, self.spread) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.strength(x), self.strengths, self.scores)


def expand(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Scaled features, bounded, with their squares, as either extreme may be bad."""
    z = np.clip((x - centre) / spread, -6, 6)
    return np.hstack([z, z * z])


def comparison_groups(rows: DataFrame, total: int, better: int) -> DataFrame:
    """Deal ``rows`` (doc_id, good, x) to groups in which good and bad documents meet.

    Every document is in a group. Those of the rarer label join as many groups as it takes
    to have about ``RARER_PER_GROUP`` of them in each. Per group: the features of the good
    documents and of the bad ones, in their own order, however the documents are stored."""
    groups = -(-total // GROUP_SIZE)
    rarer_is_good, rarer = 2 * better < total, min(better, total - better)
    places = min(groups, -(-RARER_PER_GROUP * groups // rarer))
    last = F.when(F.col("good") == F.lit(rarer_is_good), F.lit(places - 1)).otherwise(F.lit(0))
    number = F.transform(F.sequence(F.lit(0), last), lambda i: F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(groups)) + i, F.lit(groups)))
    dealt = rows.select("good", "x", F.explode(number).alias("number"))
    sides = [F.array_sort(F.collect_list(F.when(side, F.col("x")))) for side in (F.col("good"), ~F.col("good"))]
    return dealt.groupBy("number").agg(sides[0].alias("good"), sides[1].alias("bad")).where("size(good) > 0 AND size(bad) > 0")


def pair_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of all pairs of a good and a bad document: their number, then the slope and the
    curvature of their logistic loss, in one row."""
    p = 1 / (1 + np.exp(-np.clip((good @ weights)[:, None] - (bad @ weights)[None, :], -30, 30)))
    slope = (1 - p).sum(1) @ good - (1 - p).sum(0) @ bad
    curve = p * (1 - p)
    mixed = good.T @ curve @ bad
    bend = (good.T * curve.sum(1)) @ good + (bad.T * curve.sum(0)) @ bad - mixed - mixed.T
    return np.concatenate([[p.size], slope, bend.ravel()])


def fit_preferences(groups: DataFrame, centre: np.ndarray, spread: np.ndarray, steps: int = 25) -> np.ndarray:
    """Fit Bradley-Terry weights by Newton steps on the logistic loss of all pairs within
    ``groups``. Each task adds up its groups, and only these sums reach the driver."""
    width = 2 * len(centre)
    weights = np.zeros(width)
    for _ in range(steps):

        def add_up(batches, weights=weights):
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                for good, bad in zip(batch.column("good"), batch.column("bad")):
                    sides = (expand(x.values.flatten().to_numpy().reshape(-1, len(centre)), centre, spread) for x in (good, bad))
                    total += pair_sums(*sides, weights)
            yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

        sums = np.sum(groups.mapInArrow(add_up, "sums array<double>").toArrow()["sums"].to_pylist(), 0)
        if not np.any(sums):
            break
        slope, curve = sums[1 : 1 + width] / sums[0], sums[1 + width :].reshape(width, width) / sums[0]
        step = np.linalg.solve(curve + RIDGE * np.eye(width), slope - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    # Sums differ in their last digits with the order of tasks; the weights don't.
    return np.round(weights, 9)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents (``doc_id``, ``quality`` of 0 or 1).

    Texts are measured where they are stored; only their features are moved. With only one
    label present there is nothing to prefer: weights stay zero and every text gets the same
    score."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = staged(docs.select("doc_id", text_features(F.col("text")).alias("x")).join(known, "doc_id").select("doc_id", "good", "x"), "quality-features")
    width = len(features(""))
    moments = [f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]
    total, better, *moments = rows.agg(F.count(F.lit(1)), F.count_if("good"), *moments).first()
    centre, spread = np.round(np.array(moments if total else [0.0] * 2 * width), 9).reshape(2, width)
    spread = spread + 1e-6
    weights = np.zeros(2 * width)
    if 0 < better < total:
        weights = fit_preferences(staged(comparison_groups(rows, total, better), "quality-groups"), centre, spread)
    return with_quantiles(rows, QualityModel(centre, spread, weights, np.zeros(1), np.zeros(1)), total, better)


def with_quantiles(rows: DataFrame, model: QualityModel, total: int, better: int) -> QualityModel:
    """``model`` with the strengths of all ``rows`` at evenly spaced quantiles. Strengths are
    counted to three decimals, so that few numbers reach the driver."""
    if not total:
        return model

    @F.arrow_udf("double")
    def strength(x: pa.Array) -> pa.Array:
        return pa.array(model.strength(x.flatten().to_numpy().reshape(len(x), -1)) if len(x) else [], pa.float64())

    counts = rows.groupBy(F.round(strength("x"), 3).alias("strength")).count().orderBy("strength").toArrow()
    values, n = counts["strength"].to_numpy(), counts["count"].to_numpy()
    quantiles = np.linspace(0, 1, 1001)
    # Equal strengths take up the ranks from their first to their last.
    ranks = np.stack([np.cumsum(n) - n, np.cumsum(n) - 1], 1).ravel()
    strengths = np.interp(quantiles * (total - 1), ranks, np.repeat(values, 2))
    bad = float(np.clip(1 - better / total, 0.001, 0.999))
    scores = np.interp(quantiles, [0, bad, 1], [0, THRESHOLD, 1])
    strengths, first = np.unique(strengths, return_index=True)
    return replace(model, strengths=strengths, scores=scores[first])


def text_features(text: Column) -> Column:
    """Column of the features of ``text``."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Column of the quality of ``text``, from 0 to 1 (higher: more likely good)."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.array([features(t.as_py()) for t in texts])))

    return score(text)
