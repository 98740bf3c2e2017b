"""Identify the languages of a text, word by word.

Training counts letter trigrams per language over every labelled document and
notes which scripts each language is written in. To label a text, the script of
each word narrows its candidate languages, its trigrams score them, and Viterbi
with a penalty for each switch of language labels spans of words. The text's
language is the one whose spans hold most of its letters.

A text that is null or has no letter gets ``und`` with score 0. Documents without
a language label teach nothing; with no labelled document every text is ``und``.
Long texts are read whole, in pieces, so that little is held besides the words' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 16
# A language uses a script if at least this share of its letters is in it.
MIN_SCRIPT_SHARE = 0.01
# Letters or words of a text that are worked on at once.
PIECE = 1 << 18

# Script ranges of Unicode code points (first, last); letters elsewhere form one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1


def script_table() -> np.ndarray:
    """Script number of every code point; 0 where it is no letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table = np.where(letters, OTHER_SCRIPT, 0).astype(np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), start=1):
        for first, last in ranges:
            table[first : last + 1][letters[first : last + 1]] = number
    return table


def letter_trigrams(text: str, scripts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter its trigram's bucket and its script, and the letter
    numbers at which words (runs of letters) begin. Other characters count as spaces."""
    text = f" {text.lower()} "
    parts, known = [], 0
    for first in range(0, len(text) - 2, PIECE):
        # Each piece comes with the characters on either side of it.
        codes = np.frombuffer(text[first : first + PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        script = scripts[codes]
        codes = np.where(script > 0, codes, np.uint32(32))
        at = np.flatnonzero(script[1:-1]) + 1
        mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA77) + codes[at + 1] * np.uint32(0xC2B2AE3D)
        parts.append(((mixed >> np.uint32(16)).astype(np.uint16), script[at], np.flatnonzero(script[at - 1] == 0) + known))
        known += len(at)
    if not parts:
        return np.zeros(0, np.uint16), np.zeros(0, np.uint8), np.zeros(0, np.intp)
    return tuple(map(np.concatenate, zip(*parts)))


@dataclass
class LanguageModel:
    """``weights[b, l]``: log probability of trigram bucket ``b`` in language ``l``;
    ``written[s, l]``: whether language ``l`` is written in script ``s``."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams and scripts per language over all rows of ``docs``.

    Each task sends one sum per language and bucket; the result that reaches the
    driver is bounded by languages x buckets, whatever the number of documents."""

    def count(batches):
        scripts, counts = script_table(), {}
        for batch in batches:
            for label, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts.setdefault(label, np.zeros(BUCKETS + OTHER_SCRIPT + 1, np.int64))
                buckets, used, _ = letter_trigrams(body.as_py(), scripts)
                own[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(used, minlength=OTHER_SCRIPT + 1)
        for label, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(own[some])], ["lang", "bucket", "n"]
            )

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang), F.col(text))
    sums = known.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sums.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((BUCKETS + OTHER_SCRIPT + 1, len(languages)))
    if languages:
        number = {name: i for i, name in enumerate(languages)}
        counts[sums.column("bucket").to_numpy(), [number[n] for n in names]] = sums.column("n").to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    weights = np.log(grams / np.maximum(grams.sum(0), 1)).astype(np.float32)
    return LanguageModel(languages, weights, scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def label_words(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word: highest total score less ``penalty`` a switch.

    If no run of words gains more than half of ``penalty`` by leaving the best single
    language, that language is optimal throughout and the search is skipped: a path
    with ``n`` switches has at most ``n`` + 1 such runs, which is 2 ``n`` or fewer."""
    best = int(scores.sum(0).argmax())
    pieces = [scores[i : i + PIECE] for i in range(0, len(scores), PIECE)]
    gained, lowest, most = np.zeros(scores.shape[1]), np.zeros(scores.shape[1]), 0.0
    for piece in pieces:
        gains = gained + np.cumsum(piece - piece[:, [best]], axis=0, dtype=np.float64)
        lows = np.minimum(np.minimum.accumulate(gains, axis=0), lowest)
        gained, lowest, most = gains[-1], lows[-1], max(most, (gains - lows).max())
    if most <= penalty / 2:
        return np.full(len(scores), best)
    total, before = [0.0] * scores.shape[1], []
    for piece in pieces:
        totals = []
        for row in piece.tolist():
            totals.append(total)
            least = max(total) - penalty
            total = [(t if t >= least else least) + s for t, s in zip(total, row)]
        before.append(np.array(totals))
    labels = [total.index(max(total))]
    for piece in reversed(before):
        for earlier in reversed(piece.tolist()):
            top = max(earlier)
            labels.append(labels[-1] if earlier[labels[-1]] >= top - penalty else earlier.index(top))
    # The last step leads to before the first word.
    return np.array(labels[-2::-1])


@dataclass
class LabelledWords:
    """The words of a text (runs of letters): the number of the letter at which each starts, how
    many letters it has, its scores and label, and whether no language uses its script."""

    starts: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    labels: np.ndarray
    foreign: np.ndarray


def labelled_words(text: str, model: LanguageModel, scripts: np.ndarray) -> LabelledWords | None:
    """The language of every word of ``text``; nothing without letters or languages."""
    if not text or not model.languages:
        return None
    buckets, used, starts = letter_trigrams(text, scripts)
    if not len(buckets):
        return None
    candidates = model.written[used[starts]]
    scores = np.zeros((len(starts), len(model.languages)))
    for a in range(0, len(buckets), PIECE):
        first, last = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, a + PIECE)
        scores[first:last] += np.add.reduceat(model.weights[buckets[a : a + PIECE]], np.maximum(starts[first:last] - a, 0), axis=0)
    lengths = np.diff(starts, append=len(buckets))
    # A script that no language uses says nothing; otherwise other languages are out.
    foreign = ~candidates.any(1)
    np.copyto(scores, -50.0 * lengths[:, None], where=~candidates)
    scores[foreign] = 0.0
    return LabelledWords(starts, lengths, scores, label_words(scores), foreign)


def language_spans(text: str | None, model: LanguageModel, scripts: np.ndarray) -> list[tuple[int, int, str]]:
    """The spans of ``text`` in one language each, as (start, end, language) in code points,
    end exclusive. Words in a script that no language uses are in no span."""
    words = labelled_words(text or "", model, scripts)
    if words is None:
        return []
    # Lower case may be longer than a character; its letters then count as one.
    letters = [i for i, c in enumerate(text) for x in c.lower() if scripts[ord(x)]]
    spans: list[tuple[int, int, str]] = []
    for start, length, label, foreign in zip(words.starts, words.lengths, words.labels, words.foreign):
        if not foreign:
            first, end, language = letters[start], letters[start + length - 1] + 1, model.languages[label]
            if spans and spans[-1][2] == language:
                first = spans.pop()[0]
            spans.append((first, end, language))
    return spans


def identify(text: str | None, model: LanguageModel, scripts: np.ndarray) -> tuple[str, float]:
    """A text's main language and a score: the share of its letters in that
    language's spans, times how clearly those letters favour it (0 to 1)."""
    words = labelled_words(text or "", model, scripts)
    if words is None:
        return UNDETERMINED, 0.0
    letters = np.bincount(words.labels, weights=words.lengths * ~words.foreign, minlength=len(model.languages))
    main = int(letters.argmax())
    own = words.scores[words.labels == main].sum(0)
    clear = 1 / np.exp(np.clip(own - own[main], -60, 0)).sum()
    return model.languages[main], float(letters[main] / words.lengths.sum() * clear)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Column (lang, score) of ``text``; the model travels with each task."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    scripts = script_table()

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [identify(t.as_py(), model, scripts) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return predict(text)
