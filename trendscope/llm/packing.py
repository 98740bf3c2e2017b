"""Pack tokenized documents into training sequences with minimum bin slack.

Documents are cut into full windows and one remainder each. Remainders only differ
by length, so the packing is planned from a histogram of lengths, which is no larger
than the window whatever the number of documents. For the longest remainder left, a
subset-sum over bitsets finds the multiset of other remainders that fills the window
closest to capacity; its backtracked counts form a pattern, which is repeated as often
as the lengths last. Each piece finds its place from its rank among pieces of its length.

A null text is an empty document: it still yields its end-of-document token.
"""

from __future__ import annotations

import os
import re
from struct import pack as packed
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 2048
END_OF_DOCUMENT = 1
# Pieces of one length are ranked in groups of about this size.
RANK_GROUP = 2_000
# How many of the latest words a tokenizer remembers with their ids (up to twice as many
# while it changes over), and the longest word worth remembering. This takes about 40 MB.
CACHED_WORDS, CACHED_WORD_CHARS = 120_000, 48
# Punctuation between a letter or digit and a blank is tokenized by itself anyway.
_STOPS = r"[.,;:!?#$%&*]"
_LONE_STOPS = re.compile(rf"({_STOPS}(?<=[^\W_].){_STOPS}*)(?=[ \n]|\Z)")
# Words that no tokenizer of this kind changes or splits before merging.
_PLAIN = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
# Byte-level models write each byte as a character: itself if printable, else one from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARS = {byte: 256 + n for n, byte in enumerate(_UNPRINTED)}
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that drop case and white space and never merge across white
    space or between letters and punctuation, a text's ids are those of its words in a row,
    so a word seen recently isn't encoded again."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if "<|" not in text:  # lower case could turn other text into a special token
            text = text.encode().lower().decode()
        words = _LONE_STOPS.sub(r" \1", text).replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if new and len(self.known) > CACHED_WORDS:
            self.older, self.known, new = self.known, {}, set(words)
        if new:
            self.learn(new)
        data = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_WORD_CHARS:
                del self.known[word]
        return data

    def learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the known ones."""
        model, others = self.tokenizer.model, []
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
            elif _PLAIN.fullmatch(lower := word.lower()):
                written = lower if lower.isascii() else lower.encode().decode("latin-1").translate(_BYTE_CHARS)
                ids = [token.id for token in model.tokenize(written)]
                self.known[word] = packed(f"<{len(ids)}I", *ids)
            else:
                others.append(word)
        if others:
            encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            self.known.update((w, packed(f"<{len(e.ids)}I", *e.ids)) for w, e in zip(others, encoded))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Each document's ids with an end-of-document id, cut every ``window`` tokens.

    ``tokenizer_file`` is read here and travels with the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches):
        # Workers keep a broadcast value, so their tasks share one tokenizer and its known words.
        own = shared.value
        tokenizer = own.get("tokenizer") or own.setdefault("tokenizer", WordTokenizer(own["definition"]))
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                held += len(ids)
                if held > 1 << 24:
                    yield columns(rows)
                    rows, held = [], 0
            yield columns(rows)

    def columns(rows):
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room``
    without passing it, as counts by length.

    Bit ``s`` of ``reached`` says that some choice sums to ``s``; the bitsets before
    each length allow going back from the best sum to the counts that made it."""
    mask, reached, before = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        before.append((length, reached))
        left, step = min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            reached |= (reached << (length * step)) & mask
            left, step = left - step, step * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, earlier in reversed(before):
        count = 0
        while not earlier >> total & 1:
            total, count = total - length, count + 1
        if count:
            chosen[length] = count
    return chosen


def plan_patterns(histogram: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Window patterns (counts by length) and how often to repeat each one.

    Every repetition uses up at least one length, so there are few patterns."""
    counts, patterns = dict(histogram), []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        pattern = fullest(counts, window - longest)
        counts[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in pattern.items())
        patterns.append((pattern, times))
        for length, n in pattern.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return patterns


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece (``doc_id``, ``start``, ``length`` and any other columns) its
    ``sequence_id`` and ``offset``. ``pieces`` is read three times; pass a stored table.
    Columns named ``_group`` and ``_place`` are overwritten."""
    histogram = length_histogram(pieces)
    slots, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for pattern, times in plan_patterns(histogram, window):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            slots.append(Slot(length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return placed(pieces, histogram, slots)


def length_histogram(pieces: DataFrame) -> dict[int, int]:
    """How many pieces have each length; no larger than the window."""
    return {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}


class Slot(NamedTuple):
    """Where pieces of one length go: from the ``rank``-th on, ``each`` of them lie side by
    side from ``offset`` in each sequence from ``sequence`` on, until the next slot's rank."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def placed(pieces: DataFrame, histogram: dict[int, int], slots: list[Slot]) -> DataFrame:
    """The ``pieces`` with the ``sequence_id`` and ``offset`` that ``slots`` give them by
    their ranks among the pieces of their length."""
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    keys = table[:, 0] * (1 << 48) + table[:, 1]
    groups = F.create_map(*[F.lit(x) for length, n in histogram.items() if n > RANK_GROUP for x in (length, n // RANK_GROUP + 1)])
    many = F.coalesce(groups[F.col("length")], F.lit(1)) if any(n > RANK_GROUP for n in histogram.values()) else F.lit(1)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), many.cast("long")))
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    ranked = grouped.withColumn("_in_group", F.row_number().over(order) - 1).join(firsts, ["length", "_group"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        slot = table[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1]
        at = rank - slot[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(slot[:, 3] + at // slot[:, 2]), pa.array(slot[:, 4] + at % slot[:, 2] * length)], ["sequence_id", "offset"]
        )

    found = ranked.withColumn("_place", place(F.col("length"), F.col("_first") + F.col("_in_group")))
    return found.select(*pieces.columns, "_place.sequence_id", "_place.offset")
