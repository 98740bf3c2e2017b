"""Find benchmark items in documents, allowing for edits.

An item with a budget of ``e`` word edits is split into ``e`` + 1 pieces: wherever the
item occurs with at most ``e`` edits, one piece must occur unchanged. One automaton
finds all pieces in a document, and the words around each hit are compared with the
whole item by Myers' bit-parallel edit distance.

Words are runs of letters and digits in lower case; in scripts without spaces between
words, such as Chinese, Japanese and Thai, each character is a word. Items of very few
words occur within sentences by chance, so they are reported only where they fill whole
lines, unchanged but for case, blanks and a final stop or question mark. Items without
words are never reported, and a null text holds no item. Equal items are reported under
each of their ids.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from .staging import staged
from .warc import file_system

# Edits allowed in an item, as a share of its words.
ERROR_RATE = 0.1
# Items of fewer words are sought as whole lines.
MIN_ITEM_WORDS = 5
# Items are sought in blocks of about so many characters, which bounds the automaton.
BLOCK_CHARS = 20_000_000

_BREAKS = re.compile(r"[\W_]+")
# Thai, Lao, Burmese, Khmer, Tai scripts, Balinese, Javanese, Japanese and Chinese.
_UNSPACED = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff])"
)


def words_line(text: str | None) -> str:
    """The words of a text between single spaces, with a space at either end."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return f" {_BREAKS.sub(' ', text).strip()} "


def plain_line(text: str) -> str:
    """A text in lower case with single blanks, without a final stop or question mark."""
    text = " ".join(text.lower().split())
    return text[:-1].rstrip() if text.endswith((".", "?", "。", "？")) else text


@dataclass
class Item:
    """An item's words, its budget of edits, and for Myers' distance the bits at
    which each word stands."""

    item_id: int
    words: list[str]
    budget: int

    def __post_init__(self):
        self.places: dict[str, int] = {}
        for i, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def pieces(self) -> list[tuple[int, str]]:
        """The pieces as (first word, text); their sizes differ by one word at most."""
        n, parts = len(self.words), self.budget + 1
        cuts = [n * i // parts for i in range(parts + 1)]
        return [(a, f" {' '.join(self.words[a:b])} ") for a, b in zip(cuts, cuts[1:])]

    def distance(self, words: list[str]) -> tuple[int, int]:
        """The fewest edits between the item and any run within ``words``, and
        where the first such run ends."""
        size = len(self.words)
        full, top = (1 << size) - 1, 1 << (size - 1)
        up, down, score, best = full, 0, size, (size, 0)
        for at, word in enumerate(words, start=1):
            equal = self.places.get(word, 0)
            across = (((equal & up) + up) ^ up) | equal
            plus = (down | ~(across | up)) & full
            minus = up & across
            score += bool(plus & top) - bool(minus & top)
            plus, minus = (plus << 1) & full, (minus << 1) & full
            vertical = equal | down
            up = (minus | ~(vertical | plus)) & full
            down = plus & vertical
            if score < best[0]:
                best = (score, at)
        return best


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items, self.short, pieces = [], {}, {}
        for item_id, text in items:
            words = words_line(text).split()
            if len(words) >= MIN_ITEM_WORDS:
                self.items.append(Item(item_id, words, int(len(words) * error_rate)))
                for first, piece in self.items[-1].pieces():
                    pieces.setdefault(piece, []).append((len(self.items) - 1, first))
            elif words:
                self.short.setdefault(plain_line(text), []).append(item_id)
        self.longest_short = max(map(len, self.short), default=0)
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """Items that the text holds: by id, the fewest edits and the number of the
        word after the first place with so few."""
        best = self.find_short(text) if self.short and text else {}
        if not self.items:
            return best
        line, seen, words, counted, word = words_line(text), set(), None, 0, 0
        for end, (length, owners) in self.automaton.iter(line):
            start = end - length + 1
            words = words or line.split()
            # Pieces end in order, but starts may step back by a piece's length.
            word += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
            counted = start
            for number, first in owners:
                item = self.items[number]
                begin = max(0, word - first - item.budget)
                if (number, word - first) in seen:
                    continue
                seen.add((number, word - first))
                edits, at = item.distance(words[begin : word - first + len(item.words) + item.budget])
                if edits <= item.budget:
                    best[item.item_id] = min(best.get(item.item_id, (edits, begin + at)), (edits, begin + at))
        return best


    def find_short(self, text: str) -> dict[int, tuple[int, int]]:
        """Short items that fill one or more whole lines, as ``find`` returns them."""
        best: dict[int, tuple[int, int]] = {}
        lines = [line for line in (" ".join(line.split()) for line in text.splitlines()) if line]
        for first in range(len(lines)):
            run, last = "", first
            while last < len(lines) and len(run) <= self.longest_short:
                run, last = f"{run} {lines[last]}" if run else lines[last], last + 1
                for item_id in self.short.get(plain_line(run), ()):
                    if item_id not in best:
                        best[item_id] = (0, len(words_line("\n".join(lines[:last])).split()))
        return best


def write_items(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list[str]:
    """Write the items (``item_id``, ``text``) to the cluster's shared folder, in blocks of
    about ``block_chars`` characters or less; returns the blocks' folders."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    folder = run_folder(benchmark.sparkSession, "benchmark-items")
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int"))
    numbered.repartition(blocks, "block").write.partitionBy("block").parquet(folder)
    filled = benchmark.sparkSession.read.schema(numbered.schema).parquet(folder).select("block").distinct()
    return sorted(f"{folder}/block={row.block}" for row in filled.collect())


@lru_cache(maxsize=1)
def block_finder(block: str, error_rate: float) -> ItemFinder:
    """The finder for a block's items, which a Python worker builds once for all its tasks."""
    from pyarrow import parquet

    files, folder = file_system(block)
    items = parquet.read_table(folder, filesystem=files, columns=["item_id", "text"], partitioning=None)
    return ItemFinder(list(zip(items["item_id"].to_pylist(), items["text"].to_pylist())), error_rate)


def held_items(text: Column, block: str, error_rate: float = ERROR_RATE) -> Column:
    """Column of the items in ``block`` that ``text`` holds: an array of (item_id, edits, end_word)."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64()), ("end_word", pa.int64())]))

    @F.arrow_udf("array<struct<item_id:bigint,edits:bigint,end_word:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        finder = block_finder(block, error_rate)
        rows = [finder.find(t.as_py()) for t in texts]
        return pa.array([[{"item_id": i, "edits": e, "end_word": at} for i, (e, at) in r.items()] for r in rows], kind)

    return find(text)


def contaminations(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and benchmark item that it holds: (doc_id, item_id, edits, end_word)."""
    found = docs.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in ("item_id", "edits", "end_word"))).limit(0)
    for block in write_items(benchmark):
        hits = docs.select("doc_id", F.explode(held_items(F.col("text"), block, error_rate)).alias("hit"))
        found = found.unionAll(hits.select("doc_id", "hit.*"))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Between blocks the documents are staged, so that a task holds the items of only one."""
    for number, block in enumerate(write_items(benchmark)):
        docs = staged(docs, "without-benchmark") if number else docs
        docs = docs.where(F.size(held_items(docs["text"], block, error_rate)) == 0)
    return docs
