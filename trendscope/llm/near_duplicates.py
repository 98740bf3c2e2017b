"""Group near-duplicate documents by the similarity of their word shingles.

Documents with equal shingle sets form one class and are compared once. MinHash
samples of a class, cut into bands, tell which classes may be similar. The samples
are also folded into an odd sketch, a bitmap that holds the parity of the samples
that hash to each bit. The ones in the XOR of two sketches estimate high similarities
precisely, so few candidates remain whose full shingle sets have to be compared.

Candidates are found without listing the pairs within a bucket. First every class
meets one member of each of its buckets, the first in a random order, and links to
those most similar. Then only members of one bucket that are still in different groups meet; as a
group of copies may have many relatives just below the threshold, finer sketches of
these members decide which of them to compare in full.

Pages made from one template fill whole buckets without being near duplicates. Where many
members of a bucket are apart, they don't meet there but by their rarest shingles: similar
sets share one of those, and pages with content of their own share none.

Texts are lower-cased (A-Z) and split at ASCII white space. A text with fewer words
than a shingle is one shingle as a whole; a text without words is similar to nothing.
Rows without an id form a group of their own with a null component; of rows that repeat
an id, all get the component of one of them.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .staging import staged

# 38 bands of 5 samples miss a pair of similarity 0.8 once in three million times; with
# the pairs that the sketches reject, about one in a million is lost.
BANDS, ROWS = 38, 5
SAMPLES = BANDS * ROWS
# Samples and 64-bit words of the first sketch and of the finer one.
COARSE, FINE = (SAMPLES, 16), (4096, 128)
# Of the up to one class per band that a class meets first, it is compared in full with so many.
NEAREST = 6
# Bands share so many orders by which buckets choose that member: one of a large group's
# members comes first in most of its buckets, so its classes meet few others, not one a band.
ORDERS = 8
# How many standard deviations a sketch's estimate may lie below the threshold.
SLACK = 4.5
# The same for the first sketch in the last search, where a rejected pair gets no other chance.
LAST_SLACK = 5.5
# With more members than this outside a bucket's largest group, the bucket is crowded: each
# member would meet more others there than it has rare shingles, some hundred in a usual text.
CROWD = 1000
# Shingles are counted in so many slots to tell rare ones; sizes of sets fall into classes
# that differ by this factor.
SLOTS, SIZE_STEP = 1 << 20, 1.02

_SEED = 20_240_229
_U = np.uint64
# Bytes of a text that are hashed at once.
_PIECE = 1 << 16
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class ShingleHasher:
    """64-bit hashes of a text's distinct word shingles.

    A word's hash is a polynomial in its bytes, taken for all words of a piece of the
    text at once as differences of a running sum. Where a word spans pieces, its parts add up."""

    def __init__(self, words: int):
        random = np.random.default_rng(_SEED)
        self.words, self.values = words, random.integers(1, 1 << 63, 256, np.uint64)
        self.base = 0x9E3779B97F4A7C15
        steps = [np.full(_PIECE, x, np.uint64) for x in (self.base, pow(self.base, -1, 1 << 64))]
        self.powers, self.inverses = map(np.multiply.accumulate, steps)

    def word_hashes(self, data: np.ndarray) -> np.ndarray:
        space = np.concatenate([[True], _SPACES[data], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes = np.zeros(len(starts), np.uint64)
        for at in range(0, len(data), _PIECE):
            piece = data[at : at + _PIECE]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[piece] * self.powers[: len(piece)])])
            first, last = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(piece))
            if first < last:
                low, high = np.maximum(starts[first:last] - at, 0), np.minimum(ends[first:last] - at, len(piece))
                parts = (sums[high] - sums[low]) * self.inverses[low]
                parts[:1] *= _U(pow(self.base, max(0, at - int(starts[first])), 1 << 64))
                hashes[first:last] += parts
        return mixed(hashes)

    def shingles(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
        hashes = self.word_hashes(data)
        if not len(hashes):
            return hashes
        size = min(self.words, len(hashes))
        shingle = np.zeros(len(hashes) - size + 1, np.uint64)
        for i in range(size):
            shingle = mixed(shingle + hashes[i : len(hashes) - size + 1 + i] + _U(size))
        return np.unique(shingle)


class Sketcher:
    """MinHash samples of shingle sets, and odd sketches of so many 64-bit ``words``."""

    def __init__(self, samples: int, words: int):
        random = np.random.default_rng(_SEED + samples)
        self.bits = 64 * words
        self.flips = random.integers(0, 1 << 32, (samples, 1), np.uint32)
        self.factors = random.integers(0, 1 << 32, (samples, 1), np.uint32) | np.uint32(1)
        self.salts = random.integers(0, 1 << 63, samples, np.uint64)
        self.step = max(1, 200_000 // samples)

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> _U(32)).astype(np.uint32)
        parts = (((short[i : i + self.step] ^ self.flips) * self.factors).min(1) for i in range(0, len(short), self.step))
        return mixed(reduce(np.minimum, parts).astype(np.uint64) + self.salts)

    def odd(self, samples: np.ndarray) -> np.ndarray:
        """The parity of the samples that hash to each bit, as signed integers."""
        parity = np.bincount((samples % _U(self.bits)).astype(np.intp), minlength=self.bits) & 1
        return np.packbits(parity.astype(np.uint8)).view(np.int64)


def most_different_bits(similarity: float, kind: tuple[int, int], slack: float = SLACK) -> int:
    """The most ones to expect in the XOR of two odd sketches at ``similarity`` or more,
    given how much the samples and their collisions in the bitmap vary."""
    samples, size = kind[0], 64 * kind[1]
    differing = 2 * samples * (1 - similarity)
    kept = (1 - 2 / size) ** differing
    sampling = kept * 2 * math.sqrt(samples * similarity * (1 - similarity))
    collisions = differing * math.sqrt(2 / size)
    return math.ceil(size / 2 * (1 - kept) + slack * math.hypot(sampling, collisions))


def different_bits(left: str, right: str, kind: tuple[int, int]) -> Column:
    return reduce(add, (F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(kind[1])))


def fine_sketches(texts: DataFrame, words: int) -> DataFrame:
    """Finer odd sketches of the few documents that need them, as (id, fine)."""

    def sketch(batches):
        hasher, sketcher = ShingleHasher(words), Sketcher(*FINE)
        for batch in batches:
            odd = [sketcher.odd(sketcher.samples(hasher.shingles(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(odd, pa.list_(pa.int64()))], ["id", "fine"])

    return texts.select("doc_id", "text").mapInArrow(sketch, "id bigint, fine array<bigint>")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set size, set hash, bands and odd sketch."""

    def sketch(batches):
        hasher, sketcher, none = ShingleHasher(words), Sketcher(*COARSE), np.zeros(0, np.int64)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = hasher.shingles(text.as_py())
                bands, odd = none, none
                if len(shingles):
                    samples = sketcher.samples(shingles)
                    bands = mixed(np.add.reduce(samples.reshape(BANDS, ROWS), axis=1)).view(np.int64)
                    odd = sketcher.odd(samples)
                total = [shingles.sum(dtype=np.uint64), mixed(shingles ^ _U(_SEED)).sum(dtype=np.uint64)]
                rows.append((len(shingles), *np.array(total, np.uint64).view(np.int64).tolist(), bands, odd))
            longs = pa.list_(pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), longs, longs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd"]
            )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, odd array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many sets hold a shingle of each slot. The result has a fixed size."""

    def count(batches):
        hasher, counts = ShingleHasher(words), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount((hasher.shingles(text.as_py()) % _U(SLOTS)).astype(np.intp), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts


def rare_shingles(texts: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Where documents (``doc_id``, ``text``, ``label``) can meet, as (shingle, size, larger, id, label).

    With the shingles of all sets in one order, rarest first, two similar sets share a
    shingle early on: what follows their first common one has to make up the overlap. From
    each place in a set's order follows how large a set may be that is met there. The smaller
    set of a pair waits at its own class of sizes, and the larger one seeks it there."""

    def size_class(n: np.ndarray) -> np.ndarray:
        return (np.log(np.maximum(n, 1)) / np.log(SIZE_STEP)).astype(np.int64)

    def rows(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(shingles)
        ordered = shingles[np.lexsort((shingles, counts[(shingles % _U(SLOTS)).astype(np.intp)]))]
        largest = (n - np.arange(n)) * (100 + percent) // percent - n
        waits = ordered[largest >= n]
        low, high = size_class(np.array([-(-n * percent // 100)]))[0], size_class(np.minimum(largest, n))
        seeks = np.where(100 * largest >= n * percent, high - low + 1, 0)
        sizes = low + np.arange(seeks.sum()) - np.repeat(np.cumsum(seeks) - seeks, seeks)
        own = np.full(len(waits), size_class(np.array([n]))[0])
        found = np.concatenate([waits, np.repeat(ordered, seeks)]), np.concatenate([own, sizes])
        return found[0].view(np.int64), found[1], np.arange(len(found[0])) >= len(waits)

    def meet(batches):
        hasher = ShingleHasher(words)
        for batch in batches:
            for doc_id, text, label in zip(*batch.columns):
                columns = rows(hasher.shingles(text.as_py()))
                same = [pa.repeat(x, len(columns[0])) for x in (doc_id, label)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *same], ["shingle", "size", "larger", "id", "label"])

    return texts.select("doc_id", "text", "label").mapInArrow(meet, "shingle bigint, size bigint, larger boolean, id bigint, label bigint")


def rarely_met(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of documents (``doc_id``, ``text``, ``label``) with different labels that
    may be similar, as they share a rare shingle."""
    places = staged(rare_shingles(texts, shingle_counts(texts, words), words, percent), "rare-shingles")
    key = ["shingle", "size"]
    by_label = places.groupBy(*key, "label").agg(F.count("*").alias("n"))
    main = by_label.groupBy(*key).agg(F.max(F.struct("n", "label")).label.alias("main"), F.count("*").alias("labels")).where("labels > 1").drop("labels")
    met = places.join(main, key)
    smaller, larger = (met.where(F.col("larger") == side).select(*key, "main", F.col("id").alias(c), F.col("label").alias(f"label_{c}")) for side, c in ((False, "a"), (True, "b")))
    # Members of the largest group only meet others.
    pairs = smaller.where("label_a <> main").join(larger.drop("main"), key).unionByName(smaller.where("label_a = main").join(larger.where("label_b <> main").drop("main"), key))
    return pairs.where("label_a <> label_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""

    def shingles(text: str) -> set:
        found = text.encode("utf-8", "surrogatepass").lower().split()
        size = min(words, len(found))
        return set(zip(*(found[i:] for i in range(size))))

    def confirm(batches):
        last, right = None, set()
        for batch in batches:
            kept = []
            for n, (b, text, other) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3))):
                if b != last:
                    last, right = b, shingles(other.as_py())
                left = shingles(text.as_py())
                both = len(left & right)
                if 100 * both >= percent * (len(left) + len(right) - both):
                    kept.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(kept, pa.int64())) for i in (0, 1)], ["a", "b"])

    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def in_crowds(texts: DataFrame, members: DataFrame, side, near: Column, words: int, percent: int) -> DataFrame:
    """Candidate pairs (``a``, ``b``, ``label_a``, ``label_b``) among the ``members`` (``id``, ``label``)
    of crowded buckets. ``side`` gives the first sketches of either end, which ``near`` compares."""
    own = staged(texts.join(members.withColumnRenamed("id", "doc_id"), "doc_id"), "crowd-texts")
    pairs = rarely_met(own, words, percent).join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b")
    pairs = staged(pairs, "rare-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    fine = staged(fine_sketches(own.join(ids, "doc_id", "left_semi"), words).join(members, "id"), "crowd-sketches")
    for c in "ab":
        pairs = pairs.join(fine.select(F.col("id").alias(c), F.col("fine").alias(f"fine_{c}"), F.col("label").alias(f"label_{c}")), c)
    closer = different_bits("fine_a", "fine_b", FINE) <= most_different_bits(percent / 100, FINE)
    return pairs.where(closer).select("a", "b", "label_a", "label_b")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose sets of ``words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100. Returns per document
    (doc_id, n_shingles, component_id): the smallest id that links lead to."""
    same = ["set_a", "set_b", "n_shingles"]
    sketched = staged(sketches(docs, words), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("a"))
    classes = staged(classes, "shingle-classes")
    chosen = sketched.join(classes.withColumnRenamed("a", "doc_id"), [*same, "doc_id"]).dropDuplicates(["doc_id"])
    members = chosen.select(F.col("doc_id").alias("id"), "n_shingles", "odd", F.posexplode("bands").alias("band", "bucket"))

    # One member of each bucket, the first by one of a few orders.
    draw = F.struct(F.xxhash64("id", F.col("band") % ORDERS).alias("draw"), F.col("id").alias("id"))
    pivots = members.groupBy("band", "bucket").agg(F.min(draw).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    crowded = staged(members.join(pivots, ["band", "bucket"]).select("band", "bucket", "id", F.col("pivot.id").alias("pivot")), "buckets")
    sizes = staged(chosen.join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "n_shingles", "odd", "bands"), "odd-sketches")
    texts = staged(docs.select(F.col("doc_id").cast("long"), "text").join(sizes.select("doc_id"), "doc_id").dropDuplicates(["doc_id"]), "texts")

    def side(name: str) -> DataFrame:
        return sizes.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("odd").alias(f"odd_{name}"))

    alike = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    ones = different_bits("odd_a", "odd_b", COARSE)
    close = ones <= most_different_bits(percent / 100, COARSE)
    met = crowded.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    met = met.join(side("a"), "a").join(side("b"), "b").where(alike & close)
    nearest = F.slice(F.sort_array(F.collect_list(F.struct(ones.alias("ones"), "b"))), 1, NEAREST)
    best = met.groupBy("a").agg(nearest.alias("near")).select("a", F.explode("near.b").alias("b"))
    groups = connected_components(confirmed(best, texts, words, percent))

    # Members of one bucket in different groups: the bucket's largest group is met by all others.
    labelled = crowded.join(groups.withColumnRenamed("node", "id"), "id", "left").select("band", "bucket", "id", F.coalesce("component", "id").alias("label"))
    labelled = staged(labelled, "labelled-buckets")
    by_label = labelled.groupBy("band", "bucket", "label").count()
    split = by_label.groupBy("band", "bucket").agg(F.max(F.struct("count", "label")).alias("main"), F.count("*").alias("labels"), F.sum("count").alias("n")).where("labels > 1")
    split = staged(split.select("band", "bucket", F.col("main.label").alias("main"), (F.col("n") - F.col("main.count") > CROWD).alias("crowded")), "split-buckets")
    apart_in_crowds = labelled.join(split.where("crowded"), ["band", "bucket"]).select("id", "label").distinct()
    mixed_buckets = labelled.join(split.where("NOT crowded").drop("crowded"), ["band", "bucket"])
    mixed_buckets = staged(mixed_buckets, "mixed-buckets")
    fine = fine_sketches(texts.join(mixed_buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), words)
    detail = staged(sizes.withColumnRenamed("doc_id", "id").join(fine, "id"), "fine-sketches")
    mixed_buckets = mixed_buckets.join(detail, "id")
    left, right = (
        mixed_buckets.select("band", "bucket", "main", *(F.col(x).alias(f"{y}_{c}") for x, y in (("id", "id"), ("label", "label"), ("n_shingles", "n"), ("odd", "odd"), ("fine", "fine"), ("bands", "bands"))))
        for c in "ab"
    )
    apart = (F.col("label_a") != F.col("label_b")) & ((F.col("label_b") == F.col("main")) | (F.col("id_a") < F.col("id_b")))
    # A pair that shares several buckets is compared in the first of them.
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) == F.col("band") + 1
    closer = different_bits("fine_a", "fine_b", FINE) <= most_different_bits(percent / 100, FINE)
    near = ones <= most_different_bits(percent / 100, COARSE, LAST_SLACK)
    across = left.where("label_a <> main").join(right.drop("main"), ["band", "bucket"]).where(apart & alike & near & first_shared & closer)
    across = across.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "label_a", "label_b")
    crowds = in_crowds(texts, staged(apart_in_crowds, "crowds"), side, alike & near, words, percent)
    across = staged(across.unionByName(crowds).dropDuplicates(["a", "b"]), "candidates")
    linked = confirmed(across.select("a", "b"), texts, words, percent).join(across, ["a", "b"])
    merged = connected_components(linked.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))

    first = classes.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("label", F.coalesce("component", "a")).drop("component")
    final = first.join(merged.withColumnRenamed("node", "label"), "label", "left").select(*same, F.coalesce("component", "label").alias("component_id"))
    return sketched.select("doc_id", *same).join(final, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
