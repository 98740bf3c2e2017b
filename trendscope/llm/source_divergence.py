"""Compare the vocabulary of a corpus's sources, language by language.

Terms are runs of ASCII letters and of characters beyond ASCII, with A-Z in lower case.
Each language keeps the terms that occur in enough of its documents. A source's
distribution over the kept terms is smoothed and written in billionths, so all results
are exact integers. Sources are compared with each other (the sum of absolute
differences over all kept terms) and with their language (the terms they overuse most).

Arrow's compute functions count the terms inside the tasks; the counts of all tasks are
merged, cut into shards of terms by language, and every shard adds its share of all
pairs of sources as a matrix.

Null texts, languages and sources count as empty strings. A language without kept terms
gives its pairs of sources the value 0. The report on pairs is quadratic in the sources
of a language, so sources should be collections, not single pages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count, so that no probability is zero.
SMOOTHING = 5
SCALE = 1_000_000_000
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Texts are split into terms in slices of about this many bytes.
SLICE_BYTES = 24 << 20
# Terms times sources in one shard.
SHARD_CELLS = 1 << 17


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES):
    """``batch`` in slices of whole rows whose ``column`` holds about ``size`` bytes each."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def counted_terms(rows: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term by language and source, and the documents that hold it.
    A row without a term gives every source's number of documents."""
    languages, sources = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
    group = languages.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy(zero_copy_only=False)
    words = pc.split_pattern_regex(pc.ascii_lower(rows.column("text")), pattern=BREAKS)
    terms = pc.list_flatten(words).dictionary_encode()
    own = pa.table({"row": pc.list_parent_indices(words), "term": terms.indices})
    own = own.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    own = pa.table({"group": group[own["row"].to_numpy()], "term": own["term"], "n": own["count_all"]})
    own = own.group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    own = pa.table({"group": own["group"], "term": terms.dictionary.take(own["term"].combine_chunks()), "n": own["n_sum"], "docs": own["count_all"]})
    own = own.filter(pc.not_equal(own["term"], ""))
    every, sizes = np.unique(group, return_counts=True)
    every = pa.table({"group": every, "term": pa.nulls(len(every), pa.string()), "n": np.zeros_like(every), "docs": sizes.astype(np.int64)})
    merged = pa.concat_tables([own, every])
    number = merged["group"].to_numpy()
    return pa.table(
        {
            "lang": languages.dictionary.take(pa.array(number // len(sources.dictionary))),
            "source": sources.dictionary.take(pa.array(number % len(sources.dictionary))),
            **{c: merged[c] for c in ("term", "n", "docs")},
        }
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) over all ``docs`` (``lang``, ``source``, ``text``)."""

    def count(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                yield from counted_terms(rows).to_batches()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` in ``total``, in billionths, rounded down, plus one."""
    exact = [(x + SMOOTHING * y).cast("decimal(20,0)") for x, y in ((n, F.lit(1)), (total, terms))]
    share = F.call_function("div", exact[0] * F.lit(SCALE).cast("decimal(10,0)"), exact[1].cast("decimal(31,0)"))
    return F.when(terms > 0, share + 1)


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): for every two sources of a language the sum over all
    kept terms of the difference between their probabilities."""
    # A shard has as many terms as the language has sources at least, as it yields a row per pair.
    fewest = F.greatest("sources", F.lit(SHARD_CELLS) / F.col("sources"))
    sizes = sizes.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("terms") / fewest)))
    shards = sizes.select("lang", "shards").distinct()
    entries = terms.join(shards, "lang").select("lang", F.pmod(F.xxhash64("term"), "shards").alias("shard"), "source", "term", "p")
    absent = sizes.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), "source", F.lit(None).cast("string").alias("term"), F.coalesce("absent", F.lit(0)).alias("p"))

    def compare(key, rows):
        named = pc.is_valid(rows["term"])
        every, found = rows.filter(pc.invert(named)), rows.filter(named)
        sources = every["source"].combine_chunks()
        words = found["term"].combine_chunks().dictionary_encode()
        shares = np.tile(every["p"].to_numpy(), (len(words.dictionary), 1))
        column = pc.index_in(found["source"], value_set=sources).to_numpy()
        shares[words.indices.to_numpy(zero_copy_only=False), column] = found["p"].to_numpy()
        tables = []
        for number, source in enumerate(sources):
            value = np.abs(shares - shares[:, [number]]).sum(0)
            others = pa.array(np.arange(len(sources)) != number)
            tables.append(pa.table({"lang": pa.repeat(key[0], len(sources)), "source": pa.repeat(source, len(sources)), "item": sources, "value": value}).filter(others))
        return pa.concat_tables(tables)

    parts = entries.unionByName(absent).groupBy("lang", "shard").applyInArrow(compare, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank what sets each source of ``docs`` (``lang``, ``source``, ``text``) apart.

    Returns (lang, source, part, item, value, rank). Part ``pair`` ranks the other sources
    of the language by their distance; part ``term`` the ``top_terms`` terms that the source
    uses more than its language, by the difference. Ties go to the item that comes first."""
    counts = staged(term_counts(docs), "term-counts")
    everywhere = Window.partitionBy("lang", "term")
    held = counts.where("term IS NOT NULL").withColumns(
        {"spread": F.sum("docs").over(everywhere), "lang_n": F.sum("n").over(everywhere), "one": (F.col("source") == F.min("source").over(everywhere)).cast("long")}
    )
    kept = staged(held.where(F.col("spread") >= min_documents).drop("docs", "spread"), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("one").alias("ones"))
    totals = counts.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
    per_lang = Window.partitionBy("lang")
    sizes = totals.select(
        "lang",
        "source",
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce(F.sum("total").over(per_lang), F.lit(0)).alias("lang_total"),
        F.coalesce(F.sum("ones").over(per_lang), F.lit(0)).alias("terms"),
        F.count("*").over(per_lang).alias("sources"),
    )
    sizes = staged(sizes.withColumn("absent", probability(F.lit(0), F.col("total"), F.col("terms"))), "sources")

    terms = kept.join(sizes, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    usual = probability(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    overused = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - usual).alias("value")).where("value > 0")
    pairs = source_distances(terms.select("lang", "source", "term", "p"), sizes).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
