"""The corpus operators with production settings, over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads whole tables (``documents``,
``labels``, ``embeddings``, ``pages`` or ``benchmark`` as ``<name>.parquet``) and
returns a digest of the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..tables import read_table
from . import decontamination, exact_search, filter_interactions, languages, licenses, near_duplicates, packing, pattern_packing, quality, secret_scan, sharding, source_divergence, warc
from .staging import staged

# Documents whose id falls into these remainders are held out from training.
LANGUAGE_FOLDS, HELD_OUT_LANGUAGE_FOLD = 4, 2
QUALITY_FOLDS, HELD_OUT_QUALITY_FOLD = 5, 0
TOKENIZER = "word_bpe_49k.json"
SHARDS = 8


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts by pattern, a digest of the
    patterns' spans, and all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    matched = F.filter("found", lambda s: s.kind.isin(*secret_scan.PATTERN_KINDS))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [F.size(F.array_remove(kinds, k)) for k in secret_scan.PATTERN_KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for k, n in zip(secret_scan.PATTERN_KINDS, counts)]
    digest = F.sha2(joined_spans(matched).cast("binary"), 256).alias("base_sha256")
    return docs.select("doc_id", *counts, digest, joined_spans(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document. The score is 1 for a full
    notice, one half where a licence is only named, else 0."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", licenses.license_matches(F.col("text")).alias("found"))
    named = F.filter("found.matches", lambda m: m.source == "phrase")
    starts = F.transform(named, lambda m: m.start)

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return docs.select(
        "doc_id",
        F.col("found.n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found.matches")).alias("labels"),
        F.when(F.exists("found.matches", lambda m: m.source == "notice"), 1.0).when(F.size("found.matches") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from the labelled
    documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == HELD_OUT_LANGUAGE_FOLD
    model = languages.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that learns from the labels
    outside the held-out fold."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", QUALITY_FOLDS) == HELD_OUT_QUALITY_FOLD
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences. The tokenizer's
    file lies in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    digests = staged(pieces, "pieces").select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in random order to shards and report where each went,
    and where it would go with one more shard."""
    folder = run_folder(spark, "shards")
    docs = read_table(spark, tables_dir, "documents")
    sharding.write_shards(docs, folder, "doc_id", "text", SHARDS)
    data = F.coalesce("text", F.lit("")).cast("binary")
    digests = sharding.read_shards(docs, folder).select(
        *sharding.PLACE,
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.slots(digests).withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), SHARDS + 1))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then look every URL up and read its records."""
    pages = read_table(spark, tables_dir, "pages")
    archive = warc.write_archive(pages, run_folder(spark, "warc"))
    return warc.find_captures(archive, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), exact_search.quantized(F.col("embedding")).alias("vector"))
    found = exact_search.top_matches(vectors.where(F.col("id") % 100 == 0), vectors, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    return decontamination.contaminations(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates by two-word shingles, and whether
    it is the one that deduplication keeps."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms they overuse."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order, by source.

    A: fewer than 50 words; B: fewer than 65 % distinct words; C: more than 5 % capital
    letters; D: a symbol of code or markup; E: the text of a document with a smaller id."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        (F.size(words) < 50).alias("short"),
        (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("repetitive"),
        (100 * capitals > 5 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(*(F.max(F.col(c) == 1).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    docs = filter_interactions.repeats_earlier(staged(docs, "filter-conditions"), "doc_id", "digest").join(labels, "doc_id", "left")
    filters = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols"), "E": F.col("repeats_earlier")}
    return filter_interactions.filter_interactions(docs, filters, "part", {"good": F.col("good"), "toxic": F.col("toxic")})


def whole_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, whole if it fits, and its place in as few sequences as possible."""
    window = pattern_packing.WINDOW
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), window)
    digests = pieces.select("doc_id", F.expr(f"int(start div {window})").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pattern_packing.pack_whole(staged(digests, "whole-pieces"), window)
